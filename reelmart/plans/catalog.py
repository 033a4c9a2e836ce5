"""Warehouse registration in the Spark catalog, so SQL clients and BI tools can discover its tables."""

from pyspark.sql import DataFrame

from reelmart.mart.dimensions import DIM_DATE_COLUMNS
from reelmart.plans.warehouse import Warehouse
from reelmart.sources.tables import Table

DATABASES = "databases"


def register(warehouse: Warehouse, database: str) -> DataFrame:
    """Create a database with a persistent view for each mart table, and return the list of views.

    The views reflect one complete refresh and are updated after each later refresh succeeds.
    Dropping a view does not delete any data.
    """
    _create_views(warehouse, database)
    (warehouse.root / DATABASES / database).make_folder()
    views_df = warehouse.root.spark.sql(f"SHOW VIEWS IN `{database}`")
    return views_df.filter("NOT isTemporary").drop("isTemporary")


def update_views(warehouse: Warehouse) -> None:
    """Point the views in every registered database at the current table versions."""
    for database in (warehouse.root / DATABASES).names():
        _create_views(warehouse, database)


def _create_views(warehouse: Warehouse, database: str) -> None:
    spark = warehouse.root.spark
    views = {
        name: _build_view_query(warehouse.table(name))
        for name in warehouse.mart_names()
    }
    views["dim_date"] = (
        f"SELECT {', '.join(DIM_DATE_COLUMNS)} FROM ({_build_view_query(warehouse.table('stg_date'))})"
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for view, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{view} AS {query}")


def _build_view_query(table: Table) -> str:
    """Build a query that reads a table with its declared types. An empty partitioned table has no files to read."""
    location = table.published()
    dtypes = table.read().dtypes
    if all(name.startswith(("_", ".")) for name in location.names()):
        return f"SELECT {', '.join(f'cast(NULL AS {dtype}) AS `{name}`' for name, dtype in dtypes)} WHERE false"
    columns_sql = ", ".join(
        f"cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in dtypes
    )
    return f"SELECT {columns_sql} FROM parquet.`{location.path}`"
