"""Working folders on storage shared by all executors."""

import io
import tempfile
import uuid
import zipfile
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.location import Location
from reelmart.sources.tables import Table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PACKAGE = Path(__file__).resolve().parents[1]

_contexts_with_package: WeakSet = WeakSet()


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def new_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def new_table(spark: SparkSession, name: str) -> Table:
    """Return a table at a unique location under the shared folder."""
    return Table(new_folder(spark, name))


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a context manager for a temporary folder on shared storage."""
    return get_shared_folder(spark).temporary_folder()


def materialize(
    df: DataFrame, prefix: str, scratch: Location | None = None, **options: str
) -> DataFrame:
    """Write the DataFrame to the shared folder, or to ``scratch`` if given, and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = (scratch or get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it without installing it.

    Skipped if the package was imported from an archive, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_package or not PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(PACKAGE.rglob("*.py")):
            name = module.relative_to(PACKAGE.parent).as_posix()
            archive.writestr(name, module.read_bytes(), zipfile.ZIP_DEFLATED)
    target = get_shared_folder(spark) / f"{PACKAGE.name}-{uuid.uuid4().hex}.zip"
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri)
    _contexts_with_package.add(sc)
