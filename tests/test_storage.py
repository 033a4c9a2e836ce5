"""Test table storage and the shared working folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmart.session import run_concurrently
from reelmart.sources.csv_export import read_csv, write_csv
from reelmart.sources.location import SUPERSEDED_FOLDER
from reelmart.sources.tables import AppendTable, PartitionedTable, Table
from reelmart.sources.workspace import materialize, scratch_folder, get_shared_folder
from tests.support import assert_same_rows, settings, write_files


@pytest.mark.parametrize("threshold", ["-1", "1g"])
def test_partition_layout_and_schema_are_independent_of_table_size(
    spark, folder, threshold
):
    df = spark.range(3).selectExpr("id AS monthid", "'x' AS value")
    for subset_df in (df, df.filter("monthid = 1"), df.filter("false")):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            Table(folder).replace(subset_df, partition_by="monthid")
        assert len(Table(folder).published().names("monthid=")) == subset_df.count()
        assert Table(folder).read().dtypes == df.dtypes
        assert_same_rows(Table(folder).read(), subset_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, folder):
    skewed_df = spark.range(2_500_000).withColumn("monthid", F.least("id", F.lit(3)))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}):
        Table(folder).replace(skewed_df, partition_by="monthid")
    assert len((Table(folder).published() / "monthid=3").names("part-")) > 1
    assert len((Table(folder).published() / "monthid=0").names("part-")) == 1


def test_unmanaged_files_are_not_overwritten(spark, folder):
    write_files(folder.path, {"notes.txt": "keep"})
    for write in (Table(folder).replace, lambda df: write_csv(df, folder)):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1))
    assert (folder / "notes.txt").read_text() == "keep"


def test_export_only_overwrites_previous_export(spark, folder):
    export_dir = folder / "export"
    table_dir = folder / "table"
    df = spark.range(2)
    write_csv(spark.range(5), export_dir)
    write_csv(df, export_dir)
    assert_same_rows(read_csv(export_dir, df.schema), df)
    write_files(export_dir.path, {"notes.txt": "keep"})
    df.write.parquet(table_dir.path)
    for target_dir in (export_dir, table_dir):
        files_before = target_dir.names()
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), target_dir)
        assert target_dir.names() == files_before


def test_export_is_archived_only_after_next_export_succeeds(spark, folder):
    export_dir = folder / "export"
    first_df = spark.range(5)
    second_df = spark.range(2)
    write_csv(first_df, export_dir)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_csv(spark.range(100).selectExpr("1 div (id - 99) AS id"), export_dir)
    assert_same_rows(read_csv(export_dir, first_df.schema), first_df)
    write_csv(second_df, export_dir)
    (archive,) = (folder / SUPERSEDED_FOLDER).names()
    assert_same_rows(read_csv(export_dir, second_df.schema), second_df)
    assert_same_rows(
        read_csv(folder / SUPERSEDED_FOLDER / archive / "export", first_df.schema),
        first_df,
    )


def test_replaced_partition_is_archived_and_hidden_from_readers(spark, folder):
    table = PartitionedTable(folder, "day")
    table.replace_partitions(spark.range(2).selectExpr("'old' AS value", "id AS day"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_partitions(
            spark.range(100).selectExpr("'lost' AS value", "1 div (id - 99) AS day")
        )
    table.replace_partitions(
        spark.range(1, 3).selectExpr("'new' AS value", "id AS day")
    )
    for stored_df in (table.read(), spark.read.parquet(folder.path)):
        assert_same_rows(stored_df, [("old", 0), ("new", 1), ("new", 2)])
    (archive,) = (folder / SUPERSEDED_FOLDER).names()
    assert (folder / SUPERSEDED_FOLDER / archive).names() == ["day=1"]


def test_failed_append_commits_no_rows(spark, folder):
    table = AppendTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(100).selectExpr("1 div (id - 99) AS id"))
    table.append(spark.range(2, 3))
    assert table.runs() == [1, 2]
    assert_same_rows(table.read(), spark.range(3))


def test_failed_refresh_preserves_published_table(spark, folder):
    table = Table(folder)
    previous_df = table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).selectExpr("1 div (id - 99) AS id"))
    assert_same_rows(table.read(), spark.range(2))
    table.replace(spark.range(3))
    assert (previous_df.count(), table.read().count()) == (2, 3)
    assert table.superseded() == [f"{folder.path}/run=1"]


def test_scratch_folder_cleanup_on_error_preserves_other_data(spark):
    retained_df = materialize(spark.range(3), "kept")
    with pytest.raises(KeyError), scratch_folder(spark) as scratch_dir:
        materialize(spark.range(3), "passing", scratch_dir)
        raise KeyError
    assert not scratch_dir.exists() and retained_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "cut").inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_all_concurrent_jobs_finish_before_error_is_raised(spark):
    finished = []
    with pytest.raises(ValueError):
        run_concurrently(
            spark, {"fails": lambda: int("x"), "works": lambda: finished.append(1)}
        )
    assert finished == [1]
