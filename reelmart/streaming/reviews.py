"""Streaming jobs that stage reviews, update the review fact, and buffer reviews until their DVD arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.mart import staging
from reelmart.mart.sources import PARQUET_SCHEMAS
from reelmart.operators.joins import lookup_join
from reelmart.operators.literals import create_empty_df
from reelmart.operators.sets import union_by_name
from reelmart.plans.increments import RestatedReviewFact, stage_new_dvds
from reelmart.sources.location import Location
from reelmart.sources.tables import AppendTable, OpenClosedTable
from reelmart.streaming.arrivals import for_each_batch, progress


class ReviewStaging:
    """Stages every incoming review exactly once, including late and undated reviews."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._table = folder / "stg_dvdreview"

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        """Return a shuffle-free file sink writer. The sink's metadata log ensures exactly-once output."""
        sink = staging.stg_dvdreview(reviews_df).writeStream.format("parquet")
        return sink.options(
            path=self._table.path, checkpointLocation=progress(self.folder)
        )

    def read(self) -> DataFrame:
        """Return the staged reviews."""
        spark = self.folder.spark
        schema = staging.stg_dvdreview(
            create_empty_df(spark, PARQUET_SCHEMAS["dvdreview"])
        ).schema
        return spark.read.schema(schema).parquet(self._table.path)


class ReviewFactStream:
    """Merges each micro-batch into the review fact table, rewriting only the affected months."""

    def __init__(self, folder: Location, dvd: DataFrame, genre: DataFrame):
        self.folder = folder
        self._fact = RestatedReviewFact(folder / "fact_review")
        self._dvd = dvd
        self._genre = genre

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that calls ``apply`` on each micro-batch."""
        return for_each_batch(reviews_df, self.apply, self.folder)

    def apply(self, reviews_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of reviews into the fact table."""
        self._fact.add(reviews_df, self._dvd, self._genre, batch_id)

    def read(self) -> DataFrame:
        """Return the fact table with its totals."""
        return self._fact.read()


class PendingReviewBuffer:
    """Buffers each review, with no timeout, until its DVD is staged.

    A stream-stream join would keep every review in state indefinitely. This job carries only
    unmatched reviews between batches.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.staged_dvds = AppendTable(folder / "stg_dvd")
        self._reviews = OpenClosedTable(folder / "reviews")

    def writer(self, reviews_df: DataFrame, dvd: DataFrame) -> DataStreamWriter:
        """Return a stream writer over the union of both sources, so that they share one checkpoint."""
        combined_df = union_by_name(
            [
                reviews_df.select(F.struct("*").alias("review")),
                dvd.select(F.struct("*").alias("dvd")),
            ]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            source_dfs = [
                batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
                for name in combined_df.columns
            ]
            self.apply(*source_dfs, batch_id)

        return for_each_batch(combined_df, process_batch, self.folder)

    def apply(self, reviews_df: DataFrame, dvd: DataFrame, batch_id: int) -> None:
        """Stage the batch's new DVDs, then release every new or buffered review with a matching DVD."""
        if self._reviews.has_run(batch_id):
            return
        stage_new_dvds(self.staged_dvds, dvd, "arrived_at", batch_id)
        if self._reviews.runs():
            reviews_df = reviews_df.union(
                self._reviews.read_open().select(*reviews_df.columns)
            )
        staged_dvds_df = self.staged_dvds.read().select(
            "dvdid", "genreid", F.lit("released").alias("status")
        )
        joined_df = lookup_join(reviews_df, staged_dvds_df, "dvdid").fillna(
            {"status": "waiting"}
        )
        self._reviews.advance(joined_df, F.col("status") == "waiting", batch_id)

    def read(self) -> DataFrame:
        """Return every review with its ``status`` and, if released, its DVD's ``genreid``."""
        return self._reviews.read()
