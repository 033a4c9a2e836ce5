"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns. ``run`` materializes each result as Parquet in shared storage
before the next stage reads it, so losing an executor recomputes at most part of one stage.

Every stage tolerates nulls, duplicate rows, extra columns and empty input. The first stage drops
texts that are null or contain no letters, and the second removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.exact_dedup import drop_exact_duplicates
from reelmart.llm.language_id import filter_by_language_score
from reelmart.llm.queries import (
    fit_corpus_language_model,
    read_table,
    pack_training_documents,
)
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.substring_dedup import remove_repeated_spans
from reelmart.sources.workspace import materialize, scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely than not in one of the corpus's labelled languages.

    If there are no labelled documents to train on, only texts with no letters are dropped.
    """
    return filter_by_language_score(
        docs, fit_corpus_language_model(docs), min_score=0.5
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen text spans and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. All other rows pass through unchanged, including
    null or empty texts and duplicate rows.
    """
    wrapped_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    cleaned_df = remove_repeated_spans(wrapped_df, removed_col="removed")
    is_unchanged = F.size("removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return (
        cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks, with their token ids and positions in 1,024-token sequences."""
    return pack_training_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory's ``documents`` table and return the materialized chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, scratch)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
