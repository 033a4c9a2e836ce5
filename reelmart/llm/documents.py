"""Document keys for corpora whose ids may be null or duplicated.

A document is identified by its id and text. Rows that match on both are the same document, and rows
that share only an id are different documents. Null ids sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import NO_HOT_KEYS, lookup_join
from reelmart.operators.ranking import top_n_per_group
from reelmart.sources.workspace import materialize

DOC_KEY_COLUMNS = ["_id", "_variant"]
MAX_ID = 2**63 - 1


def identity(id_col: str, text_col: str) -> list[Column]:
    """Return the two ``DOC_KEY_COLUMNS`` expressions, which are never null and sort by id."""
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID)).alias("_id"),
        F.xxhash64(F.isnull(id_col), text_bytes(text_col)).alias("_variant"),
    ]


def text_bytes(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select only ``doc_id``, ``text`` as bytes and any ``extra_cols``."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_bytes(text_col).alias("text"),
        *extra_cols
    )


def filter_documents(
    docs: DataFrame, keep_flags_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each document flagged as ``kept``.

    ``keep_flags_df`` has one row per ``DOC_KEY_COLUMNS`` key, with ``kept`` and its row count, ``n_rows``.
    Texts are anti-joined against only the dropped keys, and aren't shuffled if those can be broadcast.

    Among duplicate rows, the one whose other columns sort first as a string is kept. Each task deduplicates
    locally before the shuffle. This sorts the texts, so it is skipped if there are no duplicates.
    """
    affected_keys_df = keep_flags_df.filter("NOT kept OR n_rows > 1").select(
        *DOC_KEY_COLUMNS, "kept", "n_rows"
    )
    affected_keys_df = materialize(affected_keys_df, "surplus-documents")
    keyed_df = docs.select(F.struct("*").alias("row"), *identity(id_col, text_col))
    if not affected_keys_df.filter("n_rows > 1").isEmpty():
        keyed_df = top_n_per_group(
            keyed_df,
            DOC_KEY_COLUMNS,
            [F.col("row").dropFields(text_col).cast("string")],
        )
    dropped_keys_df = affected_keys_df.filter("NOT kept").select(*DOC_KEY_COLUMNS)
    return lookup_join(
        keyed_df, dropped_keys_df, DOC_KEY_COLUMNS, "left_anti", hot=NO_HOT_KEYS
    ).select("row.*")
