"""Predefined jobs that apply each operator to a full table in a corpus directory.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains the ``documents``, ``embeddings`` and
``pages`` Parquet tables. Vocabulary files are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.exact_dedup import find_exact_duplicates
from reelmart.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from reelmart.llm.license_scan import join_labels, scan_licenses
from reelmart.llm.packing import pack_documents
from reelmart.llm.segmentation import segment_texts
from reelmart.llm.simhash import find_near_duplicates
from reelmart.llm.substring_dedup import remove_repeated_spans
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.tokenizing import tokenizer_path
from reelmart.llm.top_k import quantize, top_k_inner_products
from reelmart.llm.url_filter import ALLOW, BLOCK, classify_urls
from reelmart.operators.literals import create_small_df
from reelmart.sources.workspace import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return F.expr("crc32(cast(doc_id AS string)) % 4 <=> 2")


def fit_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a language identification model on the labelled documents, excluding the holdout set."""
    return fit_language_model(documents.filter(~is_held_out()))


def pack_training_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, using id 0 as the end-of-document token."""
    return pack_documents(
        documents, tokenizer_path(BYTE_TOKENIZER), end_id=0, capacity=1024
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document, returning its text and the removed byte ranges."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(documents, removed_col="removed_spans").selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
        "removed_spans",
    )


def sentencepiece_nbest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three best segmentations, and whether each decodes to the original text."""
    segmentations = segment_texts(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL), n_best=3
    )
    return segmentations.withColumn("n_pieces", F.size("ids"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    return identify_language(
        documents.select("doc_id", "text"), fit_corpus_language_model(documents)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its cluster's smallest id, linking at Hamming distance <= 3."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each vector whose id is a multiple of 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep (the largest)."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's offset and checksum."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = new_folder(spark, "token-files")
    write_token_files(documents, output_dir, tokenizer_path(BYTE_TOKENIZER), end_id=2)
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).drop("url")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences, and return each document chunk's position and checksum."""
    return pack_training_documents(read_table(spark, data_dir, "documents")).drop("ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document using ``LICENSE_PHRASES`` and the templates, scored by maximum containment."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), LICENSE_PHRASES
    ).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        join_labels("phrases").alias("base_labels"),
        join_labels("phrases", "matches").alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )
