"""Small synthetic corpora for the tests."""

import random

from reelmart.operators.literals import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_id",
    "_variant",
    "row",
    "place",
    "rank",
    "kept",
    "start",
    "length",
    "digest",
    "ids",
    "removed",
)

SYLLABLES = {
    "en": "th he in er an ing ly wh ed ou".split(),
    "de": "sch ei ch ung ä ge en ß ver ü".split(),
    "fr": "eau é oi que ment è aux ç le ier".split(),
}


def words(rng, count, language="en"):
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed, num_sentences, language="en"):
    rng = random.Random(seed)
    return "".join(
        " ".join(words(rng, rng.randint(1, 20), language)).capitalize()
        + rng.choice([". ", ".\n", "? "])
        for _ in range(num_sentences)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!!",
    "Two Words",
    "  two\x0bWORDS ",
    "É é\u00a0non\u2003breaking \u00a0 spaces\u0085  and\r\n\r\n  lines's ,. 'll.",
    "これは文です。もう一つ！😀 emoji\x00nul\ufeff",
    "a  <|endoftext|> b,<|endoftext|>.",
    "z" * 5_000,
    generate_text("long", 4_000),
]
# Edge-case texts, followed by a duplicate row, one id with two texts, null ids, and boundary ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=900),
    (950, generate_text("twice", 6)),
    (950, generate_text("twice", 6)),
    (951, generate_text("one", 6)),
    (951, generate_text("other", 6)),
    (None, generate_text("nameless", 6)),
    (None, generate_text("twice", 6)),
    (-(2**63), generate_text("lowest", 3)),
    (2**63 - 2, generate_text("highest", 3)),
]
# A group of exact duplicates, a group of near-duplicates, and unrelated texts.
SKEWED_ROWS = [
    *((i, generate_text("copied", 6)) for i in range(60)),
    *((i, f"{generate_text('edited', 40)} {i}") for i in range(60, 180)),
    *((i, generate_text(i, 3)) for i in range(180, 330)),
]


def documents(spark, rows, partitions=3):
    """Create a repartitioned documents DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    return df.selectExpr(
        "*",
        *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b`",
    )


def by_id(row):
    """Return a sort key that orders rows by id, nulls last."""
    return row[0] is None, row[0]
