"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import create_small_df

SYLLABLES = "ka lo mi ne ru sa te vo wi zu ba de fé gü ñi".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row words key digest node number data document bucket draw names found a.b".split()
)


def generate_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def generate_low_quality_text(seed: int, num_words: int = 120) -> str:
    text = generate_text(seed, num_words)
    return (
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    )[seed % 3]


def make_edge_case_texts(first_id: int = 9000) -> list[tuple[int, str | None]]:
    """Return null, empty, blank, one-word, non-ASCII, repetitive and long texts with unique IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "word",
        "WORD",
        "Ünï ÇODE İß 😀😀 \x00 終わり ",
        "a" * 70_000,
        "to be or not " * 3_000,
        generate_text(first_id, 40_000),
    ]
    return list(enumerate(texts, first_id))


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
