"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that could collide with the operators' output or internal columns, or that need quoting.
EXTRA_COLUMNS = [
    "key",
    "row",
    "count",
    "words",
    "digest",
    "size",
    "id",
    "first",
    "a.b",
    "x`y",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "ré", "sa", "to", "vi", "zu"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


# Null IDs and texts, blank and very long texts, a duplicate row, and an ID with two texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "ÉA İ ß 😀 \x00 one\u00a0word"),
    (904, generate_text(904, 60_000)),
    (905, "x" * 300_000),
    (906, generate_text(906, 40)),
    (906, generate_text(906, 40)),
    (907, generate_text(907, 40)),
    (907, generate_text(908, 40)),
    (None, generate_text(909, 40)),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with each extra column set to its name."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return docs.select("*", *[F.lit(name).alias(name) for name in EXTRA_COLUMNS])


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Check that the extra columns are intact and return the given columns as sorted tuples."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert not [name for name in df.columns if name.startswith("_")]
    assert all(row[name] == name for row in rows for name in EXTRA_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
