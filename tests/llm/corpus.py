"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENT_DDL = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row block seat shard slot range head content words bytes size group lot id label score "
    "start stop fingerprint position n_tokens token_tree _salt _count _edited a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", None),
    (4, "One", None),
    (5, "ONE", "b"),
    (6, "É é İ \x00 😋 中文\x1c<|endoftext|>", "b"),
    (7, generate_text(1, 40_000), "c"),
    (8, "x" * 70_000, "c"),
    (9, generate_text(2, 90), "a"),
    (9, generate_text(2, 90), "a"),
    (9, generate_text(3, 90), "b"),
    (None, generate_text(4, 90), "b"),
    (-(2**63), "lowest id", "é"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text[, source]) rows, adding columns with conflicting names."""
    docs = create_df(
        spark, [(*row, None)[:3] for row in rows], DOCUMENT_DDL
    ).repartition(3)
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def lower_ascii(text: str | None) -> bytes:
    return (text or "").encode().lower()
