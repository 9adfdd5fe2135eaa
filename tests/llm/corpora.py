"""Small test corpora. All texts in this module are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.tables import create_summary_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu fen gar hol".split()

# Names of the operators' output and intermediate columns, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = """score row words node root group rank shard slot source target place spans text_key kept toxicity ids
    start seed a.b""".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b "),
    (9004, "123 !!! 456"),
    (9005, "İstanbul ẞ ΟΔΟΣ 日本語 🙂 e\u0301 nul\x00byte no\u00a0break \u212a"),
    (9006, generate_text(9006, 12_000)),
    (9007, "w" * 20_000),
    (9008, generate_text(9008, 30)),
    (9008, generate_text(9008, 30)),
    (None, generate_text(9009, 30)),
    (-5, "One"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a partitioned (doc_id, text) DataFrame with extra columns that collide with operator column names."""
    df = create_summary_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
