"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id row salt size score shard slot spans node words copies order piece label toxicity offset "
    "segment ticket rows listed vector block position archive a.b"
).split()


def generate_text(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate random sentences of synthetic words."""
    words = (f"w{rng.randrange(vocab_size)}x" for _ in range(num_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def tokenize(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
