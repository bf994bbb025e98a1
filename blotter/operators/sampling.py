"""Deterministic sampling that is reproducible from the keys alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, sha2

from blotter.operators.joins import join_null_safe


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], size: int
) -> DataFrame:
    """Sample the ``size`` rows with the smallest SHA-256 key hash from each stratum.

    Adds ``stratum_rows`` and a ``weight`` that scales the sample to the population. Spark applies
    the limit in each task before the shuffle, so a large stratum is never sorted as a whole.
    """
    hash_window = Window.partitionBy(*strata).orderBy(
        sha2(col(key).cast("string"), 256)
    )
    sampled = df.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= size
    )
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_null_safe(sampled.drop("draw"), stratum_sizes, strata).withColumn(
        "weight", weight
    )
