"""Deduplication operators that reduce each key to one row.

These use aggregations instead of window functions. Each task partially aggregates its rows before
the shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnotnull, max_by, struct, when

from blotter.functions.hashing import fingerprint


def deduplicate_by_key(df: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """Return one row per key with the ``keep`` columns, a ``copies`` count and ``in_conflict``.

    A key is ``in_conflict`` if its rows differ, in which case its values come from an arbitrary
    row. Full rows are compared by fingerprint, so only the ``keep`` columns need to be shuffled.
    """
    value_columns = [name for name in df.columns if name != key]
    output_columns = [name for name in keep if name != key]
    if any(dict(df.dtypes)[name] == "string" for name in output_columns):
        # Strings force a sort aggregate, where one struct is twice as fast as twenty columns.
        output_columns, first_row = [struct(*output_columns).alias("kept")], first(
            "kept"
        )
    else:
        # Fixed-width columns allow a hash aggregate, which avoids the sort.
        first_row = struct(*(first(name).alias(name) for name in output_columns))
    return (
        df.select(
            key, fingerprint(*value_columns).alias("fingerprint"), *output_columns
        )
        .groupBy(key)
        .agg(
            first_row.alias("kept"),
            count("*").alias("copies"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("in_conflict"),
        )
        .select(key, "kept.*", "copies", "in_conflict")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Tied rows must be exact duplicates."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("latest"))
    return latest_df.select(*keys, "latest.*")


def filter_newer_records(
    df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that are newer by ``order_by`` than every existing row with the same key."""
    version = struct(*order_by)
    existing_df = existing_df.select(
        col(key).alias("known_key"), version.alias("known_position")
    )
    is_superseded = (col(key) == col("known_key")) & (version <= col("known_position"))
    return df.join(existing_df, is_superseded, "left_anti")


def weighted_mode_per_key(
    df: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Return the non-null value with the highest total weight for each key.

    Ties are broken by the smallest value. A key with only null values gets null.
    """
    totals_df = df.groupBy(*keys, value_column).agg(
        F.sum(weight_column).alias(weight_column)
    )
    sort_key = when(isnotnull(value_column), struct(-col(weight_column), value_column))
    return totals_df.groupBy(*keys).agg(
        F.min(sort_key)[value_column].alias(value_column)
    )
