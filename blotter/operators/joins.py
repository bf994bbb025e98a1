"""Multi-step join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from blotter.functions.logic import all_of

# Maximum number of salt buckets per group. Unused buckets add no overhead.
SALT_BUCKETS = 4096
LETTER_SALT_BUCKETS = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_salt(df: DataFrame, *id_cols: str) -> DataFrame:
    """Add a retry-safe ``salt`` by hashing the columns that identify a row within its group."""
    return df.withColumn(
        "salt", pmod(xxhash64(*id_cols), lit(SALT_BUCKETS)).cast("smallint")
    )


def collect_salts() -> Column:
    """Collect each group's distinct salts into the ``salts`` column required by ``join_salted``."""
    return collect_set("salt").alias("salts")


def join_salted(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join group-level columns onto salted rows, spreading skewed keys across tasks.

    ``groups_df`` has one row per key, with ``salts`` from ``collect_salts``. Each row is replicated
    once per salt, so a single-row group needs one copy and the largest need ``SALT_BUCKETS``.
    """
    replicated = groups_df.withColumn("salt", explode("salts")).drop("salts")
    return join_null_safe(
        salted_df, hint_shuffle_join(replicated), [*keys, "salt"]
    ).drop("salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add group aggregates to each row, using a salted join instead of a window to handle skew."""
    salted = with_salt(df, *id_cols)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return join_salted(
        salted, salted.groupBy(*keys).agg(*agg_exprs, collect_salts()), keys
    )


def lookup_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Inner join to a lookup table with one row per key, salting the join to handle skew."""
    salted = with_salt(df, *id_cols)
    salts_by_key = salted.groupBy(*keys).agg(collect_salts())
    return join_salted(salted, join_null_safe(salts_by_key, lookup_df, keys), keys)


def join_letter_codes(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a free-text code that is heavily skewed towards a few uppercase letters.

    Spark broadcasts ``lookup_df`` when it is small. If invalid codes make it too large, salting on
    the ``salt_by`` column still spreads each letter across many tasks.
    """
    num_salts = when(col(key).isin(*ascii_uppercase), LETTER_SALT_BUCKETS).otherwise(1)
    salted = df.withColumn("letter_salt", pmod(F.hash(salt_by), num_salts))
    replicated = lookup_df.withColumn(
        "letter_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "letter_salt"], how).drop("letter_salt")


def hint_shuffle_join(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimate ignores the rows added by ``explode``."""
    return exploded_df.hint("merge")


def range_lookup(
    df: DataFrame,
    key: str,
    ranges_df: DataFrame,
    low: str,
    high: str,
    bucket_width: int,
) -> DataFrame:
    """Left join each row to every range that contains its integer key, with inclusive bounds.

    Ranges are bucketed so that Spark can use an equi-join instead of a nested loop join.
    """
    low_bucket, high_bucket, key_bucket = (
        floor(col(name) / bucket_width) for name in (low, high, key)
    )
    bucketed = ranges_df.withColumn(
        "bucket", explode(sequence(low_bucket, high_bucket))
    )
    condition = (key_bucket == col("bucket")) & col(key).between(col(low), col(high))
    return df.join(bucketed, condition, "left").drop("bucket")
