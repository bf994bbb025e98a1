"""Table constraints implemented as queries, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    when,
)

from blotter.functions.logic import any_of, first_match


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row count as ``rows``."""
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("rows"))
    return key_counts_df.filter(any_of(map(isnull, keys)) | (col("rows") > 1))


def null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each required ``column_name`` that contains nulls, with its null count as ``rows``."""
    null_counts_df = df.agg(
        *(count_if(isnull(name)).alias(name) for name in required_columns)
    )
    return null_counts_df.unpivot(
        [], list(required_columns), "column_name", "rows"
    ).filter(col("rows") > 0)


def aggregate_by_foreign_keys(
    facts: DataFrame,
    foreign_keys: Mapping[str, str],
    *aggregates: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a fact table by each of its foreign keys in a single pass.

    ``foreign_keys`` maps dimension names to fact columns. The result has ``dim_name``, the key
    cast to string (``member``), the ``by`` columns and the aggregates.
    """
    columns = list(foreign_keys.values())
    dim_name = first_match(
        (grouping(column) == 0, name) for name, column in foreign_keys.items()
    )
    member = coalesce(*(col(column).cast("string") for column in columns))
    return (
        facts.groupingSets([[*by, column] for column in columns], *by, *columns)
        .agg(dim_name.alias("dim_name"), *aggregates)
        .withColumn("member", member)
        .drop(*columns)
    )


def with_defaults(
    df: DataFrame,
    provided_columns: Column,
    schema: Mapping[str, str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Apply defaults to columns not in a row's ``provided_columns``, preserving explicit nulls."""
    return df.withColumns(
        {
            name: when(array_contains(provided_columns, name), col(name)).otherwise(
                lit(defaults.get(name)).cast(data_type)
            )
            for name, data_type in schema.items()
        }
    )
