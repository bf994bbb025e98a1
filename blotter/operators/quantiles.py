"""Exact quantiles for low-cardinality values, such as ages or days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count ``rows`` per group and value, and add the cumulative counts used by ``percentile``.

    Only the histogram is shuffled and sorted, so large groups do not cause skew.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.sum(when(isnotnull(value_col), col("rows")))
    return (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "reached": non_null_count.over(running_window),
                "valued": non_null_count.over(full_window),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a ``cumulative_histogram``.

    This is the smallest value with at least ``percent``% of rows at or below it, ignoring nulls.
    """
    return F.min(when(col("reached") * 100 >= col("valued") * percent, col(value_col)))
