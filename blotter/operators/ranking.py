"""Shares, ranks and top-N filters over pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, rank, try_divide

from blotter.operators.joins import join_null_safe
from blotter.sources.scratch import materialize


def share_within(measure: str, group_cols: Sequence[str]) -> Column:
    """Return each row's fraction of its group total."""
    return try_divide(measure, F.sum(measure).over(Window.partitionBy(*group_cols)))


def rank_within(measure: str, group_cols: Sequence[str], dense: bool = False) -> Column:
    """Rank rows within each group by descending ``measure``. Ties leave gaps unless ``dense``."""
    rank_expr = dense_rank() if dense else rank()
    return rank_expr.over(Window.partitionBy(*group_cols).orderBy(desc(measure)))


def count_histogram(
    df: DataFrame, count_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count each group's rows at (``members``) and above (``members_above``) each count value.

    Counts that sum to n have fewer than sqrt(2n) distinct values, so a group's histogram fits in
    one window partition regardless of the group's size.
    """
    desc_window = Window.partitionBy(*group_cols).orderBy(desc(count_col))
    return (
        df.groupBy(*group_cols, count_col)
        .agg(count("*").alias("members"))
        .withColumn(
            "members_above", F.sum("members").over(desc_window) - col("members")
        )
    )


def top_with_ties(
    df: DataFrame, count_col: str, group_cols: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, for groups too large to sort in one task.

    Ranks are computed from the count histogram and joined back. All ties at the cutoff are kept.
    """
    df = materialize(df)
    ranks = (
        count_histogram(df, count_col, group_cols)
        .filter(col("members_above") < n)
        .select(
            *group_cols,
            count_col,
            (col("members_above") + 1).cast("int").alias(rank_col),
        )
    )
    return join_null_safe(df, materialize(ranks), [*group_cols, count_col])
