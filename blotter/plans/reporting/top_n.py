"""Top-N measures computed from counts per group and member.

Each function returns detail rows plus one total row per group. Totals are flagged by ``is_total``
because null is a valid member. ``n`` is a column so that the limit can vary by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from blotter.operators.ranking import rank_within
from blotter.operators.totals import aggregate_levels


def top_areas(area_counts: DataFrame, by: Sequence[str], n: Column) -> DataFrame:
    """Return the areas in the top ``n`` dense ranks by ``crimes``, plus a total of all areas."""
    ranked_df = area_counts.withColumn(
        "area_rank", rank_within("crimes", by, dense=True)
    )
    is_total = col("is_total")
    return (
        _with_total(
            ranked_df,
            by,
            "area",
            F.min("area_rank").alias("area_rank"),
            F.sum("crimes").alias("crimes"),
            F.max(n).alias("ranks_shown"),
        )
        .filter(is_total | (col("area_rank") <= col("ranks_shown")))
        .withColumn("area_rank", when(~is_total, col("area_rank")))
        .select(*by, "is_total", "area", "area_rank", "crimes")
    )


def top_clusters(cluster_counts: DataFrame, by: Sequence[str], n: Column) -> DataFrame:
    """Return the top ``n`` selected clusters by crime count, plus a total of those returned.

    ``cluster_counts`` must contain ``crimes`` and ``arrests`` for all clusters, with ``is_chosen``
    flagging those that match the cluster filter. Only flagged clusters are ranked, but
    ``frequency`` and ``arrests_share`` use all clusters as the denominator.
    """
    group_window = Window.partitionBy(*by)
    top_df = (
        cluster_counts.withColumns(
            {
                f"all_{name}": F.sum(name).over(group_window)
                for name in ("crimes", "arrests")
            }
        )
        .filter("is_chosen")
        .withColumn("cluster_rank", rank_within("crimes", by))
        .filter(col("cluster_rank") <= n)
    )
    rollup_df = _with_total(
        top_df,
        by,
        "crime_cluster",
        F.min("cluster_rank").alias("cluster_rank"),
        F.sum("crimes").alias("crimes"),
        F.sum("arrests").alias("arrests"),
        try_divide(F.sum("crimes"), F.max("all_crimes")).alias("frequency"),
        try_divide(F.sum("arrests"), F.max("all_arrests")).alias("arrests_share"),
    )
    return rollup_df.withColumn(
        "cluster_rank", when(~col("is_total"), col("cluster_rank"))
    )


def _with_total(
    df: DataFrame, by: Sequence[str], member_col: str, *aggs: Column
) -> DataFrame:
    return aggregate_levels(df, {False: [*by, member_col], True: by}, "is_total", *aggs)
