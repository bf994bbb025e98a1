"""Connected components using joins and aggregations.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge list never grows, long paths shrink
geometrically, and salted joins mitigate skew at the centre node of a large component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from blotter.operators.joins import (
    join_salted,
    collect_salts,
    union_by_name,
    with_group_aggregates,
    with_salt,
)
from blotter.sources.scratch import repeat_until


def with_connected_component(
    df: DataFrame, node_column: str, pairs_df: DataFrame
) -> DataFrame:
    """Add ``component``: the smallest node in each row's connected component.

    ``pairs_df`` is a two-column edge list whose nodes can be of any orderable type. An isolated
    node is its own component.
    """
    src, dst = pairs_df.columns
    edges = (
        pairs_df.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    star_edges = repeat_until(
        edges, lambda current: _small_star(_large_star(current)), _is_star_forest
    )
    labelled_df = df.join(
        star_edges.toDF(node_column, "component"), node_column, "left"
    )
    return labelled_df.withColumn("component", coalesce("component", node_column))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with the minimum of that node and its neighbours."""
    salted_df = with_salt(edges, "high")
    min_neighbours_df = (
        union_by_name([salted_df.select("low", "salt"), edges.toDF("low", "lower")])
        .groupBy("low")
        .agg(F.min("lower").alias("lowest"), collect_salts())
    )
    joined_df = join_salted(salted_df, min_neighbours_df, ["low"])
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = with_group_aggregates(
        edges, ["high"], ["low"], {"lowest": F.min("low")}
    )
    return edges_with_min.select(
        high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
