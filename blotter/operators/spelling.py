"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    left,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from blotter.functions.hashing import DIGEST_COLUMNS, digest
from blotter.operators.joins import with_group_aggregates


def find_one_edit_edges(
    df: DataFrame, node_col: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return edges that connect a group's distinct strings that differ by one code point.

    Two strings are one edit apart if and only if they share a pattern ``prefix?suffix``, where
    ``?`` is zero or one code point. Each pattern's strings are linked to its smallest node, so the
    edge count is linear rather than quadratic. The alphabet size bounds the strings per pattern.
    """
    length = F.length(text_col)
    # Step 2i inserts the wildcard before code point i; step 2i + 1 replaces that code point.
    step = col("step")
    prefix = left(text_col, shiftright(step, 1))
    suffix = substr(text_col, shiftright(step + 1, 1) + 1)
    patterns = (
        _filter_candidates_by_half(df, node_col, text_col, group_cols)
        .withColumn("step", explode(sequence(lit(0), length * 2)))
        .select(node_col, *digest(*group_cols, prefix, suffix))
    )
    min_node = F.min(node_col).over(Window.partitionBy(*DIGEST_COLUMNS))
    return patterns.select(node_col, min_node.alias("hub")).filter(
        col(node_col) != col("hub")
    )


def _filter_candidates_by_half(
    df: DataFrame, node_col: str, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Drop strings that cannot match before generating patterns, which is quadratic in length.

    A single edit leaves the first or second half of the shorter string unchanged. Each string
    emits its halves as blocking keys, both as the shorter and as the longer string of a pair.
    """
    blocking_keys = []
    for shorter_length in (F.length(text_col), F.length(text_col) - 1):
        half_length = shiftright(shorter_length, 1)
        for side, half in enumerate(
            (left(text_col, half_length), right(text_col, half_length))
        ):
            blocking_keys.append(xxhash64(*group_cols, shorter_length, lit(side), half))
    blocks = df.select(node_col, explode(array(*blocking_keys)).alias("half"))
    block_sizes = with_group_aggregates(
        blocks, ["half"], [node_col], {"offers": count("*")}
    )
    return df.join(block_sizes.filter(col("offers") > 1), node_col, "left_semi")
