"""Detail rows and totals in a single aggregation, using grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping_id

from blotter.functions.labels import decode


def aggregate_levels(
    df: DataFrame,
    levels: Mapping[object, Sequence[str]],
    level_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate at several levels, given as a mapping from label to grouping columns.

    Columns outside a level's grouping set are null. The label distinguishes these totals from
    groups whose key is actually null.
    """
    group_cols = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )
    labels_by_id = {
        sum(
            1 << bit
            for bit, name in enumerate(reversed(group_cols))
            if name not in level
        ): label
        for label, level in levels.items()
    }
    grouped = df.groupingSets([list(level) for level in levels.values()], *group_cols)
    result = grouped.agg(
        *aggregates, decode(grouping_id(), labels_by_id).alias(level_col)
    )
    return result.select(level_col, *result.columns[:-1])
