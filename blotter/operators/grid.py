"""Neighbour searches on a square grid."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    when,
)

from blotter.operators.joins import union_by_name
from blotter.sources.scratch import materialize

# Cell size multiplier applied when retrying unresolved points on a coarser grid.
CELL_GROWTH_FACTOR = 4

_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def explode_neighbour_cells(df: DataFrame, cell_columns: Sequence[str]) -> DataFrame:
    """Replicate each row to its own cell (flagged ``is_own_cell``) and the eight adjacent cells."""
    return _explode_cell_offsets(df, cell_columns, _NEIGHBOUR_OFFSETS)


def explode_forward_neighbour_cells(
    df: DataFrame, cell_columns: Sequence[str]
) -> DataFrame:
    """Replicate each row to four neighbouring cells, so each adjacent cell pair is joined once."""
    return _explode_cell_offsets(
        df, cell_columns, [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]
    ).drop("is_own_cell")


def _explode_cell_offsets(
    df: DataFrame, cell_columns: Sequence[str], offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    y, x = cell_columns
    dy, dx = col("step")[0], col("step")[1]
    return (
        df.withColumn("step", explode(lit([list(offset) for offset in offsets])))
        .withColumns({y: col(y) + dy, x: col(x) + dx})
        .withColumn("is_own_cell", (dy == 0) & (dx == 0))
        .drop("step")
    )


def find_nearest_site(
    points: DataFrame, sites: DataFrame, label_column: str, cell_size: float
) -> DataFrame:
    """Return the label of the exact nearest site for distinct ``latitude, longitude`` points.

    Each point is joined only to sites in its 3x3 cell neighbourhood. The closest candidate is
    guaranteed to be the nearest site if it is within one cell width. Unresolved points are retried
    on a coarser grid. Ties are broken by the smallest label, and the label is null if ``sites`` is
    empty.
    """
    coord_columns = ["latitude", "longitude"]
    if sites.isEmpty():
        return points.select(
            *coord_columns,
            lit(None).cast(sites.schema[label_column].dataType).alias(label_column),
        )
    d_lat, d_lon = (col(name) - col(f"site.{name}") for name in coord_columns)
    sort_key = struct(
        (d_lat * d_lat + d_lon * d_lon).alias("squared"), f"site.{label_column}"
    )
    sites = sites.withColumn("site", struct(*coord_columns, label_column))

    resolved_dfs = []
    while not resolved_dfs or not points.isEmpty():
        cells = {f"{name}_cell": floor(col(name) / cell_size) for name in coord_columns}
        candidates_df = explode_neighbour_cells(
            sites.withColumns(cells).select(*cells, "site"), list(cells)
        )
        nearest_df = materialize(
            points.withColumns(cells)
            .join(candidates_df, list(cells), "left")
            .groupBy(*coord_columns)
            .agg(F.min(when(isnotnull("site"), sort_key)).alias("best"))
        )
        is_resolved = coalesce(col("best.squared") < cell_size**2, lit(False))
        resolved_dfs.append(
            nearest_df.filter(is_resolved).select(
                *coord_columns, f"best.{label_column}"
            )
        )
        points, cell_size = (
            nearest_df.filter(~is_resolved).select(*coord_columns),
            cell_size * CELL_GROWTH_FACTOR,
        )
    return union_by_name(resolved_dfs)
