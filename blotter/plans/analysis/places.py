"""Spatial crime analysis: grid counts, hotspots, crime series and patrol centroids.

Facts are first aggregated to grid cells or distinct points. Neighbours are then found with
equi-joins on cell indices, so dense locations cost no more than sparse ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from blotter.operators.graph import with_connected_component
from blotter.operators.grid import (
    explode_forward_neighbour_cells,
    explode_neighbour_cells,
)
from blotter.operators.joins import (
    join_salted,
    hint_shuffle_join,
    collect_salts,
    with_group_aggregates,
    with_salt,
)
from blotter.operators.sequences import with_session_start
from blotter.plans.reporting.model import COORDINATES, in_model_period
from blotter.plans.warehouse.fact import is_arrest
from blotter.sources.constants import create_literal_df
from blotter.sources.scratch import materialize

CELLS_PER_DEGREE = 256
# Upper bound on cells per grid row, since coordinates have at most three integer digits.
GRID_WIDTH = 2_000 * CELLS_PER_DEGREE
CELL_KEY = ("cell_y", "cell_x")
LOCATION_COLUMNS = ("report_date", "latitude", "longitude")


def filter_geolocated_facts(facts: DataFrame) -> DataFrame:
    """Keep facts in the model period that have plausible coordinates, and add their grid cell.

    The city has positive latitude and negative longitude, so nulls, zeros and sign errors are
    dropped.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    cell_indices = {
        name: floor(degrees.cast("double") * CELLS_PER_DEGREE).cast("int")
        for name, degrees in zip(CELL_KEY, (latitude, longitude))
    }
    return facts.filter(
        in_model_period() & (latitude > 0) & (longitude < 0)
    ).withColumns(cell_indices)


def aggregate_yearly_cells(facts: DataFrame) -> DataFrame:
    """Count crimes and arrests per year and grid cell."""
    return (
        filter_geolocated_facts(facts)
        .groupBy(F.year("report_date").alias("report_year"), *CELL_KEY)
        .agg(count("*").alias("crimes"), count_if(is_arrest()).alias("arrests"))
    )


def with_nearby_crimes(cells: DataFrame) -> DataFrame:
    """Add ``nearby_crimes``, the total crime count of each cell and its eight neighbours."""
    is_own_cell = col("is_own_cell")
    return (
        explode_neighbour_cells(cells, CELL_KEY)
        .groupBy("report_year", *CELL_KEY)
        .agg(
            *(
                F.max(when(is_own_cell, col(name))).alias(name)
                for name in ("crimes", "arrests")
            ),
            F.sum("crimes").alias("nearby_crimes"),
        )
        .dropna(subset="crimes")
    )


def find_hotspot_regions(cells: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Group each year's hotspot cells into regions connected by a shared side or corner."""
    year_cell_key = ["report_year", *CELL_KEY]
    cells = materialize(cells.select(*year_cell_key, "crimes"))
    yearly_totals = cells.groupBy("report_year").agg(
        F.sum("crimes").alias("year_crimes"), count("*").alias("year_cells")
    )
    year, y, x = (col(name).cast("bigint") for name in year_cell_key)
    hotspots = materialize(
        cells.join(yearly_totals, "report_year")
        .filter(
            col("crimes") * col("year_cells") >= col("year_crimes") * mean_multiplier
        )
        .select(
            *year_cell_key,
            "crimes",
            ((year * GRID_WIDTH + y) * GRID_WIDTH + x).alias("node"),
        )
    )
    neighbours = explode_forward_neighbour_cells(
        hotspots.select(*year_cell_key, col("node").alias("neighbour")), CELL_KEY
    )
    edges = hotspots.join(hint_shuffle_join(neighbours), year_cell_key).select(
        "node", "neighbour"
    )
    min_cell = F.min(struct(*CELL_KEY))
    aggregates = {
        "region_y": min_cell["cell_y"],
        "region_x": min_cell["cell_x"],
        "region_cells": count("*"),
        "region_crimes": F.sum("crimes"),
    }
    components = with_connected_component(hotspots, "node", edges)
    return with_group_aggregates(
        components, ["component"], ["node"], aggregates
    ).select(*year_cell_key, *aggregates)


def find_crime_series(facts: DataFrame, max_days: int = 3) -> DataFrame:
    """Link geolocated facts in the same or adjacent cells, at most ``max_days`` apart, into series.

    Time slots are short enough that all facts in a (cell, slot) bucket are linked. Each cell's
    buckets are sessionized and only sessions become graph nodes, so denser cells have fewer nodes.
    """
    bucket_key = [*CELL_KEY, "slot"]
    slot = floor(unix_date("report_date") / (max_days + 1)).alias("slot")
    salted = with_salt(
        filter_geolocated_facts(facts).select(
            "crime_key", "report_date", *CELL_KEY, slot
        ),
        "crime_key",
    )
    buckets = salted.groupBy(*bucket_key).agg(
        F.min("crime_key").alias("first_key"),
        count("*").alias("facts"),
        F.min("report_date").alias("since"),
        F.max("report_date").alias("until"),
        collect_salts(),
    )
    session_id = F.min("first_key").over(Window.partitionBy(*CELL_KEY, "session_start"))
    sessionized = with_session_start(buckets, CELL_KEY, "since", "until", lit(max_days))
    buckets = materialize(sessionized.withColumn("run", session_id))

    aggregates = {
        "series_id": F.min("first_key"),
        "series_size": F.sum("facts"),
        "first_date": F.min("since"),
        "last_date": F.max("until"),
    }
    components = with_connected_component(
        buckets, "run", _find_edges_between_cells(buckets, max_days)
    )
    series = with_group_aggregates(components, ["component"], bucket_key, aggregates)
    multi_crime_series = series.filter(col("series_size") > 1)
    return join_salted(salted, multi_crime_series, bucket_key).select(
        "crime_key", *aggregates
    )


def _find_edges_between_cells(buckets: DataFrame, max_days: int) -> DataFrame:
    """Return edges between sessions in adjacent cells that are at most ``max_days`` apart."""
    other_buckets = buckets.select(
        *CELL_KEY, "slot", struct("run", "since", "until").alias("other")
    )
    nearby_slots = sequence(col("slot") - 1, col("slot") + 1)
    neighbours = explode_forward_neighbour_cells(other_buckets, CELL_KEY).withColumn(
        "slot", explode(nearby_slots)
    )
    gap_days = greatest(
        datediff("since", "other.until"), datediff("other.since", "until")
    )
    candidates = buckets.join(hint_shuffle_join(neighbours), [*CELL_KEY, "slot"])
    return candidates.filter(gap_days <= max_days).select(
        "run", col("other.run").alias("neighbour")
    )


class Centroid(NamedTuple):
    latitude: float
    longitude: float
    crimes: int


def fit_patrol_centroids(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Run k-means on geolocated facts, initialised at the mean position of each ``area``.

    Only centroids are collected to the driver between iterations: one per area, so at most 10,000.
    """
    spark = facts.sparkSession
    coordinates = [col(name).cast("double").alias(name) for name in COORDINATES]
    points = materialize(
        filter_geolocated_facts(facts).groupBy("area", *coordinates).count()
    )

    def compute_centroids(df: DataFrame, group_col: str) -> dict[str | int, Centroid]:
        weight = col("count")
        centroids_df = df.groupBy(group_col).agg(
            *(F.sum(col(name) * weight) / F.sum(weight) for name in COORDINATES),
            F.sum(weight),
        )
        return {key: Centroid(*values) for key, *values in centroids_df.collect()}

    initial_centroids = compute_centroids(points.dropna(subset="area"), "area")
    areas = sorted(initial_centroids)
    centroids = [initial_centroids[area] for area in areas]
    distances = array(
        *(_squared_distance(col("centres")[i]) for i in range(len(centroids)))
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    for _ in range(iterations if centroids else 0):
        # Pass centroids as data rather than literals so generated code is reused across iterations.
        centroid_array = create_literal_df(
            spark, [[centroids]], "centres array<array<double>>"
        ).scalar()
        distances_df = points.withColumn("centres", centroid_array).withColumn(
            "distances", distances
        )
        updated = compute_centroids(
            distances_df.withColumn("centre", nearest_index), "centre"
        )
        centroids = [
            updated.get(i, old._replace(crimes=0)) for i, old in enumerate(centroids)
        ]
    return create_literal_df(
        spark,
        [(area, *centroid) for area, centroid in zip(areas, centroids)],
        "start_area string, latitude double, longitude double, crimes bigint",
    )


def _squared_distance(centroid: Column) -> Column:
    lat_diff = col("latitude") - centroid[0]
    lon_diff = col("longitude") - centroid[1]
    return lat_diff * lat_diff + lon_diff * lon_diff
