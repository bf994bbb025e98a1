"""Parse the city's district list and infer the area and bureau of unlisted districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from blotter import rules
from blotter.functions.counting import count_reports
from blotter.functions.parsing import CODE, MEASUREMENT
from blotter.functions.text import blank_to_null, title_case
from blotter.operators.dedupe import weighted_mode_per_key
from blotter.operators.joins import range_lookup, union_by_name

_LIST_FORMATS = {
    "repdist": CODE,
    "prec": CODE,
    "shape_area": MEASUREMENT,
    "shape_length": MEASUREMENT,
}


def cast_district_list(raw_df: DataFrame) -> DataFrame:
    """Cast the city's district list to its target types. Unparseable values become null."""
    parsed_cols = {name: fmt.parse(col(name)) for name, fmt in _LIST_FORMATS.items()}
    return raw_df.select(
        parsed_cols["repdist"].alias("district"),
        parsed_cols["prec"].alias("area_code"),
        blank_to_null(col("bureau")).alias("bureau"),
        parsed_cols["shape_area"].alias("shape_area"),
        parsed_cols["shape_length"].alias("shape_length"),
    )


def find_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Return values that ``cast_district_list`` cannot cast, by ``repdist`` and ``column_name``."""
    return union_by_name(
        raw_df.filter(~fmt.accepts(col(name), or_blank=True)).select(
            "repdist", lit(name).alias("column_name"), col(name).alias("value")
        )
        for name, fmt in _LIST_FORMATS.items()
    )


def listed_districts(reports: DataFrame, district_list: DataFrame) -> DataFrame:
    """Return each listed district with the most frequently reported name for its area code."""
    name_variants = reports.groupBy("area_code", col("area_name").alias("area"))
    name_counts = name_variants.agg(count_reports(reports).alias("reports"))
    area_names = weighted_mode_per_key(name_counts, ["area_code"], "area", "reports")
    # Safe to broadcast: area codes have four digits, so there are at most 10,000 names.
    return district_list.join(broadcast(area_names), "area_code", "left").select(
        "district",
        "area",
        title_case(col("bureau")).alias("bureau"),
        "shape_area",
        "shape_length",
    )


def unlisted_districts(reports: DataFrame, known_districts: DataFrame) -> DataFrame:
    """Return reported districts missing from ``known_districts``, with their report counts."""
    return (
        reports.filter(col("district") != rules.UNKNOWN_CODE)
        .groupBy("district")
        .agg(count_reports(reports).alias("reports"))
        .join(known_districts, "district", "left_anti")
    )


def block_ranges(listed: DataFrame) -> DataFrame:
    """Return the district number range per area and bureau, expanded to block boundaries."""

    def floor_to_block(col_name: str) -> Column:
        return floor(col(col_name) / rules.DISTRICT_BLOCK) * rules.DISTRICT_BLOCK

    district_ranges = listed.groupBy("area", "bureau").agg(
        count("*").alias("known_districts"),
        F.min("district").alias("first_known"),
        F.max("district").alias("last_known"),
    )
    return district_ranges.withColumns(
        {
            "block_start": floor_to_block("first_known").cast("smallint"),
            "block_end": (floor_to_block("last_known") + rules.DISTRICT_BLOCK - 1).cast(
                "smallint"
            ),
        }
    )


def _join_to_blocks(districts: DataFrame, blocks: DataFrame) -> DataFrame:
    return range_lookup(
        districts, "district", blocks, "block_start", "block_end", rules.DISTRICT_BLOCK
    )


def block_coverage(reports: DataFrame, district_list: DataFrame) -> DataFrame:
    """Count the unlisted districts and their reports in each block range."""
    blocks = block_ranges(listed_districts(reports, district_list))
    joined_df = _join_to_blocks(unlisted_districts(reports, district_list), blocks)
    return (
        union_by_name([blocks, joined_df.filter(isnotnull("block_start"))])
        .groupBy(*blocks.columns)
        .agg(
            count("district").alias("missing_districts"),
            zeroifnull(F.sum("reports")).alias("missing_reports"),
        )
    )


def place_districts(districts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each district the area and bureau of its block, if exactly one block matches."""
    match_count = count("block_start")
    return (
        _join_to_blocks(districts, blocks)
        .groupBy("district")
        .agg(
            *(
                when(match_count == 1, F.max(name)).alias(name)
                for name in ("area", "bureau")
            ),
            match_count.alias("blocks"),
        )
    )


def unplaced_districts(reports: DataFrame, district_list: DataFrame) -> DataFrame:
    """Return the unlisted districts that match no block or multiple blocks."""
    blocks = block_ranges(listed_districts(reports, district_list))
    assignments = place_districts(unlisted_districts(reports, district_list), blocks)
    return assignments.filter(col("blocks") != 1).select("district", "blocks")
