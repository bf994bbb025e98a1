"""Audit the values in the staged reports that the load repairs or overrides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, year

from blotter import rules
from blotter.functions.text import normalise_code
from blotter.operators.integrity import aggregate_by_foreign_keys
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse.dimensions import build_dimension, source_columns
from blotter.plans.warehouse.fact import clean_reports, cleaned
from blotter.schemas import DIMENSIONS, FOREIGN_KEYS
from blotter.sources.constants import create_literal_df

# These dimensions are derived from the reports. Districts and statuses have reference lists.
_DERIVED_DIMENSIONS = ("crime", "sex", "ethnicity", "location_type", "weapon")
_LETTER_CODES = ("victim_sex", "victim_ethnicity", "status")

ORPHAN_CHECK_COLUMNS = (
    "report_date",
    "district",
    "status",
    *source_columns(_DERIVED_DIMENSIONS),
)
REPAIRED_COLUMNS = (
    "report_date",
    "district",
    "victim_age",
    "latitude",
    "longitude",
    *_LETTER_CODES,
    *source_columns(["location_type", "weapon"]),
)


def find_orphan_codes(staged: DataFrame, district_list: DataFrame) -> DataFrame:
    """Return the staged codes, including null, that have no matching dimension member."""
    reports = clean_reports(staged, staged.columns)
    dim_tables = {
        "district": district_list,
        "status": create_literal_df(
            staged.sparkSession, zip(rules.STATUS_KEYS), "status string"
        ),
        **{name: build_dimension(name, reports) for name in _DERIVED_DIMENSIONS},
    }
    members = union_by_name(
        table.select(
            lit(name).alias("dim_name"),
            col(DIMENSIONS[name].key).cast("string").alias("member"),
        )
        for name, table in dim_tables.items()
    )
    normalised = staged.withColumns(
        {name: normalise_code(col(name)) for name in _LETTER_CODES}
    )
    return (
        aggregate_by_foreign_keys(
            normalised, FOREIGN_KEYS, *_count_and_date_range_aggs()
        )
        .join(members, ["dim_name", "member"], "left_anti")
        .withColumnRenamed("member", "orphan_key")
    )


def count_repairs(staged: DataFrame) -> DataFrame:
    """Return the count and share of reports affected by each cleaning rule, per year."""

    def is_replaced(name: str) -> Column:
        return ~cleaned(name).eqNullSafe(normalise_code(col(name)))

    def is_dropped(name: str) -> Column:
        return isnotnull(name) & (cleaned(name) != col(name))

    def is_nullified(name: str) -> Column:
        return isnotnull(name) & cleaned(name).isNull()

    repair_conditions = {
        "district_missing": isnull("district"),
        "age_negative": col("victim_age") < 0,
        "age_zero": is_nullified("victim_age"),
        "sex_replaced": is_replaced("victim_sex"),
        "ethnicity_replaced": is_replaced("victim_ethnicity"),
        "location_type_dropped": is_dropped("location_type"),
        "weapon_dropped": is_dropped("weapon"),
        "status_unknown": cleaned("status") == rules.UNKNOWN_STATUS,
        "coordinate_zero": is_nullified("latitude") | is_nullified("longitude"),
    }
    repair_counts = (
        count_if(condition).alias(name) for name, condition in repair_conditions.items()
    )
    return (
        staged.groupBy(year("report_date").alias("report_year"))
        .agg(count("*").alias("facts"), *repair_counts)
        .unpivot(
            ["report_year", "facts"], list(repair_conditions), "repair_name", "reports"
        )
        .filter(col("reports") > 0)
        .withColumn("report_share", col("reports") / col("facts"))
        .drop("facts")
    )


def find_area_mismatches(staged: DataFrame, district_list: DataFrame) -> DataFrame:
    """Count the reports in each district whose stated area differs from the district list."""
    area_lookup = district_list.select(
        "district", col("area_code").alias("listed_area")
    ).dropna()
    district_total = F.sum("reports").over(Window.partitionBy("district"))
    return (
        staged.filter(isnotnull("area_code"))
        .groupBy("district", col("area_code").alias("stated_area"))
        .agg(*_count_and_date_range_aggs())
        .join(area_lookup, "district")
        .select(
            "district",
            "stated_area",
            "listed_area",
            "reports",
            "first_date",
            "last_date",
        )
        .withColumn("district_share", col("reports") / district_total)
        .filter(col("stated_area") != col("listed_area"))
    )


def _count_and_date_range_aggs() -> list[Column]:
    return [
        count("*").alias("reports"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    ]
