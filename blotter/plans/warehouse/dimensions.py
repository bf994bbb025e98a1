"""Build the seven dimension tables from cleaned reports.

Reports are pre-aggregated by code and description, so text is normalised once per distinct
variant rather than once per report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from blotter import rules
from blotter.functions.counting import count_reports
from blotter.functions.labels import decode
from blotter.functions.text import title_case
from blotter.operators.dedupe import weighted_mode_per_key
from blotter.operators.joins import union_by_name
from blotter.plans.warehouse import districts
from blotter.schemas import DIMENSIONS, FACT_SCHEMA
from blotter.sources.constants import create_literal_df

# Staged (code, description) column pairs used to infer labels.
DESCRIBED_CODES = {
    "area": ("area_code", "area_name"),
    "crime": ("main_crime", "crime_name"),
    "location_type": ("location_type", "location_type_name"),
    "weapon": ("weapon", "weapon_name"),
}

# Dimensions whose labels are inferred from reports and may therefore be missing or ambiguous.
INFERRED_DIMENSIONS = ("crime", "district", "location_type", "weapon")

_FIXED_LABELS = {
    "ethnicity": rules.ETHNICITY_LABELS,
    "sex": rules.SEX_LABELS,
    "status": rules.STATUS_NAMES,
}


def source_columns(dim_names: Iterable[str]) -> list[str]:
    """Return the report columns required to build the given dimensions."""
    columns = []
    for name in dim_names:
        label_source_cols = DESCRIBED_CODES.get(
            "area" if name == "district" else name, ()
        )
        columns += [DIMENSIONS[name].fact_column, *label_source_cols]
    return list(dict.fromkeys(columns))


def build_dimension(
    name: str, reports: DataFrame, district_list: DataFrame | None = None
) -> DataFrame:
    """Build a dimension with its unknown member. Only ``district`` requires ``district_list``."""
    if name == "crime":
        return _build_crime_dimension(reports)
    if name == "district":
        return _build_district_dimension(reports, district_list)
    if name in DESCRIBED_CODES:
        return _build_described_dimension(name, reports)
    members = _build_decoded_dimension(name, reports)
    if name == "status":
        return members.withColumn(
            "person_type", decode(col("status"), rules.PERSON_TYPES)
        )
    return members


def dimension_findings(
    name: str, staged_df: DataFrame, district_list: DataFrame | None = None
) -> DataFrame:
    """Return data quality findings (missing or ambiguous values) for an inferred dimension."""
    if name != "district":
        return _description_findings(name, staged_df)
    unassigned = districts.unplaced_districts(staged_df, district_list).select(
        lit(name).alias("dim_name"),
        col("district").alias("code"),
        when(col("blocks") == 0, "in_no_block")
        .otherwise("in_several_blocks")
        .alias("finding"),
    )
    return union_by_name([_description_findings("area", staged_df), unassigned])


def _unknown_member(spark: SparkSession, name: str) -> DataFrame:
    dimension = DIMENSIONS[name]
    schema = f"{dimension.key} {FACT_SCHEMA[dimension.fact_column]}"
    return create_literal_df(spark, [[dimension.unknown]], schema)


def _count_label_variants(name: str, reports: DataFrame) -> DataFrame:
    """Count ``reports`` per ``code`` and ``label``, then title-case labels except area names."""
    variants = reports.groupBy(*DESCRIBED_CODES[name]).agg(count_reports(reports))
    counts = variants.toDF("code", "label", "reports")
    return (
        counts
        if name == "area"
        else counts.withColumn("label", title_case(col("label")))
    )


def _most_common_labels(name: str, reports: DataFrame) -> DataFrame:
    modes = weighted_mode_per_key(
        _count_label_variants(name, reports), ["code"], "label", "reports"
    )
    return modes.toDF(DIMENSIONS[name].key, DIMENSIONS[name].label)


def _build_crime_dimension(reports: DataFrame) -> DataFrame:
    name_override = title_case(decode(col("crime"), rules.CRIME_NAME_OVERRIDES))
    return _most_common_labels("crime", reports).withColumn(
        "crime_name", coalesce(name_override, "crime_name", lit(rules.UNKNOWN_LABEL))
    )


def _build_district_dimension(
    reports: DataFrame, district_list: DataFrame
) -> DataFrame:
    listed = districts.listed_districts(reports, district_list)
    unlisted = districts.unlisted_districts(reports, district_list)
    inferred = districts.place_districts(unlisted, districts.block_ranges(listed)).drop(
        "blocks"
    )
    return union_by_name(
        [listed, inferred, _unknown_member(reports.sparkSession, "district")]
    )


def _build_described_dimension(name: str, reports: DataFrame) -> DataFrame:
    dimension = DIMENSIONS[name]
    known_df = reports.filter(col(dimension.fact_column) != dimension.unknown)
    unknown_member = _unknown_member(reports.sparkSession, name)
    return _most_common_labels(name, known_df).unionByName(
        unknown_member.withColumn(dimension.label, lit(rules.UNKNOWN_LABEL))
    )


def _build_decoded_dimension(name: str, reports: DataFrame) -> DataFrame:
    dimension = DIMENSIONS[name]
    codes = _unknown_member(reports.sparkSession, name).union(
        reports.select(dimension.fact_column)
    )
    label = decode(col(dimension.key), _FIXED_LABELS[name], rules.UNKNOWN_LABEL)
    return codes.distinct().withColumn(dimension.label, label)


def _description_findings(name: str, staged_df: DataFrame) -> DataFrame:
    label_count = count("label").over(Window.partitionBy("code"))
    finding = (
        when(isnull("code"), when(isnotnull("label"), "description_without_code"))
        .when(label_count == 0, "no_description")
        .when((label_count > 1) & isnotnull("label"), "several_descriptions")
    )
    return (
        _count_label_variants(name, staged_df)
        .groupBy("code", "label")
        .agg(F.sum("reports").alias("reports"))
        .select(
            lit(name).alias("dim_name"),
            "code",
            finding.alias("finding"),
            "label",
            "reports",
        )
        .filter(isnotnull("finding"))
    )
