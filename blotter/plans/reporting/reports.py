"""Standard reports. Each takes a ``ReportModel`` and aggregates before ranking or comparing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, quarter, try_divide, year

from blotter import rules
from blotter.functions.dates import month_day_key
from blotter.functions.ratios import relative_change
from blotter.operators.integrity import aggregate_by_foreign_keys
from blotter.operators.joins import join_null_safe, union_by_name
from blotter.operators.ranking import rank_within, share_within
from blotter.operators.totals import aggregate_levels
from blotter.plans.reporting.lookups import LOOKUP_COLUMNS
from blotter.plans.reporting.measures import (
    COUNTS,
    Filters,
    card_labels,
    counts,
    year_over_year,
)
from blotter.plans.reporting.model import ReportModel
from blotter.plans.warehouse.fact import is_arrest
from blotter.schemas import DIMENSIONS, FOREIGN_KEYS
from blotter.sources.scratch import materialize

YEAR_AREA_SCOPES = {
    "year_area": ("report_year", "area"),
    "year": ("report_year",),
    "area": ("area",),
    "all": (),
}

GEOGRAPHY_LEVELS = {
    "district": ("report_year", "bureau", "area", "district"),
    "area": ("report_year", "bureau", "area"),
    "bureau": ("report_year", "bureau"),
    "city": ("report_year",),
}

VICTIM_GROUPS = ("ethnicity_group", "sex_description", "victim_age_group")
ARREST_DETAILS = ("report_date", "crime_description", "person_type", "rounded_street")


def yearly_summary(model: ReportModel) -> DataFrame:
    """Return the four counts per calendar year, with shares of the total and yearly changes."""
    years = (
        model.calendar().select(col("calendar_year").alias("report_year")).distinct()
    )
    summary = years.join(
        counts(model, list(COUNTS), ["report_year"]), "report_year", "left"
    )
    # Unpartitioned windows are safe here because there is only one row per year.
    total_window = Window.partitionBy()
    year_window = Window.orderBy("report_year")
    measures_by_prefix = {
        "crimes": "crimes",
        "arrests": "arrests",
        "juvenile": "juvenile_arrests",
    }
    shares = {
        f"{prefix}_share": try_divide(name, F.sum(name).over(total_window))
        for prefix, name in measures_by_prefix.items()
    }
    changes = {
        f"{prefix}_change": relative_change(col(name), lag(name).over(year_window))
        for prefix, name in measures_by_prefix.items()
    }
    return summary.withColumns({**shares, **changes})


def yearly_change(
    model: ReportModel, by: Sequence[str], where: Filters | None = None
) -> DataFrame:
    """Compare each group's crime count per ``report_year`` with the prior year."""
    yoy_df = year_over_year(model, "crimes", "year_start", by, where)
    return yoy_df.select(year("year_start").alias("report_year"), *yoy_df.columns[1:])


def year_to_date_change(model: ReportModel, by: Sequence[str]) -> DataFrame:
    """Compute ``yearly_change`` using the latest report's month and day as each year's cutoff."""
    _, latest_date = model.report_dates
    ytd_filter = month_day_key(col("report_date")) <= month_day_key(latest_date)
    return yearly_change(model, by, {"report_date": ytd_filter})


def quarterly_juvenile_change(model: ReportModel, by: Sequence[str]) -> DataFrame:
    """Compare each group's quarterly juvenile arrests with the same quarter of the prior year."""
    return year_over_year(model, "juvenile_arrests", "quarter_start", by).select(
        year("quarter_start").alias("report_year"),
        quarter("quarter_start").alias("report_quarter"),
        *by,
        "juvenile_arrests",
        "prior_juvenile_arrests",
        col("juvenile_arrests_change").alias("juvenile_change"),
    )


def yearly_top_areas(model: ReportModel, n: int) -> DataFrame:
    """Return each year's top ``n`` areas by dense rank, with arrests and the change in crimes."""
    prior_year_window = (
        Window.partitionBy("area").orderBy("report_year").rangeBetween(-1, -1)
    )
    return (
        counts(model, ["crimes", "arrests"], ["report_year", "area"])
        .withColumn("prior_crimes", F.max("crimes").over(prior_year_window))
        .withColumn("area_rank", rank_within("crimes", ["report_year"], dense=True))
        .filter(col("area_rank") <= n)
        .select("report_year", "area", "area_rank", "crimes", "arrests", "prior_crimes")
        .withColumn(
            "crimes_change", relative_change(col("crimes"), col("prior_crimes"))
        )
    )


def district_ranks(model: ReportModel) -> DataFrame:
    """Rank districts per year within their area and citywide, with the change in city rank."""
    prior_year_window = (
        Window.partitionBy("district").orderBy("report_year").rangeBetween(-1, -1)
    )
    return (
        counts(model, ["crimes"], ["report_year", "district", "area"])
        .withColumn("city_rank", rank_within("crimes", ["report_year"]))
        .withColumn(
            "rank_in_area", rank_within("crimes", ["report_year", "area"], dense=True)
        )
        .select(
            "report_year", "district", "area", "crimes", "rank_in_area", "city_rank"
        )
        .withColumn(
            "places_gained",
            F.max("city_rank").over(prior_year_window) - col("city_rank"),
        )
    )


def cluster_sizes(model: ReportModel) -> DataFrame:
    """Count crime codes and crimes per crime cluster and violence flag."""
    per_code = counts(model, ["crimes"], ["main_crime"]).withColumnRenamed(
        "main_crime", "crime"
    )
    return (
        model.lookups["crime"]
        .join(per_code, "crime", "left")
        .groupBy("crime_cluster", "violent")
        .agg(count("*").alias("crime_codes"), F.sum("crimes").alias("crimes"))
    )


def lookup_labels(model: ReportModel) -> DataFrame:
    """Return one row per lookup member and ``attribute``, with its ``label`` and crime count."""
    labels = union_by_name(
        model.lookups[name]
        .withColumn("dim_name", lit(name))
        .withColumn("member", col(DIMENSIONS[name].key).cast("string"))
        .unpivot(["dim_name", "member"], list(attributes), "attribute", "label")
        for name, attributes in LOOKUP_COLUMNS.items()
    )
    fk_counts = aggregate_by_foreign_keys(
        model.crimes, FOREIGN_KEYS, count("*").alias("crimes")
    )
    return labels.join(fk_counts, ["dim_name", "member"], "left")


def geography_totals(model: ReportModel) -> DataFrame:
    """Roll up the four counts per year to district, area, bureau and city level."""
    grain = GEOGRAPHY_LEVELS["district"]
    aggs = (F.sum(name).alias(name) for name in COUNTS)
    district_counts = counts(model, list(COUNTS), grain)
    rollup_df = aggregate_levels(district_counts, GEOGRAPHY_LEVELS, "geo_level", *aggs)
    return rollup_df.select("report_year", "geo_level", *grain[1:], *COUNTS)


def cards(model: ReportModel) -> DataFrame:
    """Return crime and arrest counts with compact labels by year and area, including totals."""
    base_df = counts(model, ["crimes", "arrests"], ["report_year", "area"])
    aggs = (F.sum(name).alias(name) for name in ("crimes", "arrests"))
    return aggregate_levels(base_df, YEAR_AREA_SCOPES, "card_scope", *aggs).withColumns(
        card_labels()
    )


def victim_shares(model: ReportModel) -> DataFrame:
    """Return each victim group's share of crimes per year and area."""
    victim_counts = counts(model, ["crimes"], ["report_year", "area", *VICTIM_GROUPS])
    return victim_counts.withColumn(
        "crimes_share", share_within("crimes", ["report_year", "area"])
    )


def violent_arrest_shares(model: ReportModel) -> DataFrame:
    """Return the share of each year's violent crime arrests by location type and weapon type."""
    by = ["report_year", "location_type", "weapon_type", "loc_type_description"]
    violent_filter = {"violent": col("violent") == rules.VIOLENT}
    violent_counts = counts(model, ["crimes", "arrests"], by, violent_filter)
    return violent_counts.withColumn(
        "arrests_share", share_within("arrests", ["report_year"])
    )


def juvenile_shares(model: ReportModel) -> DataFrame:
    """Return each cluster's share of juvenile arrests per year and bureau."""
    cluster_counts = counts(
        model, ["juvenile_arrests"], ["report_year", "bureau", "crime_cluster"]
    )
    share = share_within("juvenile_arrests", ["report_year", "bureau"])
    return cluster_counts.withColumn("juvenile_share", share)


def status_breakdown(model: ReportModel) -> DataFrame:
    """Return the four counts per year for each status, person type and status name."""
    return union_by_name(
        counts(model, list(COUNTS), ["report_year", attribute], keep_empty=True).select(
            "report_year",
            lit(attribute).alias("grouped_by"),
            col(attribute).cast("string").alias("member"),
            *COUNTS,
        )
        for attribute in ("status", "person_type", "status_name")
    )


def arrests_in_top_clusters(model: ReportModel, n: int) -> DataFrame:
    """Return arrest records for the ``n`` most frequent clusters per year and area."""
    group_cols = ["report_year", "area", "crime_cluster"]
    top_clusters = (
        counts(model, ["crimes"], group_cols)
        .select(
            *group_cols,
            rank_within("crimes", ["report_year", "area"]).alias("cluster_rank"),
        )
        .filter(col("cluster_rank") <= n)
    )
    arrests = model.star(["crime_key", "status", *group_cols, *ARREST_DETAILS]).filter(
        is_arrest()
    )
    return join_null_safe(arrests, materialize(top_clusters), group_cols).select(
        "crime_key", *group_cols, "cluster_rank", *ARREST_DETAILS
    )
