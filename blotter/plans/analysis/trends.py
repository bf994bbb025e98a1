"""Crime trends, density and spike detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    explode,
    sqrt,
    try_divide,
    unix_date,
    zeroifnull,
)

from blotter import rules
from blotter.functions.dates import months_in_range
from blotter.operators.joins import union_by_name
from blotter.plans.reporting.measures import counts
from blotter.plans.reporting.model import ReportModel
from blotter.plans.warehouse.fact import is_firearm

SURFACE_UNIT = 1_000_000


def firearm_trend(model: ReportModel, trailing_months: int = 12) -> DataFrame:
    """Compute monthly violent crime counts per area and the trailing share involving a firearm."""
    is_violent = col("violent") == rules.VIOLENT
    conditions = {
        "violent_crimes": is_violent,
        "firearm_crimes": is_violent & is_firearm(),
    }
    monthly_counts = (
        model.star(["area", "month_start", "violent", "weapon"])
        .groupBy("area", "month_start")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    all_months = explode(months_in_range(*model.report_dates)).alias("month_start")
    month_spine = model.star(["area"]).distinct().select("area", all_months)
    trailing_window = (
        Window.partitionBy("area")
        .orderBy("month_start")
        .rowsBetween(1 - trailing_months, 0)
    )
    violent_sum, firearm_sum = (
        F.sum(name).over(trailing_window) for name in conditions
    )
    return (
        union_by_name([monthly_counts, month_spine])
        .groupBy("area", "month_start")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in conditions))
        .withColumns(
            {
                "trailing_violent": violent_sum,
                "trailing_firearm_share": try_divide(firearm_sum, violent_sum),
            }
        )
    )


def density(model: ReportModel, district_shapes: DataFrame) -> DataFrame:
    """Compute each district's yearly crimes per million area units and its ratio to the city's."""
    surface_areas = district_shapes.filter(col("shape_area") > 0).select(
        explode(model.calendar_years).alias("report_year"),
        "district",
        (col("shape_area").cast("double") / SURFACE_UNIT).alias("surface"),
    )
    yearly_counts = counts(model, ["crimes"], ["report_year", "district"])
    year_window = Window.partitionBy("report_year")
    district_density = col("crimes") / col("surface")
    city_density = F.sum("crimes").over(year_window) / F.sum("surface").over(
        year_window
    )
    return (
        surface_areas.join(yearly_counts, ["report_year", "district"], "left")
        .fillna({"crimes": 0})
        .withColumns(
            {
                "density": district_density,
                "density_ratio": try_divide(district_density, city_density),
            }
        )
        .drop("surface")
    )


def detect_spikes(
    model: ReportModel,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_crimes: int = 3,
) -> DataFrame:
    """Find daily district counts over ``z_threshold`` standard deviations above the trailing mean.

    Days without reports add nothing to the sums, so no gap filling is needed. The comparison uses
    integer arithmetic, so rounding cannot flag a count that is exactly at the threshold.
    """
    known_district_filter = {"district": col("district") != rules.UNKNOWN_CODE}
    daily_counts = counts(
        model, ["crimes"], ["district", "report_date"], known_district_filter
    )
    day_window = Window.partitionBy("district").orderBy(unix_date("report_date"))
    baseline_window = day_window.rangeBetween(-baseline_days, -1)
    crimes = col("crimes").cast("decimal(14, 0)")
    total = col("total")
    sum_squares = col("squares")
    # The deviation from the mean is scaled by baseline_days, and the variance by baseline_days**2.
    deviation = crimes * baseline_days - total
    variance = sum_squares * baseline_days - total * total
    start_date, _ = model.report_dates
    return (
        daily_counts.withColumn(
            "total", zeroifnull(F.sum(crimes).over(baseline_window))
        )
        .withColumn("squares", zeroifnull(F.sum(crimes * crimes).over(baseline_window)))
        .filter(col("report_date") >= date_add(start_date, baseline_days))
        .filter(crimes >= min_crimes)
        .filter((deviation > 0) & (deviation * deviation > variance * z_threshold**2))
        .select(
            *daily_counts.columns,
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(variance.cast("double")) / baseline_days).alias("baseline_stddev"),
        )
    )
