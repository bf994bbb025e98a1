"""Forecast monthly crime counts per area as a level multiplied by a seasonal index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    months_between,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from blotter.functions.dates import month_start, months_in_range
from blotter.plans.reporting.measures import counts
from blotter.plans.reporting.model import ReportModel
from blotter.sources.scratch import materialize

HORIZON_MONTHS = 12

# Half-life of a month's weight in an area's level, in months or crimes, whichever comes first.
# High-volume areas have less noise to average out, so their level adapts faster.
LEVEL_HALF_LIFE_MONTHS = 6
LEVEL_HALF_LIFE_CRIMES = 5000

# Area seasonal indices shrink toward the citywide index, which shrinks toward 1 (no seasonality).
# The prior dominates until a calendar month has this many crimes.
SEASON_PRIOR_CRIMES = 1000


def backtest(model: ReportModel) -> DataFrame:
    """Forecast the last twelve complete months from earlier data, alongside the actual counts."""
    first_day, last_day = model.report_dates
    holdout_start = add_months(month_start(last_day), -HORIZON_MONTHS)
    holdout_end = add_months(month_start(last_day), -1)
    join_keys = ["area", "month_start"]
    monthly_df = materialize(
        counts(model, ["crimes"], join_keys, {"area": isnotnull("area")})
    )

    def fill_missing_months(start: Column, end: Column) -> DataFrame:
        months = explode(months_in_range(start, end)).alias("month_start")
        spine_df = monthly_df.select("area").distinct().select("area", months)
        return spine_df.join(monthly_df, join_keys, "left").fillna({"crimes": 0})

    history_df = fill_missing_months(
        month_start(first_day), add_months(holdout_start, -1)
    )
    prior_year_df = monthly_df.select(
        "area",
        add_months("month_start", 12).alias("month_start"),
        col("crimes").alias("prior_crimes"),
    )
    return (
        fill_missing_months(holdout_start, holdout_end)
        .join(prior_year_df, join_keys, "left")
        .join(fit_seasonal_model(history_df), "area", "left")
        .withColumn("forecast", forecast_month(col("month_start")))
        .select(*join_keys, "crimes", "prior_crimes", "forecast")
        .fillna({"prior_crimes": 0})
    )


def fit_seasonal_model(history_df: DataFrame) -> DataFrame:
    """Estimate each area's ``level`` and ``seasons`` (a seasonal index per calendar month).

    ``history_df`` must have one row of ``crimes`` per area and month, as the windows assume no
    gaps. A seasonal index compares its months with their centred twelve-month moving average.
    """
    crimes = col("crimes")
    baseline = col("usual")
    weight = col("weight")
    by_area = Window.partitionBy("area")
    year_window = by_area.orderBy("month_start").rowsBetween(-6, 5)
    moving_avg = when(count("*").over(year_window) == 12, avg(crimes).over(year_window))

    def seasonal_index(window: WindowSpec, prior: Column) -> Column:
        observed = zeroifnull(F.sum(when(baseline.isNotNull(), crimes)).over(window))
        expected = zeroifnull(F.sum(baseline).over(window))
        return (observed + prior * SEASON_PRIOR_CRIMES) / (
            expected + SEASON_PRIOR_CRIMES
        )

    age_months = months_between(F.max("month_start").over(by_area), "month_start")
    decay_rate = greatest(
        lit(1 / LEVEL_HALF_LIFE_MONTHS),
        avg(crimes).over(by_area) / LEVEL_HALF_LIFE_CRIMES,
    )
    return (
        history_df.withColumns({"season": F.month("month_start"), "usual": moving_avg})
        .withColumn("weight", F.pow(0.5, age_months * decay_rate))
        .withColumn(
            "city_index", seasonal_index(Window.partitionBy("season"), lit(1.0))
        )
        .withColumn(
            "index",
            seasonal_index(Window.partitionBy("area", "season"), col("city_index")),
        )
        .groupBy("area")
        .agg(
            try_divide(F.sum(weight * crimes), F.sum(weight * col("index"))).alias(
                "level"
            ),
            map_from_entries(collect_set(struct("season", "index"))).alias("seasons"),
        )
    )


def forecast_month(month: Column) -> Column:
    """Forecast a month from the ``fit_seasonal_model`` columns. Returns 0 without any history."""
    seasonal_index = coalesce(try_element_at("seasons", F.month(month)), lit(1.0))
    return F.round(zeroifnull("level") * seasonal_index, 4)


def compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and the prior-year baseline for each area."""
    return forecasts_df.groupBy("area").agg(
        F.sum(F.abs(col("forecast") - col("crimes"))).alias("forecast_error"),
        F.sum(F.abs(col("prior_crimes") - col("crimes"))).alias("prior_year_error"),
    )
