"""Victim demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    lit,
    nullifzero,
    try_divide,
)

from blotter import rules
from blotter.operators.quantiles import cumulative_histogram, percentile
from blotter.plans.reporting.model import ReportModel
from blotter.plans.warehouse.fact import is_arrest

PROFILE_COLUMNS = ("report_year", "victim_sex", "ethnicity_group", "victim_age_group")
AGE_QUANTILE_KEYS = ("report_year", "crime_cluster", "victim_sex")


def profile_cube(model: ReportModel) -> DataFrame:
    """Compute counts and mean age for every subset of the profile columns.

    Facts are pre-aggregated, so only a few rows are expanded into the cube's 16 grouping sets.
    """
    conditions = {
        "crimes": lit(True),
        "violent_crimes": col("violent") == rules.VIOLENT,
        "arrests": is_arrest(),
    }
    pre_aggregated = (
        model.star([*PROFILE_COLUMNS, "violent", "status", "victim_age"])
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum("victim_age").alias("years_of_age"),
            count("victim_age").alias("known_ages"),
        )
    )
    cube = pre_aggregated.cube(*PROFILE_COLUMNS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(nullifzero(F.sum(name)).alias(name) for name in conditions),
        try_divide(F.sum("years_of_age"), F.sum("known_ages")).alias("mean_age"),
    )
    return cube.select("rolled_up", *PROFILE_COLUMNS, *conditions, "mean_age")


def age_quantiles(model: ReportModel) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of victim age per year, crime cluster and sex.

    With only 255 possible ages, a histogram is both exact and smaller than a quantile sketch.
    """
    ages = model.star([*AGE_QUANTILE_KEYS, "victim_age"]).dropna(subset="victim_age")
    percentiles = (percentile("victim_age", p).alias(f"age_p{p}") for p in (10, 50, 90))
    return (
        cumulative_histogram(ages, AGE_QUANTILE_KEYS, "victim_age")
        .groupBy(*AGE_QUANTILE_KEYS)
        .agg(F.sum("rows").alias("victims"), *percentiles)
    )
