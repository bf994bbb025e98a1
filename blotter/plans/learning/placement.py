"""Predict a report's district from the nearest district centroid (median coordinates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, equal_null, lit, rint, when

from blotter import rules
from blotter.operators.grid import find_nearest_site
from blotter.operators.joins import join_salted, collect_salts, with_salt
from blotter.operators.quantiles import cumulative_histogram, percentile
from blotter.sources.scratch import materialize

POSITION = ("latitude", "longitude")

# Medians use coordinates rounded to four decimals, which bounds each district's histogram size.
COORDINATE_SCALE = 10_000.0

# Roughly the width of a district. Affects search performance only, not the result.
SEARCH_CELL_DEGREES = 1 / 32


def split_by_year(geolocated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into a training set and an inference set (latest year or unknown district)."""
    year = F.year("report_date")
    latest_year = geolocated_df.agg(F.max(year)).first()[0]
    is_training = (col("district") != rules.UNKNOWN_CODE) & (year < lit(latest_year))
    return geolocated_df.filter(is_training), geolocated_df.filter(~is_training)


def fit_district_centres(df: DataFrame) -> DataFrame:
    """Compute each district's median coordinates, which are robust to mislabelled reports."""
    scaled_coords = (
        rint(col(name) * COORDINATE_SCALE).alias(name) for name in POSITION
    )
    long_df = df.select("district", *scaled_coords).unpivot(
        "district", list(POSITION), "axis", "step"
    )
    upper_median = F.min(when(col("reached") * 2 > col("valued"), col("step")))
    median = (percentile("step", 50) + upper_median) / 2 / COORDINATE_SCALE
    return (
        cumulative_histogram(long_df, ["district", "axis"], "step")
        .groupBy("district")
        .pivot("axis", list(POSITION))
        .agg(median)
    )


def predict(facts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``crime_key, district, predicted_district``, searching once per distinct point."""
    salted_df = with_salt(facts, "crime_key")
    points = materialize(salted_df.groupBy(*POSITION).agg(collect_salts()))
    sites = centroids.withColumnRenamed("district", "predicted_district")
    nearest_sites = find_nearest_site(
        points, sites, "predicted_district", SEARCH_CELL_DEGREES
    )
    predictions = join_salted(
        salted_df, points.join(nearest_sites, list(POSITION)), POSITION
    )
    return predictions.select("crime_key", "district", "predicted_district")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the count and accuracy of predictions for reports with a known district."""
    is_correct = equal_null("district", "predicted_district")
    return predictions.filter(col("district") != rules.UNKNOWN_CODE).agg(
        count("*").alias("reports"), avg(is_correct.cast("int")).alias("accuracy")
    )
