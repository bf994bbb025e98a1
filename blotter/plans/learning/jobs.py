"""Jobs that train a model, store it, and record its performance on held-out reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from blotter.plans.analysis.places import LOCATION_COLUMNS, filter_geolocated_facts
from blotter.plans.learning import arrests, forecast, placement, segments
from blotter.plans.warehouse.fact import is_arrest
from blotter.plans.workspace import Workspace

SCORECARD_TABLE = "learning.arrest_scorecard"
SCORECARD_QUALITY_TABLE = "learning.arrest_scorecard_quality"
FORECAST_TABLE = "learning.monthly_forecast"
FORECAST_ERROR_TABLE = "learning.monthly_forecast_error"
CENTROIDS_TABLE = "learning.district_centres"
PLACEMENTS_TABLE = "learning.district_placements"
PLACEMENT_ACCURACY_TABLE = "learning.district_placement_accuracy"
SEGMENT_PROFILES_TABLE = "learning.segment_profiles"


def predict_arrest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict arrest probabilities for the latest year's reports, training on earlier years.

    Stores the scorecard, along with log loss and ROC AUC for it and two baselines.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    columns = ("crime_key", "report_year", "status", *arrests.FEATURES)
    model = workspace.model(*columns)
    draft = workspace.store.draft()
    reports = model.star(columns).withColumn("arrested", is_arrest())
    is_holdout = col("report_year") == year(model.calendar_end)

    scorecard = draft.write(
        SCORECARD_TABLE, arrests.fit_scorecard(reports.filter(~is_holdout))
    )
    holdout = reports.filter(is_holdout)
    draft.write(SCORECARD_QUALITY_TABLE, arrests.evaluate(holdout, scorecard))
    draft.publish()
    return arrests.score(holdout, scorecard).select(
        "crime_key", "arrested", "probability"
    )


def forecast_monthly_crimes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backtest a one-year forecast of monthly crime counts per area.

    Returns the forecast, actual and prior-year counts for the last twelve complete months.
    Stores the errors of both the forecast and the prior-year baseline.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    draft = workspace.store.draft()
    forecasts = draft.write(FORECAST_TABLE, forecast.backtest(workspace.model("area")))
    draft.write(FORECAST_ERROR_TABLE, forecast.compute_forecast_errors(forecasts))
    return draft.publish().read(FORECAST_TABLE)


def infer_unknown_districts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict a district for reports that have coordinates but an unknown district.

    The latest year is held out and also predicted to measure accuracy, which is stored with the
    model.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    facts = filter_geolocated_facts(
        workspace.facts("crime_key", "district", *LOCATION_COLUMNS)
    )
    training_df, inference_df = placement.split_by_year(facts)
    draft = workspace.store.draft()
    centroids = draft.write(
        CENTROIDS_TABLE, placement.fit_district_centres(training_df)
    )
    predictions = draft.write(
        PLACEMENTS_TABLE, placement.predict(inference_df, centroids)
    )
    draft.write(PLACEMENT_ACCURACY_TABLE, placement.accuracy(predictions))
    return draft.publish().read(PLACEMENTS_TABLE)


def segment_districts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    n: int = 6,
    min_crimes: int = 10,
) -> DataFrame:
    """Cluster districts into ``n`` segments with similar crime profiles.

    Returns the segment and distance to its centroid for each district with at least
    ``min_crimes`` crimes. Stores the centroids.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    profiles = segments.district_profiles(
        workspace.model("district", "crime_cluster"), min_crimes
    )
    assigned = segments.assign_segments(profiles, n)
    release = workspace.store.publish(
        {SEGMENT_PROFILES_TABLE: segments.mean_profiles(assigned)}
    )
    return segments.distances(assigned, release.read(SEGMENT_PROFILES_TABLE))
