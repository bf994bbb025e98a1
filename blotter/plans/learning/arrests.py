"""Additive logistic scorecard that predicts the probability of an arrest for a report.

The model is a table with one weight per feature and level. It is fitted by aggregation, is easy
to interpret, and gives the same scores regardless of partitioning. The victim's sex and ethnicity
are deliberately excluded from the features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from blotter.operators.joins import union_by_name
from blotter.sources.scratch import materialize

# Listed in fitting order: each feature is fitted to the residuals of the preceding ones.
FEATURES = ("main_crime", "weapon", "location_type", "victim_age_group")
INTERCEPT = "intercept"

# Smoothing pseudo-counts: each level gets this many extra reports at its expected arrest rate.
PRIOR_REPORTS = {
    INTERCEPT: 2,
    "main_crime": 20,
    "weapon": 200,
    "location_type": 200,
    "victim_age_group": 200,
}

# Decimal precision used to round scores and clip them away from 0 and 1.
SCORE_DECIMALS = 6


def fit_scorecard(training_df: DataFrame) -> DataFrame:
    """Fit the scorecard on the ``arrested`` label and return ``feature, level, weight`` rows.

    A level's weight is the log odds ratio of its observed to its expected arrests.
    """
    counts_df = materialize(
        training_df.groupBy(*FEATURES).agg(
            count("*").alias("reports"), count_if("arrested").alias("arrests")
        )
    )
    weights: dict[str, DataFrame] = {}
    for feature, prior in PRIOR_REPORTS.items():
        # Sum as decimals so the result does not depend on row order.
        expected = col("probability").cast(f"decimal(7, {SCORE_DECIMALS})") * col(
            "reports"
        )
        expected_rate = F.sum(expected).cast("double") / F.sum("reports")
        observed_rate = (F.sum("arrests") + expected_rate * prior) / (
            F.sum("reports") + prior
        )
        weights[feature] = materialize(
            _with_probability(counts_df, weights)
            .groupBy(
                lit(feature).alias("feature"), _feature_level(feature).alias("level")
            )
            .agg((_log_odds(observed_rate) - _log_odds(expected_rate)).alias("weight"))
        )
    return union_by_name(weights.values())


def score(
    df: DataFrame,
    scorecard_df: DataFrame,
    features: Sequence[str] = FEATURES,
    output_col: str = "probability",
) -> DataFrame:
    """Add each row's predicted arrest probability. Unseen levels get a weight of zero."""
    weights = {
        f: scorecard_df.filter(col("feature") == f) for f in (INTERCEPT, *features)
    }
    return _with_probability(df, weights, output_col)


def evaluate(df: DataFrame, scorecard_df: DataFrame) -> DataFrame:
    """Compute log loss and ROC AUC for the scorecard and crime-only and overall-rate baselines."""
    scorers = {"scorecard": FEATURES, "crime_rate": ["main_crime"], "overall_rate": []}
    counts_df = df.groupBy(*FEATURES).agg(
        count_if("arrested").alias("hits"), count_if(~col("arrested")).alias("misses")
    )
    for name, features in scorers.items():
        counts_df = score(counts_df, scorecard_df, features, name)
    positives = col("hits")
    negatives = col("misses")
    probability = col("probability")
    # Rounding limits each window partition to a million distinct scores.
    cumulative_negatives = F.sum(negatives).over(
        Window.partitionBy("scorer").orderBy(probability)
    )
    loss = -positives * log(probability) - negatives * log1p(-probability)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        counts_df.unpivot(["hits", "misses"], list(scorers), "scorer", "probability")
        .groupBy("scorer", probability)
        .agg(F.sum(positives).alias("hits"), F.sum(negatives).alias("misses"))
        .withColumn("misses_outranked", cumulative_negatives - negatives / 2)
        .groupBy("scorer")
        .agg(
            (F.sum(loss) / F.sum(positives + negatives)).alias("log_loss"),
            try_divide(F.sum(positives * col("misses_outranked")), n_pairs).alias(
                "roc_area"
            ),
        )
    )


def _with_probability(
    df: DataFrame, weights: dict[str, DataFrame], output_col: str = "probability"
) -> DataFrame:
    scored = df.withColumn("points", lit(0.0))
    for feature, levels in weights.items():
        if feature == INTERCEPT:
            scored = scored.withColumn(
                "points", zeroifnull(levels.agg(F.sum("weight")).scalar())
            )
            continue
        # Safe to broadcast: features are four-digit codes or age groups (at most 10,000 levels).
        scored = (
            scored.join(
                broadcast(levels), _feature_level(feature) == col("level"), "left"
            )
            .withColumn("points", col("points") + zeroifnull("weight"))
            .drop(*levels.columns)
        )
    epsilon = 10.0**-SCORE_DECIMALS
    probability = F.round(1 / (1 + exp(-col("points"))), SCORE_DECIMALS)
    clipped = least(greatest(probability, lit(epsilon)), lit(1 - epsilon))
    return scored.withColumn(output_col, clipped).drop("points")


def _feature_level(feature: str) -> Column:
    value = lit(None) if feature == INTERCEPT else col(feature)
    return coalesce(value.cast("string"), lit(""))


def _log_odds(rate: Column) -> Column:
    return log(rate) - log1p(-rate)
