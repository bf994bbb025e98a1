"""Segment districts by running k-means on their distribution of crime clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    arrays_zip,
    avg,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from blotter import rules
from blotter.concurrency import map_concurrently
from blotter.plans.reporting.measures import counts
from blotter.plans.reporting.model import ReportModel
from blotter.sources.scratch import materialize

# K-means runs once per seed, and the model with the lowest training cost is kept.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100

# Seeded initialization samples rows by position, so partitioning is fixed for reproducibility.
FIT_PARTITIONS = 2


def district_profiles(model: ReportModel, min_crimes: int) -> DataFrame:
    """Return each district's ``crimes`` and ``profile``, their shares in ``clusters`` order.

    District and crime codes have four digits, which bounds the row count and the array length.
    """
    filters = {"district": col("district") != rules.UNKNOWN_CODE}
    clusters = (
        model.lookups["crime"].agg(array_sort(collect_set("crime_cluster"))).scalar()
    )
    cluster_counts = map_from_entries(collect_list(struct("crime_cluster", "crimes")))
    profile = transform(
        "clusters", lambda name: zeroifnull(try_element_at("mix", name)) / col("crimes")
    )
    return materialize(
        counts(model, ["crimes"], ["district", "crime_cluster"], filters)
        .groupBy("district")
        .agg(F.sum("crimes").alias("crimes"), cluster_counts.alias("mix"))
        .filter(col("crimes") >= min_crimes)
        .withColumn("clusters", clusters)
        .select("district", "crimes", "clusters", profile.alias("profile"))
    )


def assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Add ``segment``, numbered from 1 in order of each segment's lowest district code.

    If there are at most ``n_segments`` distinct profiles, each becomes its own segment.
    """
    if profiles.select("profile").distinct().count() <= n_segments:
        clustered = profiles.withColumn("group", col("profile"))
    else:
        clustered = _fit_k_means(profiles, n_segments)
    min_districts = clustered.groupBy("group").agg(F.min("district").alias("leader"))
    sorted_districts = min_districts.agg(array_sort(collect_list("leader"))).scalar()
    segment_id = (
        array_position(sorted_districts, col("leader")).cast("int").alias("segment")
    )
    return materialize(
        clustered.join(min_districts, "group").select(*profiles.columns, segment_id)
    )


def mean_profiles(assignments: DataFrame) -> DataFrame:
    """Compute ``mean_share`` per segment and crime cluster."""
    by_segment = _explode_shares(assignments).groupBy("segment", "crime_cluster")
    # Average as decimals so the result does not depend on row order.
    mean = avg(col("share").cast("decimal(19, 18)")).cast("double")
    return by_segment.agg(mean.alias("mean_share"))


def distances(assignments: DataFrame, segment_means: DataFrame) -> DataFrame:
    """Return each district's segment and Euclidean ``distance`` to the segment centroid."""
    sorted_shares = array_sort(collect_list(struct("crime_cluster", "mean_share")))
    centroids = segment_means.groupBy("segment").agg(
        sorted_shares["mean_share"].alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "segment").select(
        "district", "crimes", "segment", distance.alias("distance")
    )


def _explode_shares(assignments: DataFrame) -> DataFrame:
    entries = inline(arrays_zip("clusters", "profile")).alias("crime_cluster", "share")
    return assignments.select("segment", entries)


def _fit_k_means(profiles: DataFrame, k: int) -> DataFrame:
    """Add ``group`` with exactly ``k`` groups. Requires more than ``k`` distinct profiles."""
    features_df = (
        profiles.repartition(FIT_PARTITIONS, "district")
        .sortWithinPartitions("district")
        .withColumn("features", array_to_vector("profile"))
    )

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=0, predictionCol="group"
        )
        return k_means.fit(features_df)

    models = map_concurrently(profiles.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = materialize(best_model.transform(features_df).drop("features"))
    for offset in range(k - clustered.select("group").distinct().count()):
        clustered = reassign_outlier(clustered, new_group=k + offset)
    return clustered


def reassign_outlier(clustered: DataFrame, new_group: int) -> DataFrame:
    """Replace a group that k-means left empty with the profile farthest from its own centroid."""
    assignments = clustered.withColumn("segment", col("group"))
    distances_df = distances(assignments, mean_profiles(assignments)).join(
        clustered, "district"
    )
    outlier_profile = distances_df.agg(
        F.max(struct("distance", "profile"))["profile"]
    ).scalar()
    group = when(col("profile") == outlier_profile, new_group).otherwise(col("group"))
    return materialize(clustered.withColumn("group", group))
