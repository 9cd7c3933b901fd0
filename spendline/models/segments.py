"""Segment users by the times of day at which they spend."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.functions.numbers import quotient
from spendline.functions.times import DAY
from spendline.operators.frames import run_concurrently
from spendline.sources.files import materialize

DAY_PARTS = 6


def build_daily_profiles(ledger: DataFrame, min_events: int) -> DataFrame:
    """Return the fraction of events in each four-hour UTC bucket, for each user with at least ``min_events``."""
    bucket = quotient(F.pmod("epoch_s", F.lit(DAY)), DAY // DAY_PARTS)
    fractions = [
        F.count_if(bucket == index) / F.count("*") for index in range(DAY_PARTS)
    ]
    profiles = ledger.groupBy("user_id").agg(
        F.count("*").alias("events"), F.array(*fractions).alias("profile")
    )
    return profiles.filter(F.col("events") >= min_events)


def segment_users(
    ledger: DataFrame, num_segments: int = 4, min_events: int = 20, num_inits: int = 3
) -> DataFrame:
    """Cluster profiles with k-means and return each user's ``segment`` and ``distance`` to its centroid."""
    profiles = materialize(build_daily_profiles(ledger, min_events), "profiles")
    assignments = (
        profiles.withColumn("segment", F.lit(0))
        if profiles.isEmpty()
        else _assign_clusters(profiles, num_segments, num_inits)
    )
    centroids = assignments.groupBy("segment").agg(
        F.array(*(F.avg(F.get("profile", index)) for index in range(DAY_PARTS))).alias(
            "mean"
        )
    )
    squared_distance = " + ".join(
        f"pow(profile[{index}] - mean[{index}], 2)" for index in range(DAY_PARTS)
    )
    with_centroids = assignments.join(
        F.broadcast(centroids), "segment"
    )  # Safe to broadcast: one row per segment.
    return with_centroids.selectExpr(
        "user_id", "events", "segment", f"sqrt({squared_distance}) AS distance"
    )


def _assign_clusters(
    profiles: DataFrame, num_segments: int, num_inits: int
) -> DataFrame:
    """Add ``segment`` from the best of several k-means runs, since one run can converge to a poor local optimum.

    Segments are numbered by peak time of day, earliest first, so their ids are stable across runs.
    """
    features = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int):
        model = KMeans(k=num_segments, seed=seed, maxIter=100, initSteps=3).fit(
            features
        )
        nonempty_clusters = [
            cluster for cluster, size in enumerate(model.summary.clusterSizes) if size
        ]
        return model, nonempty_clusters

    results = run_concurrently(
        profiles.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_inits))
    )
    model, nonempty_clusters = min(
        results, key=lambda result: (-len(result[1]), result[0].summary.trainingCost)
    )
    centroids = model.clusterCenters()
    clusters_by_peak = sorted(
        nonempty_clusters,
        key=lambda cluster: (centroids[cluster].argmax(), *-centroids[cluster]),
    )
    segment = (
        F.array_position(F.lit(clusters_by_peak), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))
