"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.models.learning import assemble_features
from ordermill.workspace import cached, materialize

_FEATURE_COLUMNS = ("recency_days", "order_count", "total_spent")

# Stop retrying once the within-cluster variance is at most this fraction of the total variance.
_ACCEPTABLE_CLUSTER_COST = 0.3


def segment_customers(
    profiles: DataFrame, num_segments: int = 5, max_attempts: int = 4
) -> DataFrame:
    """Add ``segment`` to buyer profiles, numbered from 0 in ascending order of spend.

    Features are log-transformed and standardised. Since k-means can converge to a poor local
    optimum, a high-cost fit is retried with new seeds, keeping the best of up to ``max_attempts``.
    """
    profiles = materialize(profiles, "buyer-profiles")
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    buyer_count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    num_segments = (
        profiles.select(*_FEATURE_COLUMNS).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return profiles.withColumn("segment", F.lit(0))
    features = [
        (x - mean) / (stddev or 1.0)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]

    with cached(assemble_features(profiles, features)) as training_df:
        models = []
        for seed in range(max_attempts):
            models.append(
                KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(training_df)
            )
            if models[
                -1
            ].summary.trainingCost <= _ACCEPTABLE_CLUSTER_COST * buyer_count * len(
                features
            ):
                break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda c: c[-1],
    )

    def squared_distance_to(centroid: list[float]) -> Column:
        return sum((x - coord) * (x - coord) for x, coord in zip(features, centroid))

    distances = F.array(*map(squared_distance_to, centroids))
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's customer count and its centroid in the original feature units."""
    centroid = [F.expm1(F.avg(F.log1p(name))).alias(name) for name in _FEATURE_COLUMNS]
    return segmented.groupBy("segment").agg(F.count("*").alias("customers"), *centroid)
