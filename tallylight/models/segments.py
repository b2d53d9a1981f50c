"""Viewer segmentation using k-means on follow, subscription, message and clip counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import union_all
from tallylight.models.linear import assemble_features
from tallylight.operators.common import select_ids
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize, materialize_counted

# Maps each activity metric to its source table and that table's user id column.
ACTIVITY_SOURCES = {
    "follow_count": ("user_follows", "follower_id"),
    "subscription_count": ("subscriptions", "follower_id"),
    "message_count": ("messages", "sender_id"),
    "clip_count": ("clips", "creator_id"),
}


def count_account_activity(site: Snapshot) -> DataFrame:
    """Return the four activity counts for every account."""
    actions = union_all(
        site.once(table, user_column).select(
            F.col(user_column).alias("user_id"), F.lit(1).alias(metric)
        )
        for metric, (table, user_column) in ACTIVITY_SOURCES.items()
    )
    counts = actions.groupBy("user_id").agg(
        *[F.count(metric).alias(metric) for metric in ACTIVITY_SOURCES]
    )
    return (
        select_ids(site, "accounts", "user_id")
        .join(counts, "user_id", "left")
        .fillna(0)
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.log1p(metric) - value) ** 2
            for metric, value in zip(ACTIVITY_SOURCES, centroid)
        )

    distances = F.array(*[squared_distance(centroid) for centroid in centroids])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_viewers(site: Snapshot, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each account's activity counts and `segment`, with segments numbered from least to most active.

    Most accounts have the same counts as many others, so the model is fitted on distinct feature
    vectors weighted by frequency rather than on individual accounts.
    """
    accounts = materialize(count_account_activity(site))
    log_features = [F.log1p(metric).alias(metric) for metric in ACTIVITY_SOURCES]
    points, point_count = materialize_counted(
        accounts.groupBy(*log_features).agg(F.count("*").alias("accounts"))
    )
    if point_count <= num_segments:
        centroids = [
            list(point) for point in points.select(*ACTIVITY_SOURCES).collect()
        ] or [[0.0] * len(ACTIVITY_SOURCES)]
    else:
        estimator = KMeans(
            k=num_segments, weightCol="accounts", seed=seed, maxIter=20, tol=2e-2
        )
        model = estimator.fit(
            assemble_features(points, list(ACTIVITY_SOURCES), "accounts")
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return accounts.withColumn("segment", _nearest_centroid(sorted(centroids, key=sum)))
