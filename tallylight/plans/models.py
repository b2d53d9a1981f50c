"""Jobs that train a model and score all rows, reserving a holdout set for evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.models import (
    categories,
    recommendations,
    segments,
    subscriptions,
    views,
)
from tallylight.sources.site import read_site

# By default, the last month before the exports is held out.
HELD_OUT_FROM = datetime(2024, 5, 1)


def recommend_streamers(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Recommend ten streamers that each user does not follow yet, using collaborative filtering."""
    return recommendations.recommend_streamers(
        read_site(spark, data_dir), held_out_from
    )


def predict_subscription(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 5
) -> DataFrame:
    """Predict the probability that each follower subscribes to the streamer, holding out some followers' labels."""
    is_held_out = F.col("follower_id") % hold_out_one_in == 0
    return subscriptions.predict_subscription(read_site(spark, data_dir), is_held_out)


def suggest_media_category(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Predict each broadcast's category from its title and tags, to classify new ones and detect mislabeled ones."""
    return categories.suggest_media_category(read_site(spark, data_dir), held_out_from)


def predict_video_views(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Predict each recording's view count if it is published."""
    return views.predict_video_views(read_site(spark, data_dir), held_out_from)


def segment_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all accounts into six viewer segments by follow, subscription, chat and clip activity."""
    return segments.segment_viewers(read_site(spark, data_dir))
