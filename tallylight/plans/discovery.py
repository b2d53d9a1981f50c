"""Content discovery jobs, computed in batch for all users."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylight.operators import audiences, discovery, feeds, history, search
from tallylight.operators.calls import with_op
from tallylight.plans import EXPORTED_AT
from tallylight.sources.site import read_log, read_site


def category_viewers(
    spark: SparkSession, data_dir: str, category_id: int | None = None
) -> DataFrame:
    """Return viewer totals across all media and across live streams, for one or all categories."""
    return discovery.category_viewers(read_site(spark, data_dir), category_id)


def search_friends_watching(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the media that online friends are watching, for one or all users."""
    return discovery.search_friends_watching(read_site(spark, data_dir), user_id)


def search_media(
    spark: SparkSession, data_dir: str, word: str | None = None
) -> DataFrame:
    """Find live streams and published videos that match `word`, or each logged search word if it is omitted."""
    words = (
        with_op(read_log(spark, data_dir), "search_media").select("text")
        if word is None
        else word
    )
    return search.search_media(read_site(spark, data_dir), words)


def search_top_followed_live(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the ten most-watched live streams from followed streamers, for one or all users."""
    return discovery.search_top_followed_live(read_site(spark, data_dir), user_id)


def search_top_live_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's most-watched media item if it is live, and register a temp view named after this job."""
    top_media = discovery.search_top_live_by_category(read_site(spark, data_dir))
    top_media.createOrReplaceTempView("search_top_live_by_category")
    return top_media


def top_live_among_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's most-watched live stream and its share of the category's live viewers."""
    return discovery.top_live_among_lives(read_site(spark, data_dir))


def answer_read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result of every logged read call for category viewers, friends watching or top live streams."""
    return discovery.answer_read_calls(
        read_site(spark, data_dir), read_log(spark, data_dir)
    )


def replay_read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged read's point-in-time result, given earlier watch, end_live, follow and unfollow calls."""
    return history.replay_read_calls(
        read_site(spark, data_dir), read_log(spark, data_dir)
    )


def home_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten live streams per user from followed streamers, what friends are watching and followed categories."""
    return feeds.home_feed(read_site(spark, data_dir))


def upcoming_followed_events(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Return each account's next five scheduled broadcasts from the streamers and categories it follows."""
    return feeds.upcoming_followed_events(read_site(spark, data_dir), now)


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top five eligible friend candidates, ranked by mutual friend count."""
    return feeds.friend_suggestions(read_site(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each streamer, return the five other streamers with the most shared followers."""
    return audiences.audience_overlap(read_site(spark, data_dir))


def similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamer pairs with at least five followers each and a follower Jaccard similarity of at least 0.5."""
    return audiences.similar_audiences(read_site(spark, data_dir))
