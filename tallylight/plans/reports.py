"""Reporting jobs for channels, audiences and chat."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylight.operators import chat, intervals, reports, viewing
from tallylight.plans import EXPORTED_AT
from tallylight.sources.site import read_log, read_site


def tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live broadcasts, videos and audience size per tag, including category tags."""
    return reports.tag_audience(read_site(spark, data_dir))


def top_clips_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-viewed clips per category, excluding clips of hidden broadcasts."""
    return reports.top_clips_by_category(read_site(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per streamer summarizing broadcasts, followers, subscribers by tier, chat and clips."""
    return reports.channel_summary(read_site(spark, data_dir))


def team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by the number of distinct followers across their members."""
    return reports.team_leaderboard(read_site(spark, data_dir))


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up broadcast volume by category and month, with subtotals and a grand total."""
    return reports.category_month_rollup(read_site(spark, data_dir))


def follow_to_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute follower-to-subscriber conversions and time to convert, by follow month."""
    return reports.follow_to_subscription(read_site(spark, data_dir))


def chatter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for chat users."""
    return reports.chatter_retention(read_site(spark, data_dir))


def top_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamer's ten most active chat users, with their follow and subscription status."""
    return reports.top_chatters(read_site(spark, data_dir))


def chat_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages and affected users per restricted live broadcast, to help streamers tune chat rules."""
    return chat.chat_refusals(read_site(spark, data_dir), read_log(spark, data_dir))


def chat_peak_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each broadcast's busiest chat minute and flag whether it was clipped."""
    return intervals.chat_peak_moments(read_site(spark, data_dir))


def clip_chat_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat segment to replay alongside each clip."""
    return intervals.clip_chat_activity(read_site(spark, data_dir))


def planned_event_coverage(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Compute how much of each past planned event overlaps with its streamer's actual broadcasts."""
    return intervals.planned_event_coverage(read_site(spark, data_dir), now)


def watch_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the watch log to a change feed of old and new values, with one row per state-changing call."""
    return viewing.watch_change_feed(
        read_site(spark, data_dir), read_log(spark, data_dir)
    )


def watch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewing sessions per user and broadcast, with their duration and what the user watched next."""
    return viewing.watch_sessions(read_site(spark, data_dir), read_log(spark, data_dir))


def peak_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broadcast's peak viewer count over the watch log."""
    return viewing.peak_viewers(read_site(spark, data_dir), read_log(spark, data_dir))


def search_to_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often users start watching within five minutes of a search, per search term."""
    return viewing.search_to_watch(read_log(spark, data_dir))
