"""Approximate aggregation jobs that use fixed-size sketches at the cost of a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylight.operators import sketches
from tallylight.sources.site import read_log, read_site
from tallylight.sources.store import Append, TableStore

DAILY_VIEWER_SKETCHES = "daily_viewer_sketches"


def approx_unique_viewers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and overall distinct viewers per category from stored daily sketches.

    Merging sketches is idempotent, so overlapping logs can be appended to the same `out_dir`.
    """
    daily_sketches = sketches.build_daily_viewer_sketches(
        read_site(spark, data_dir), read_log(spark, data_dir)
    )
    store = TableStore(spark, out_dir)
    store.commit({DAILY_VIEWER_SKETCHES: Append(daily_sketches)})
    return sketches.estimate_unique_viewers(store.read(DAILY_VIEWER_SKETCHES))


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 watch time per category."""
    return sketches.estimate_watch_time_quantiles(
        read_site(spark, data_dir), read_log(spark, data_dir)
    )


def approx_frequent_chat_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words and emotes that each account for at least 0.1% of chat tokens."""
    return sketches.find_frequent_chat_words(read_site(spark, data_dir))
