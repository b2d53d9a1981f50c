"""Approximate aggregations using fixed-size sketches that are built per partition and then merged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import seconds_between, total
from tallylight.operators.calls import get_distinct_calls, build_user_timeline, with_op
from tallylight.operators.common import get_broadcasts
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize_measured

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size overcounts a word by about 0.01% of all occurrences at worst.
TRACKED_WORDS = 24_000


def _with_category(calls: DataFrame, site: Snapshot) -> DataFrame:
    return calls.join(
        get_broadcasts(site).select("media_id", "category_id"), "media_id"
    )


def build_daily_viewer_sketches(site: Snapshot, log: DataFrame) -> DataFrame:
    """Return (category_id, day, viewers), where `viewers` is a HyperLogLog sketch of the viewers' user ids."""
    calls = (
        with_op(log, "watch")
        .select("user_id", "media_id", F.col("ts").cast("date").alias("day"))
        .dropna()
    )
    return (
        _with_category(calls, site)
        .groupBy("category_id", "day")
        .agg(F.hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("viewers"))
    )


def estimate_unique_viewers(
    sketches: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Estimate distinct viewers per category for each day in a date range and for the whole range (period `all`)."""
    period = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return (
        sketches.filter(
            F.col("day").between(first_day.isoformat(), last_day.isoformat())
        )
        .withColumn("period", period)
        .groupBy("category_id", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("unique_viewers"))
    )


def estimate_watch_time_quantiles(site: Snapshot, log: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds between a user's consecutive watch calls.

    Returns (stays, p50, p90, p99) per category, where `stays` is the number of intervals.
    """
    calls = get_distinct_calls(log, "watch", "ts", "user_id", "media_id").filter(
        F.col("user_id").isNotNull()
    )
    intervals = (
        build_user_timeline(log, "watch")
        .annotate(calls, after={"left_at": F.col("ts")})
        .dropna()
    )
    watch_seconds = F.greatest(seconds_between("ts", "left_at"), F.lit(0))
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        watch_seconds, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        _with_category(intervals, site)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("stays"),
            *[quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
        )
    )


def find_frequent_chat_words(site: Snapshot, one_in: int = 1_000) -> DataFrame:
    """Return (word, uses) for words that account for at least 1 / `one_in` of all word occurrences in chat.

    The sketch never undercounts, so there are no false negatives.
    """
    tokens = F.explode(F.split(F.lower("text"), r"[ \t\r\n]"))
    words = (
        site.once("messages", "text")
        .select(tokens.alias("word"))
        .filter(F.col("word") != "")
    )
    top_k = F.call_function(
        "approx_top_k", F.col("word"), F.lit(2 * one_in), F.lit(TRACKED_WORDS)
    )
    # Hash-partition the words into one sketch per core to parallelize the merge.
    shards = words.groupBy(
        F.pmod(
            F.xxhash64("word"), F.lit(site.spark.sparkContext.defaultParallelism)
        ).alias("shard")
    )
    shards = shards.agg(F.count("*").alias("uses"), top_k.alias("heaviest"))
    shards, metrics = materialize_measured(shards, uses=total("uses"))
    return (
        shards.select(F.inline("heaviest"))
        .toDF("word", "uses")
        .filter(F.col("uses") * one_in >= metrics["uses"])
    )
