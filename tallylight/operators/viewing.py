"""Analytics over ordered watch calls: change feed, sessions, peak viewers and search conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import seconds_between
from tallylight.functions.timeline import Timeline
from tallylight.operators.calls import (
    RowLifetimes,
    filter_accepted,
    get_distinct_calls,
    build_user_timeline,
)
from tallylight.operators.common import get_broadcasts
from tallylight.operators.watching import (
    validate_watch_calls,
    drop_noop_transitions,
    get_viewer_deltas,
)
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize


def _get_accepted_watch_calls(
    site: Snapshot, log: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return deduplicated accepted watch calls, each with the user's `previous` accepted call, if any."""
    accepted = filter_accepted(validate_watch_calls(log, RowLifetimes(site))).drop(
        "op", "reason"
    )
    return timeline.annotate(accepted, before={"previous": F.struct("media_id")})


def watch_change_feed(site: Snapshot, log: DataFrame) -> DataFrame:
    """Return (seq, ts, user_id, old_media_id, new_media_id) for each call that changes what a user is watching."""
    old_id = F.when(F.col("previous").isNull(), F.col("watching_id")).otherwise(
        F.col("previous.media_id")
    )
    calls = _get_accepted_watch_calls(site, log, build_user_timeline(log, "watch"))
    return drop_noop_transitions(
        calls.select(
            "seq",
            "ts",
            "user_id",
            old_id.alias("old_media_id"),
            F.col("media_id").alias("new_media_id"),
        )
    )


def watch_sessions(site: Snapshot, log: DataFrame) -> DataFrame:
    """Sessionize watch calls into one row per continuous period that a user spends on one media item."""
    timeline = build_user_timeline(log, "watch")
    transitions = _get_accepted_watch_calls(site, log, timeline).filter(
        ~F.col("media_id").eqNullSafe(F.col("previous.media_id"))
    )
    duration = seconds_between("ts", "closing.ts")
    return (
        timeline.annotate(transitions, after={"closing": F.struct("ts", "media_id")})
        .filter(F.col("media_id").isNotNull())
        .select(
            F.col("seq").alias("start_seq"),
            "user_id",
            "media_id",
            F.col("ts").alias("started_at"),
            F.col("closing.ts").alias("ended_at"),
            F.when(duration < 0, 0).otherwise(duration).alias("watch_seconds"),
            F.col("closing.media_id").alias("next_media_id"),
        )
    )


def peak_viewers(site: Snapshot, log: DataFrame) -> DataFrame:
    """Return the peak and final value of each viewer counter affected by the log.

    `peak_seq` and `peak_at` identify the first call to reach the peak, or are null if the initial value is the peak.
    """
    deltas = materialize(
        get_viewer_deltas(watch_change_feed(site, log)).select(
            "media_id", "seq", "ts", "step"
        )
    )
    viewer_stats = (
        Timeline.fit(deltas, ["media_id"], "seq")
        .annotate(deltas, totals={"gain": F.col("step")})
        .groupBy("media_id")
        .agg(
            F.min(F.struct(-F.col("gain"), "seq", "ts", "gain")).alias("peak"),
            F.sum("step").alias("net"),
        )
    )
    exceeds_initial = F.col("peak.gain") > 0
    return viewer_stats.join(get_broadcasts(site), "media_id").select(
        "media_id",
        (F.col("viewers") + F.greatest("peak.gain", F.lit(0))).alias("peak_viewers"),
        F.when(exceeds_initial, F.col("peak.seq")).alias("peak_seq"),
        F.when(exceeds_initial, F.col("peak.ts")).alias("peak_at"),
        (F.col("viewers") + F.col("net")).alias("final_viewers"),
    )


def search_to_watch(log: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Compute search-to-watch conversion metrics per search word.

    A search converts if the user's next watch call has a media id and occurs within `within_seconds`.
    """
    ops = ("search_media", "watch")
    is_watch = F.col("op") == "watch"
    log_with_word = log.withColumn("word", F.when(~is_watch, F.lower("text")))
    calls = get_distinct_calls(
        log_with_word, ops, "ts", "op", "user_id", "media_id", "word"
    )
    watch_call = F.when(
        is_watch & F.col("user_id").isNotNull(), F.struct("ts", "media_id")
    )
    gap = seconds_between("ts", "next_watch.ts")
    conversion_seconds = F.when(
        F.col("next_watch.media_id").isNotNull() & gap.between(0, within_seconds), gap
    )
    return (
        build_user_timeline(log, *ops)
        .annotate(calls, after={"next_watch": watch_call})
        .filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("searchers"),
            F.count(conversion_seconds).alias("converted"),
            F.avg(conversion_seconds).alias("mean_wait_seconds"),
        )
    )
