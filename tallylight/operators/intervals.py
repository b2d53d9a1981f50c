"""Time interval aggregations without range joins.

Joining every clip of a busy broadcast to every one of its messages is quadratic. Instead, the two
endpoints of each interval are sorted together with the events, and the interval's aggregate is the
difference between the running totals at its endpoints.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.columns import (
    floor_div,
    from_seconds,
    is_true,
    zero_if_null,
    time_literal,
    to_seconds,
)
from tallylight.functions.frames import group_after_join, union_all
from tallylight.functions.timeline import Timeline
from tallylight.operators.common import select_ids
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize

# Sliding counts are computed in blocks of this many window lengths, with one window partition per block.
WINDOWS_PER_BLOCK = 60


def _explode_endpoints(intervals_df: DataFrame, *columns: str) -> DataFrame:
    """Explode each interval into two rows: its start `second` with `side` -1, and its end with `side` +1."""
    endpoints = F.array(
        F.struct(F.lit(-1).alias("side"), to_seconds("begin_at").alias("second")),
        F.struct(F.lit(1).alias("side"), to_seconds("end_at").alias("second")),
    )
    return intervals_df.select(*columns, F.inline(endpoints))


def _interval_delta(running_total: Column) -> Column:
    """Return the change in a running total between an interval's two endpoints."""
    return F.sum(F.col("side") * running_total)


def _value_at_endpoint(side: int, column: str) -> Column:
    return F.max(F.when(F.col("side") == side, F.col(column)))


def clip_chat_activity(site: Snapshot) -> DataFrame:
    """For each clip, return the count and the first and last timestamps of messages sent to its media during it."""
    clips_df = site["clips"].withColumnRenamed("id", "clip_id")
    # An endpoint sorts before messages in the same second, which makes the start inclusive and the end exclusive.
    endpoints_df = _explode_endpoints(
        clips_df.filter(F.col("begin_at") < F.col("end_at")), "clip_id", "media_id"
    )
    endpoints_df = endpoints_df.withColumn("position", F.col("second") * 2)
    message_counts_df = (
        site.once("messages", "media_id", "sent_at")
        .filter(F.col("sent_at").isNotNull())
        .groupBy("media_id", "sent_at")
        .agg(F.count("*").alias("messages"))
        .withColumn("position", to_seconds("sent_at") * 2 + 1)
    )
    events_df = materialize(union_all([endpoints_df, message_counts_df]))
    sent_at = F.col("sent_at")
    activity_df = (
        Timeline.fit(events_df, ["media_id"], "position")
        .annotate(
            events_df,
            before={"previous": sent_at},
            after={"next": sent_at},
            totals={"so_far": zero_if_null("messages")},
        )
        .filter(F.col("clip_id").isNotNull())
        .groupBy("clip_id")
        .agg(
            _interval_delta(F.col("so_far")).alias("message_count"),
            _value_at_endpoint(-1, "next").alias("first_sent_at"),
            _value_at_endpoint(1, "previous").alias("last_sent_at"),
        )
        .filter(F.col("message_count") > 0)
    )
    return (
        clips_df.select("clip_id", "media_id")
        .join(activity_df, "clip_id", "left")
        .fillna(0, ["message_count"])
    )


def planned_event_coverage(site: Snapshot, now: datetime) -> DataFrame:
    """For each planned event that ended by `now`, return how long its streamer was live during it."""
    begin_at = F.col("begin_at")
    end_at = F.col("end_at")
    second = F.col("second")
    side = F.col("side")
    past_events_df = site["planned_events"].filter(
        (begin_at < end_at) & (end_at <= time_literal(now))
    )
    broadcasts_df = site["media"].filter(
        begin_at.isNotNull() & (end_at.isNull() | (begin_at < end_at))
    )
    # Within a second, sort broadcast ends, then event endpoints, then broadcast starts, so adjacent intervals do not overlap.
    endpoints_df = _explode_endpoints(
        past_events_df.withColumnRenamed("id", "event_id"), "event_id", "streamer_id"
    )
    transitions_df = (
        _explode_endpoints(broadcasts_df, "streamer_id")
        .dropna()
        .groupBy("streamer_id", "second", (second * 3 - side).alias("position"))
        .agg(F.count_if(side < 0).alias("starts"), F.count_if(side > 0).alias("ends"))
    )
    events_df = materialize(
        union_all([endpoints_df.withColumn("position", second * 3), transitions_df])
    )
    timeline = Timeline.fit(events_df, ["streamer_id"], "position")

    totals_df = timeline.annotate(
        events_df,
        totals={"started": zero_if_null("starts"), "ended": zero_if_null("ends")},
    )
    live_count = F.col("started") - F.col("ended")
    prev_live_count = live_count - zero_if_null("starts") + zero_if_null("ends")
    # Total live time is the sum of the timestamps of going offline minus the sum of those of going live.
    signed_timestamp = second * (
        (prev_live_count > 0).cast("int") - (live_count > 0).cast("int")
    )
    cumulative_live_seconds = F.col("switches") + F.when(
        live_count > 0, second
    ).otherwise(0)
    return (
        timeline.annotate(totals_df, totals={"switches": signed_timestamp})
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id", "streamer_id")
        .agg(
            _interval_delta(second).alias("planned_seconds"),
            (_value_at_endpoint(1, "started") - _value_at_endpoint(-1, "ended")).alias(
                "broadcasts"
            ),
            _interval_delta(cumulative_live_seconds).alias("covered_seconds"),
        )
    )


def _find_peak_windows(messages_df: DataFrame, window_seconds: int) -> DataFrame:
    """Return each media's earliest window of `window_seconds` with the most messages, and its total message count."""
    second = F.col("second")
    block_seconds = window_seconds * WINDOWS_PER_BLOCK
    # Replicate the first seconds of each block into the previous block, whose last windows include them.
    block_ids = F.sequence(
        floor_div(second - window_seconds + 1, block_seconds),
        floor_div(second, block_seconds),
    )
    forward_window = (
        Window.partitionBy("media_id", "block")
        .orderBy("second")
        .rangeBetween(0, window_seconds - 1)
    )
    return (
        messages_df.groupBy("media_id", "second")
        .agg(F.count("*").alias("messages"))
        .withColumn("block", F.explode(block_ids))
        .withColumn("peak_messages", F.sum("messages").over(forward_window))
        .filter(F.col("block") == floor_div(second, block_seconds))
        .groupBy("media_id")
        .agg(
            F.min_by("second", F.struct(-F.col("peak_messages"), "second")).alias(
                "start"
            ),
            F.max("peak_messages").alias("peak_messages"),
            F.sum("messages").alias("total_messages"),
        )
    )


def chat_peak_moments(site: Snapshot, window_seconds: int = 60) -> DataFrame:
    """Return each media's peak chat window, with its distinct sender count and whether a clip overlaps it."""
    messages_df = site["messages"].select(
        "id", "media_id", "sender_id", to_seconds("sent_at").alias("second")
    )
    messages_df = materialize(messages_df.dropna().distinct().drop("id"))
    all_peaks_df = _find_peak_windows(messages_df, window_seconds)
    peaks_df = materialize(
        all_peaks_df.join(select_ids(site, "media", "media_id"), "media_id")
    )

    start = F.col("start")
    end = F.col("start") + window_seconds
    peak_messages_df = messages_df.join(peaks_df, "media_id").filter(
        (F.col("second") >= start) & (F.col("second") < end)
    )
    senders_df = group_after_join(peak_messages_df, "media_id").agg(
        F.count_distinct("sender_id").alias("peak_senders")
    )
    clips_df = (
        site["clips"]
        .filter(F.col("begin_at") < F.col("end_at"))
        .join(peaks_df, "media_id")
    )
    overlaps = (to_seconds("begin_at") < end) & (to_seconds("end_at") > start)
    clip_overlap_df = group_after_join(clips_df, "media_id").agg(
        F.max(overlaps).alias("clipped")
    )
    return (
        peaks_df.join(senders_df, "media_id")
        .join(clip_overlap_df, "media_id", "left")
        .withColumns({"peak_start": from_seconds(start), "clipped": is_true("clipped")})
        .select(
            "media_id",
            "peak_start",
            "peak_messages",
            "peak_senders",
            "total_messages",
            "clipped",
        )
    )
