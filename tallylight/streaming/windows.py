"""Streams that maintain time-windowed tables and correct them for late-arriving data."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.columns import (
    floor_div,
    from_seconds,
    seconds_between,
    to_seconds,
)
from tallylight.functions.frames import semi_join, union_all
from tallylight.operators.attribution import (
    ATTRIBUTION_WINDOW_SECONDS,
    attribute_follows,
    get_watch_and_follow_calls,
)
from tallylight.operators.calls import with_op
from tallylight.session import STATE_SECONDS
from tallylight.snapshot import Snapshot
from tallylight.sources.excerpts import TableSubset
from tallylight.sources.journal import Update
from tallylight.sources.partitions import (
    BUCKET_KEYS,
    Partitions,
    choose_bucket_layout,
    time_partitions,
)
from tallylight.sources.scratch import materialize
from tallylight.sources.store import (
    Append,
    Replace,
    TableStore,
    Write,
    build_bucketed_writes,
)
from tallylight.streaming.runner import Batch, Stream

CHAT_RATE = "chat_rate"
CHAT_SESSIONS = "chat_sessions"
FOLLOW_CREDITS = "follow_credits"
FOLLOW_CREDIT_CALLS = "follow_credit_calls"

# Chat rates use ten-minute windows that slide every five minutes.
SLIDE_SECONDS = 300
WINDOWS_PER_CALL = 2
# An inactivity gap longer than this starts a new chat session.
SESSION_GAP_SECONDS = 600

_WINDOW_KEY = ["media_id", "window_start"]
_CHATTER_KEY = ["sender_id", "media_id"]


def _build_upsert_writes(
    store: TableStore, name: str, df: DataFrame, key_cols: list[str], layout: Partitions
) -> dict[str, Write]:
    """Build the write that upserts the materialized `df` by `key_cols`. A new table is created with `layout`."""
    if name not in store:
        return {name: Replace(df, layout)}
    return TableSubset.of(store, name, df.select(*key_cols)).replaced_by(df)


def _aggregate_windows(log: DataFrame) -> DataFrame:
    """Count chat attempts and distinct senders per sliding window. Stateful deduplication keeps sender counts exact."""

    def assign_windows(calls: DataFrame) -> DataFrame:
        slide_index = floor_div(to_seconds("ts"), SLIDE_SECONDS)
        exploded = calls.withColumn(
            "slide",
            F.explode(F.sequence(slide_index - WINDOWS_PER_CALL + 1, slide_index)),
        )
        return exploded.withColumn(
            "window_start", from_seconds(F.col("slide") * SLIDE_SECONDS)
        )

    calls = (
        with_op(log, "post_message")
        .filter(F.isnotnull("media_id"))
        .select("seq", "ts", "media_id", "user_id")
    )
    attempts = assign_windows(calls.dropDuplicates(["seq"])).select(*_WINDOW_KEY, "seq")
    senders = (
        assign_windows(calls).select(*_WINDOW_KEY, "user_id").dropna().dropDuplicates()
    )
    counts = [F.count("seq").alias("attempts"), F.count("user_id").alias("senders")]
    return union_all([attempts, senders]).groupBy(*_WINDOW_KEY).agg(*counts)


def _upsert_windows(store: TableStore, batch: Batch) -> Update:
    return Update(
        _build_upsert_writes(
            store,
            CHAT_RATE,
            batch.rows,
            _WINDOW_KEY,
            time_partitions(store.spark, "window_start"),
        )
    )


def chat_rate() -> Stream:
    """Build a stream that maintains (media_id, window_start, attempts, senders) from chat attempts."""
    return Stream(CHAT_RATE, _aggregate_windows, _upsert_windows)


def _merge_intervals(stretches: DataFrame) -> DataFrame:
    """Merge chat intervals (first_at, last_at, message_count) that overlap or are at most the session gap apart."""
    window_spec = Window.partitionBy(*_CHATTER_KEY).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn(
            "after_gap",
            seconds_between(max_previous_end, "first_at") > SESSION_GAP_SECONDS,
        )
        .withColumn("session", F.count_if("after_gap").over(window_spec))
        .transform(_aggregate_intervals, "session")
    )


def _aggregate_intervals(stretches: DataFrame, part: str) -> DataFrame:
    return (
        stretches.groupBy(*_CHATTER_KEY, part)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("message_count").alias("message_count"),
        )
        .drop(part)
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return (
        messages.select("id", *_CHATTER_KEY, "sent_at")
        .filter(F.isnotnull("sent_at"))
        .dropDuplicates(["id"])
    )


def _extend_sessions(store: TableStore, batch: Batch) -> Update:
    """Merge new messages into the stored sessions, pre-aggregating them into time buckets one session gap long.

    A sender's messages in one chat and bucket always share a session, so even a flood adds one row per ten minutes.
    """
    sent_at = F.col("sent_at")
    time_bucket = floor_div(to_seconds(sent_at), SESSION_GAP_SECONDS)
    messages = batch.rows.withColumns(
        {
            "first_at": sent_at,
            "last_at": sent_at,
            "message_count": F.lit(1),
            "cell": time_bucket,
        }
    )
    intervals = _aggregate_intervals(messages, "cell")
    if CHAT_SESSIONS not in store:
        return Update(
            {
                CHAT_SESSIONS: Replace(
                    _merge_intervals(intervals),
                    choose_bucket_layout(messages, "sender_id"),
                )
            }
        )
    existing_sessions = TableSubset.of(
        store, CHAT_SESSIONS, messages.select(*_CHATTER_KEY)
    )
    return Update(
        existing_sessions.replaced_by(
            _merge_intervals(intervals.unionByName(existing_sessions.rows))
        )
    )


def chat_sessions() -> Stream:
    """Build a stream that sessionizes messages into (sender_id, media_id, first_at, last_at, message_count)."""
    return Stream(
        CHAT_SESSIONS,
        _deduplicate_messages,
        _extend_sessions,
        {CHAT_SESSIONS: "sender_id"},
    )


def _deduplicate_watches_and_follows(log: DataFrame) -> DataFrame:
    return with_op(log, "watch", "follow").drop("text").dropDuplicates(["seq"])


def _attribute_follows(base: Snapshot, store: TableStore, batch: Batch) -> Update:
    """Attribute a batch's follows, and reattribute any stored follows that its watch calls may affect."""
    if "media" in store:
        media = TableSubset.of(
            store, "media", batch.rows.select(F.col("media_id").alias("id"))
        ).rows
        writes = {}
    else:
        media = base["media"]
        writes = build_bucketed_writes({"media": base["media"]})
    new_calls = materialize(
        get_watch_and_follow_calls(base.replace(media=media), batch.rows)
    )
    layout = time_partitions(store.spark, "ts")

    # A watch can be credited for a follow in a later partition, whose other candidate watches may be in an earlier one.
    offsets = range(
        math.ceil(ATTRIBUTION_WINDOW_SECONDS / STATE_SECONDS.of(store.spark)) + 1
    )
    affected_partitions = layout.only(
        period + offset for period in layout.of(new_calls).values for offset in offsets
    )
    lookback_partitions = layout.only(
        period - offset for period in affected_partitions.values for offset in offsets
    )
    stored_calls = store.read_like(FOLLOW_CREDIT_CALLS, new_calls, lookback_partitions)
    candidate_calls = stored_calls.filter(
        (F.col("op") == "watch") | affected_partitions.condition
    )
    calls = materialize(
        new_calls.union(
            semi_join(candidate_calls, new_calls.select("user_id", "streamer_id"))
        )
    )

    attributions = materialize(attribute_follows(calls))
    writes[FOLLOW_CREDIT_CALLS] = (
        Append(new_calls)
        if FOLLOW_CREDIT_CALLS in store
        else Replace(new_calls, layout)
    )
    writes |= _build_upsert_writes(
        store,
        FOLLOW_CREDITS,
        attributions,
        ["follow_seq", "user_id"],
        choose_bucket_layout(attributions, "user_id"),
    )
    return Update(writes)


def follow_credits(base: Snapshot) -> Stream:
    """Build a stream that attributes each follow to the broadcast that the user had just started watching."""
    bucket_keys = {"media": BUCKET_KEYS["media"], FOLLOW_CREDITS: "user_id"}
    return Stream(
        FOLLOW_CREDITS,
        _deduplicate_watches_and_follows,
        partial(_attribute_follows, base),
        bucket_keys,
    )
