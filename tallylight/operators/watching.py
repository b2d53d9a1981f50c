"""Apply watch and end_live calls to watch state and viewer counters.

Counters are updated incrementally from their stored values and never recomputed, so existing drift stays
visible to `counters.reconcile_counters`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true, zero_if_null
from tallylight.functions.frames import join_aggregate, semi_join, group_after_join
from tallylight.operators.calls import (
    NO_EFFECT,
    OK,
    RowLifetimes,
    filter_accepted,
    get_distinct_calls,
    get_rejections,
)
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize


def validate_watch_calls(log: DataFrame, lifetimes: RowLifetimes) -> DataFrame:
    """Return deduplicated watch calls with a validation `reason` and the user's stored `watching_id`.

    A null `media_id` means stop watching. Ended media can be watched, and the user's status is ignored.
    """
    calls = get_distinct_calls(log, "watch", "ts", "op", "user_id", "media_id")
    resolved = lifetimes.resolve(calls, "media_id", "media", "media")
    resolved = lifetimes.resolve(resolved, "user_id", "accounts", "user", "watching_id")
    reason = (
        F.when(~F.col("user_exists"), NO_EFFECT)
        .when(F.col("media_id").isNotNull() & ~F.col("media_exists"), "unknown_media")
        .otherwise(OK)
    )
    return resolved.select(*calls.columns, "watching_id", reason.alias("reason"))


def validate_end_calls(log: DataFrame, lifetimes: RowLifetimes) -> DataFrame:
    """Return deduplicated end_live calls with a validation `reason`."""
    calls = get_distinct_calls(log, "end_live", "ts", "op", "media_id", "publish")
    reason = (
        F.when(~F.col("media_exists"), NO_EFFECT)
        .when(F.col("publish").isNull(), "invalid_row")
        .otherwise(OK)
    )
    return lifetimes.resolve(calls, "media_id", "media", "media").select(
        *calls.columns, reason.alias("reason")
    )


def with_previous_end_time(validated: DataFrame, site: Snapshot) -> DataFrame:
    """Add `since` to validated end_live calls: when the media first ended, or null if it was still live."""
    first_calls = group_after_join(filter_accepted(validated), "media_id").agg(
        F.min(F.struct("seq", "ts")).alias("first")
    )
    endings = first_calls.join(
        site["media"].select(F.col("id").alias("media_id"), "end_at"), "media_id"
    )
    previous_end = F.coalesce(
        "end_at", F.when(F.col("seq") > F.col("first.seq"), F.col("first.ts"))
    )
    return join_aggregate(validated, endings, "media_id").select(
        *validated.columns, previous_end.alias("since")
    )


def get_latest_watches(validated: DataFrame) -> DataFrame:
    """Return each user's latest accepted call as a transition from the stored watch state.

    Intermediate transitions cancel out. The columns are (user_id, seq, old_media_id, new_media_id).
    """
    return group_after_join(filter_accepted(validated), "user_id").agg(
        F.max("seq").alias("seq"),
        F.max("watching_id").alias("old_media_id"),
        F.max_by("media_id", "seq").alias("new_media_id"),
    )


def summarize_endings(validated: DataFrame) -> DataFrame:
    """Return the first and last accepted end_live seq per media item, with the last call's time and publish flag."""
    return group_after_join(filter_accepted(validated), "media_id").agg(
        F.min("seq").alias("first_end_seq"),
        F.max("seq").alias("last_end_seq"),
        F.max_by("ts", "seq").alias("ended_at"),
        F.max_by("publish", "seq").alias("publish"),
    )


def get_viewer_deltas(transitions: DataFrame) -> DataFrame:
    """Explode each transition into (media_id, step) deltas: -1 for `old_media_id` and +1 for `new_media_id`."""
    deltas = F.array(
        F.struct(F.col("old_media_id").alias("media_id"), F.lit(-1).alias("step")),
        F.struct(F.col("new_media_id").alias("media_id"), F.lit(1).alias("step")),
    )
    return (
        drop_noop_transitions(transitions)
        .select("*", F.inline(deltas))
        .filter(F.col("media_id").isNotNull())
    )


def drop_noop_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.filter(~F.col("old_media_id").eqNullSafe(F.col("new_media_id")))


def update_watching_ids(accounts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Update each account's `watching_id` from `transitions`, which must have at most one row per user."""
    updates = transitions.select(
        F.col("user_id").alias("id"), "new_media_id", F.lit(True).alias("moved")
    )
    watching_id = F.when(is_true("moved"), F.col("new_media_id")).otherwise(
        F.col("watching_id")
    )
    return (
        accounts.join(updates, "id", "left")
        .withColumn("watching_id", watching_id)
        .select(*accounts.columns)
    )


def update_media_state(
    media: DataFrame, transitions: DataFrame, endings: DataFrame | None = None
) -> DataFrame:
    """Update viewer counters, mark the media in `endings` as ended, and add `joined` and `departed` counts."""
    delta = F.col("step")
    viewer_changes = (
        get_viewer_deltas(transitions)
        .groupBy(F.col("media_id").alias("id"))
        .agg(
            F.count_if(delta > 0).alias("joined"),
            F.count_if(delta < 0).alias("departed"),
        )
    )
    updated = (
        media.join(viewer_changes, "id", "left")
        .fillna(0, ["joined", "departed"])
        .withColumn(
            "viewers", zero_if_null("viewers") + F.col("joined") - F.col("departed")
        )
    )
    if endings is not None:
        updated = updated.join(
            endings.withColumnRenamed("media_id", "id"), "id", "left"
        ).withColumns(
            {
                "end_at": F.coalesce("ended_at", "end_at"),
                "published": F.coalesce("publish", "published"),
            }
        )
    return updated.select(*media.columns, "joined", "departed")


def get_stored_watch_state(site: Snapshot) -> DataFrame:
    """Return each account's watch state in the snapshot as (user_id, old_media_id)."""
    return site["accounts"].select(
        F.col("id").alias("user_id"), F.col("watching_id").alias("old_media_id")
    )


def apply_watch_changes(site: Snapshot, log: DataFrame) -> Change:
    """Apply the log's watch calls. The report has (id, joined, departed, viewers) for every media item."""
    validated = materialize(validate_watch_calls(log, RowLifetimes(site)))
    transitions = materialize(drop_noop_transitions(get_latest_watches(validated)))
    media = update_media_state(site["media"], transitions)
    return Change(
        report=media.select("id", "joined", "departed", "viewers"),
        tables={
            "accounts": update_watching_ids(site["accounts"], transitions),
            "media": media.drop("joined", "departed"),
        },
        rejected=get_rejections(validated),
        verdicts=validated,
    )


def end_lives(site: Snapshot, log: DataFrame) -> Change:
    """Apply the log's end_live calls: end each stream, evict its viewers and decrement its viewer counter.

    The last call per media item sets its end time and whether it is published. The streamer keeps their
    `streaming_id`. The report has (id, end_at, published, evicted, viewers) for every media item.
    """
    validated = materialize(validate_end_calls(log, RowLifetimes(site)))
    ended_ids = filter_accepted(validated).select(
        F.col("media_id").alias("old_media_id")
    )
    evictions = semi_join(get_stored_watch_state(site), ended_ids).withColumn(
        "new_media_id", F.lit(None).cast("long")
    )
    media = update_media_state(site["media"], evictions, summarize_endings(validated))
    return Change(
        report=media.select(
            "id", "end_at", "published", F.col("departed").alias("evicted"), "viewers"
        ),
        tables={
            "accounts": update_watching_ids(site["accounts"], evictions),
            "media": media.drop("joined", "departed"),
        },
        rejected=get_rejections(validated),
        verdicts=with_previous_end_time(validated, site),
    )
