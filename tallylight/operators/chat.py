"""Validate posts against a live broadcast's chat rules and store the accepted messages.

A chat is open, `follow_only` or, with any other mode, subscriber-only. A restricted chat may also
require the follow or subscription to be at least `chat_mode_age` seconds old. Streamers get no exemption
in their own chat, and a subscriber does not count as a follower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true, seconds_between
from tallylight.functions.frames import (
    filter_grouped_by_keys,
    join_aggregate,
    union_all,
)
from tallylight.functions.timeline import Timeline
from tallylight.operators.calls import (
    MAX_ARGUMENT_CHARS,
    OK,
    RowLifetimes,
    filter_accepted,
    get_distinct_calls,
    get_rejections,
    with_op,
)
from tallylight.operators.common import get_live_broadcasts
from tallylight.operators.inserts import assign_ids
from tallylight.schema import TABLES, MAX_TEXT_BYTES
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

# Recorded with every change: each attempt's (seq, allowed, reason), and each stored message's (seq, id, media_id).
CHAT_VERDICTS = "chat_verdicts"
POSTED_MESSAGES = "posted_messages"
# Late-arriving calls cannot change these verdicts.
FINAL_REJECTION_REASONS = ("text_too_long", "unknown_media", "ended")
# A late-arriving follow can reverse these rejections, so only these verdicts retain the message text.
_REVERSIBLE_REJECTION_REASONS = ("not_follower", "too_recent")

_VIEWER_KEY = ["user_id", "streamer_id"]
_RELATIONSHIP_TABLES = {"followed_at": "user_follows", "subscribed_at": "subscriptions"}


def _get_sender_relationships(site: Snapshot, messages: DataFrame) -> DataFrame:
    """Return when each sender in a restricted chat followed and subscribed to its streamer."""
    restricted_media = (
        site["media"]
        .filter(F.isnotnull("chat_mode"))
        .select(F.col("id").alias("media_id"), "streamer_id")
    )
    relationships = union_all(
        site[table].select(
            F.col("follower_id").alias("user_id"),
            "streamer_id",
            F.col("begin_at").alias(column),
        )
        for column, table in _RELATIONSHIP_TABLES.items()
    )
    media_senders = messages.select("media_id", "user_id").distinct()
    sender_keys = materialize(
        media_senders.join(restricted_media, "media_id").select(*_VIEWER_KEY)
    )
    return filter_grouped_by_keys(
        relationships.groupBy(*_VIEWER_KEY).agg(
            *[F.max(column).alias(column) for column in _RELATIONSHIP_TABLES]
        ),
        sender_keys,
    )


def _with_chat_context(
    messages: DataFrame,
    lifetimes: RowLifetimes,
    relationships: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Add the chat settings and the sender's follow and subscription timestamps."""
    media_columns = (
        "streamer_id",
        "end_at",
        "chat_mode",
        "chat_mode_age",
        *extra_columns,
    )
    return join_aggregate(
        lifetimes.resolve(messages, "media_id", "media", "media", *media_columns),
        relationships,
        _VIEWER_KEY,
    )


def _chat_rejection_reason(ended: Column, sent_at_column: str) -> Column:
    """Return the reason the chat rules reject a message, or null if they allow it."""
    is_restricted = F.col("chat_mode").isNotNull()
    is_follow_only = F.col("chat_mode") == "follow_only"
    relationship_start = F.when(is_follow_only, F.col("followed_at")).otherwise(
        F.col("subscribed_at")
    )
    return (
        F.when(~F.col("media_exists"), "unknown_media")
        .when(ended, "ended")
        .when(is_follow_only & relationship_start.isNull(), "not_follower")
        .when(is_restricted & relationship_start.isNull(), "not_subscriber")
        .when(
            is_restricted
            & (
                seconds_between(relationship_start, sent_at_column)
                < F.col("chat_mode_age")
            ),
            "too_recent",
        )
    )


def _get_post_attempts(
    log: DataFrame, lifetimes: RowLifetimes, endings: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated post_message calls, enriched with the columns needed for validation."""
    is_too_long = is_true(F.length("text") > MAX_ARGUMENT_CHARS)
    # Overlong text is always rejected, so null it out to avoid shuffling it through the joins.
    flagged_log = log.withColumns(
        {"too_long": is_too_long, "text": F.when(~is_too_long, F.col("text"))}
    )
    calls = get_distinct_calls(
        flagged_log,
        "post_message",
        "ts",
        "op",
        "user_id",
        "media_id",
        "text",
        "too_long",
    )
    calls = lifetimes.resolve(calls, "user_id", "accounts", "user")
    site = lifetimes.site
    relationships = _get_sender_relationships(site, with_op(log, "post_message"))
    if endings is None:
        return _with_chat_context(calls, lifetimes, relationships)
    media_with_end_seq = site["media"].join(
        endings.select(F.col("media_id").alias("id"), "first_end_seq"), "id", "left"
    )
    return _with_chat_context(
        calls,
        RowLifetimes(site.replace(media=media_with_end_seq), lifetimes.deletions),
        relationships,
        "first_end_seq",
    )


def _validate_attempts(attempts: DataFrame, ended: Column) -> DataFrame:
    is_valid_row = F.col("user_exists") & is_true(
        F.octet_length("text") <= MAX_TEXT_BYTES
    )
    reason = F.coalesce(
        F.when(F.col("too_long"), "text_too_long"),
        _chat_rejection_reason(ended, "ts"),
        F.when(is_valid_row, OK).otherwise("invalid_row"),
    )
    return attempts.select(
        "seq", "ts", "op", "user_id", "media_id", "text", reason.alias("reason")
    )


def validate_posts(site: Snapshot, log: DataFrame) -> DataFrame:
    """Validate each distinct post_message call against the current snapshot, adding its `reason`."""
    return _validate_attempts(
        _get_post_attempts(log, RowLifetimes(site)), ended=F.col("end_at").isNotNull()
    )


def validate_posts_in_order(
    log: DataFrame,
    lifetimes: RowLifetimes,
    user_timeline: Timeline,
    follow_deltas: DataFrame,
    endings: DataFrame,
) -> DataFrame:
    """Like `validate_posts`, but account for the follows, broadcast endings and deletions before each call.

    Attempts and follow changes are unioned into one sequence per user and streamer, which finds the
    latest change as of each attempt without a join.
    """
    attempts = _get_post_attempts(log, lifetimes, endings)
    changes = follow_deltas.select(
        "seq",
        F.col("follower_id").alias("user_id"),
        "streamer_id",
        F.struct(F.when(F.col("step") > 0, F.col("ts")).alias("followed_at")).alias(
            "change"
        ),
    )
    merged = user_timeline.per("streamer_id").annotate(
        union_all([attempts, changes]), before={"latest": F.col("change")}
    )
    followed_at = F.when(F.col("latest").isNull(), F.col("followed_at")).otherwise(
        F.col("latest.followed_at")
    )
    user_not_deleted = ~F.col("user_deleted")
    enriched_attempts = merged.filter(F.col("change").isNull()).withColumns(
        {
            "followed_at": F.when(user_not_deleted, followed_at),
            "subscribed_at": F.when(user_not_deleted, F.col("subscribed_at")),
        }
    )
    return _validate_attempts(
        enriched_attempts,
        ended=F.col("end_at").isNotNull() | (F.col("first_end_seq") < F.col("seq")),
    )


def build_verdict_report(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("seq", (F.col("reason") == OK).alias("allowed"), "reason")


def chat_refusals(site: Snapshot, log: DataFrame) -> DataFrame:
    """Count the messages and users rejected by chat rules, for each restricted live broadcast with attempts."""
    reason = F.col("reason")
    lacks_relationship = reason.isin("not_follower", "not_subscriber")
    is_too_recent = reason == "too_recent"
    outcome_counts = (
        validate_posts(site, log)
        .groupBy("media_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(reason == OK).alias("allowed"),
            F.count_if(lacks_relationship).alias("not_admitted"),
            F.count_if(is_too_recent).alias("too_recent"),
            F.count_distinct(
                F.when(lacks_relationship | is_too_recent, F.col("user_id"))
            ).alias("users_turned_away"),
        )
    )
    restricted_media = (
        get_live_broadcasts(site)
        .filter(F.isnotnull("chat_mode"))
        .select("media_id", "streamer_id", "chat_mode", "chat_mode_age")
    )
    return restricted_media.join(outcome_counts, "media_id")


def append_messages(site: Snapshot, verdicts: DataFrame) -> Change:
    """Append accepted messages with ids in call order. The report has (seq, allowed, reason) for every attempt."""
    accepted = filter_accepted(verdicts).select(
        "seq",
        "text",
        F.col("ts").alias("sent_at"),
        F.col("user_id").alias("sender_id"),
        "media_id",
    )
    accepted_with_ids, last_id = assign_ids(accepted, "seq", site.last_id("messages"))
    messages = accepted_with_ids.select(*TABLES["messages"].columns)
    report = build_verdict_report(verdicts)
    return Change(
        report=report,
        tables={"messages": site["messages"].unionByName(messages)},
        inserted={"messages": messages},
        rejected=get_rejections(verdicts),
        last_ids={"messages": last_id},
        records={
            CHAT_VERDICTS: report,
            POSTED_MESSAGES: accepted_with_ids.select("seq", "id", "media_id"),
        },
        verdicts=verdicts.withColumn(
            "text",
            F.when(F.col("reason").isin(*_REVERSIBLE_REJECTION_REASONS), F.col("text")),
        ),
    )


def post_messages(site: Snapshot, log: DataFrame) -> Change:
    """Validate the log's chat attempts and append the accepted ones. Existing messages are left unchanged."""
    return append_messages(site, materialize(validate_posts(site, log)))


def get_posted_messages(messages: DataFrame, posted: DataFrame) -> DataFrame:
    """Return the messages listed in `posted`, with the originating call's `seq` as the first column."""
    (min_id,) = posted.agg(F.min("id")).first()
    recent_messages = messages.filter(F.col("id") >= F.lit(min_id))
    return (
        posted.select("seq", "id")
        .join(recent_messages, "id")
        .select("seq", *messages.columns)
    )


def audit_stored_messages(site: Snapshot) -> DataFrame:
    """Return stored messages that violated the chat rules when sent, as (id, media_id, sender_id, reason)."""
    sent_at = F.col("sent_at")
    messages = (
        site["messages"]
        .select("id", "media_id", F.col("sender_id").alias("user_id"), sent_at)
        .dropna()
    )
    relationships_at_send_time = {
        column: F.when(F.col(column) <= sent_at, F.col(column))
        for column in _RELATIONSHIP_TABLES
    }
    return (
        _with_chat_context(
            messages.distinct(),
            RowLifetimes(site),
            _get_sender_relationships(site, messages),
        )
        .withColumns(relationships_at_send_time)
        .withColumn(
            "reason", _chat_rejection_reason(F.col("end_at") <= sent_at, "sent_at")
        )
        .filter(F.col("reason").isNotNull())
        .select("id", "media_id", F.col("user_id").alias("sender_id"), "reason")
    )
