"""Apply follows and unfollows, and update follower counts incrementally.

A count changes by one for each pair actually inserted or deleted, and is never recomputed. Follow
rows that no call changes pass through as is, duplicates included, to avoid a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true, zero_if_null
from tallylight.functions.frames import filter_grouped_by_keys, join_aggregate
from tallylight.functions.timeline import Timeline
from tallylight.operators.calls import (
    NO_EFFECT,
    OK,
    RowLifetimes,
    filter_accepted,
    get_distinct_calls,
    get_rejections,
    build_user_timeline,
    with_op,
)
from tallylight.operators.common import get_follow_pairs
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

FOLLOW_OPS = ("follow", "unfollow")
FOLLOW_KEY = ["follower_id", "streamer_id"]
_CALL_PAIR_KEY = ["user_id", "peer_id"]


def with_target_state(calls: DataFrame, lifetimes: RowLifetimes) -> DataFrame:
    """Add `follows`: whether the pair exists after the call, or null for an invalid call.

    A follow requires both accounts to exist. An unfollow can also remove a stored pair with unknown ids.
    """
    resolved = lifetimes.resolve(calls, "peer_id", "accounts", "peer")
    resolved = lifetimes.resolve(resolved, "user_id", "accounts", "user")
    can_follow = F.col("user_exists") & F.col("peer_exists")
    can_unfollow = (
        F.col("user_id").isNotNull()
        & F.col("peer_id").isNotNull()
        & ~F.col("user_deleted")
        & ~F.col("peer_deleted")
    )
    is_follow = F.col("op") == "follow"
    target_state = F.when(is_follow & can_follow, True).when(
        ~is_follow & can_unfollow, False
    )
    return resolved.select(*calls.columns, target_state.alias("follows"))


def get_stored_pairs(site: Snapshot, calls: DataFrame) -> DataFrame:
    """Return (user_id, peer_id, begin_at, stored) for the pairs in `calls` that exist in the follow table."""
    follows = (
        site["user_follows"]
        .groupBy(*FOLLOW_KEY)
        .agg(F.max("begin_at"))
        .toDF(*_CALL_PAIR_KEY, "begin_at")
    )
    return filter_grouped_by_keys(follows, calls.select(*_CALL_PAIR_KEY)).withColumn(
        "stored", F.lit(True)
    )


def validate_follow_calls(
    log: DataFrame, lifetimes: RowLifetimes, users: Timeline
) -> DataFrame:
    """Return the deduplicated follow and unfollow calls, each with its `reason` when applied in order.

    A valid call leaves its pair in the target state, even if it is a no-op. The state before a call is
    therefore the target state of the pair's previous valid call, falling back to the stored state.
    An unfollow that takes effect also gets `since`, the start time of the follow that it ends.
    """
    calls = materialize(
        get_distinct_calls(log, FOLLOW_OPS, "ts", "op", *_CALL_PAIR_KEY)
    )
    call_states = join_aggregate(
        with_target_state(calls, lifetimes),
        get_stored_pairs(lifetimes.site, calls),
        _CALL_PAIR_KEY,
    )
    with_previous_state = users.per("peer_id").annotate(
        call_states, before={"followed": F.col("follows")}
    )
    target_state = F.col("follows")
    reason = (
        F.when(target_state != is_true(F.coalesce("followed", "stored")), OK)
        .when(F.col("op") == "unfollow", NO_EFFECT)
        .when(target_state.isNull(), "invalid_row")
        .otherwise("exists")
    )
    verdicts = with_previous_state.select(
        *calls.columns, "begin_at", reason.alias("reason")
    )
    is_applied = {
        op: (F.col("op") == op) & (F.col("reason") == OK) for op in FOLLOW_OPS
    }
    with_added_at = users.per("peer_id").annotate(
        verdicts, before={"added_at": F.when(is_applied["follow"], F.col("ts"))}
    )
    followed_since = F.when(is_applied["unfollow"], F.coalesce("added_at", "begin_at"))
    return with_added_at.select(*calls.columns, "reason", followed_since.alias("since"))


def get_follow_deltas(verdicts: DataFrame) -> DataFrame:
    """Return accepted calls as (seq, ts, follower_id, streamer_id, step), with +1 for a follow and -1 for an unfollow."""
    return filter_accepted(verdicts).select(
        "seq",
        "ts",
        F.col("user_id").alias("follower_id"),
        F.col("peer_id").alias("streamer_id"),
        F.when(F.col("op") == "follow", 1).otherwise(-1).alias("step"),
    )


def apply_follower_deltas(accounts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply (streamer_id, step) deltas to each account's `followers`, and add `gained` and `lost`."""
    delta = F.col("step")
    delta_counts = deltas.groupBy(F.col("streamer_id").alias("id")).agg(
        F.count_if(delta > 0).alias("gained"), F.count_if(delta < 0).alias("lost")
    )
    return (
        accounts.join(delta_counts, "id", "left")
        .fillna(0, ["gained", "lost"])
        .withColumn(
            "followers", zero_if_null("followers") + F.col("gained") - F.col("lost")
        )
    )


def _build_change(
    site: Snapshot, follows: DataFrame, deltas: DataFrame, **change_kwargs
) -> Change:
    accounts = apply_follower_deltas(site["accounts"], deltas)
    return Change(
        report=accounts.select("id", "gained", "lost", "followers"),
        tables={"user_follows": follows, "accounts": accounts.drop("gained", "lost")},
        **change_kwargs,
    )


def insert_follows(site: Snapshot, new_follows: DataFrame) -> Change:
    """Insert follow rows that are known to be new, and increment their streamers' follower counts."""
    follows = site["user_follows"].unionByName(new_follows)
    deltas = new_follows.withColumn("step", F.lit(1))
    return _build_change(site, follows, deltas, inserted={"user_follows": new_follows})


def _delete_existing_follows(site: Snapshot, to_delete: DataFrame) -> Change:
    follows = site["user_follows"].join(to_delete, FOLLOW_KEY, "left_anti")
    return _build_change(site, follows, to_delete.withColumn("step", F.lit(-1)))


def remove_follows(site: Snapshot, pairs: DataFrame) -> Change:
    """Delete the (follower_id, streamer_id) pairs that are present, and lower their counters."""
    return _delete_existing_follows(
        site,
        materialize(
            filter_grouped_by_keys(get_follow_pairs(site), pairs.select(*FOLLOW_KEY))
        ),
    )


def merge_follow_verdicts(site: Snapshot, verdicts: DataFrame) -> Change:
    """Merge validated follow and unfollow calls, upserting or deleting each pair according to its latest change."""
    deltas = get_follow_deltas(verdicts)
    latest_deltas = deltas.groupBy(*FOLLOW_KEY).agg(
        F.max_by("step", "seq").alias("step"), F.max_by("ts", "seq").alias("begin_at")
    )
    unchanged = join_aggregate(
        site["user_follows"], latest_deltas, FOLLOW_KEY, "left_anti"
    )
    follows = unchanged.unionByName(
        latest_deltas.filter(F.col("step") > 0).drop("step")
    )
    return _build_change(
        site, follows, deltas, rejected=get_rejections(verdicts), verdicts=verdicts
    )


def apply_follows(site: Snapshot, log: DataFrame) -> Change:
    """Apply only the log's follow calls. The report has (id, gained, lost, followers) per account.

    With no unfollows in between, a pair's first call is the only one that can succeed.
    """
    calls = materialize(get_distinct_calls(log, "follow", "ts", "op", *_CALL_PAIR_KEY))
    first_calls = calls.groupBy(*_CALL_PAIR_KEY).agg(F.min("seq").alias("seq"))
    new_pair_calls = first_calls.join(
        get_stored_pairs(site, calls), _CALL_PAIR_KEY, "left_anti"
    ).select("seq", F.lit(True).alias("is_new"))
    reason = (
        F.when(F.col("follows").isNull(), "invalid_row")
        .when(F.col("is_new"), OK)
        .otherwise("exists")
    )
    verdicts = materialize(
        with_target_state(
            calls.join(new_pair_calls, "seq", "left"), RowLifetimes(site)
        ).withColumn("reason", reason)
    )
    new_follows = get_follow_deltas(verdicts).select(
        *FOLLOW_KEY, F.col("ts").alias("begin_at")
    )
    return insert_follows(site, new_follows).but(
        rejected=get_rejections(verdicts), verdicts=verdicts
    )


def apply_unfollows(site: Snapshot, log: DataFrame) -> Change:
    """Apply only the log's unfollow calls. The report has the same schema as in `apply_follows`."""
    calls = get_distinct_calls(log, "unfollow", "ts", "op", *_CALL_PAIR_KEY)
    first_calls = (
        with_op(log, "unfollow").groupBy(*_CALL_PAIR_KEY).agg(F.min("seq").alias("seq"))
    )
    to_delete = materialize(
        first_calls.join(
            get_stored_pairs(site, with_op(log, "unfollow")), _CALL_PAIR_KEY
        )
    )
    verdicts = calls.join(
        to_delete.select("seq", "stored", F.col("begin_at").alias("since")),
        "seq",
        "left",
    )
    verdicts = verdicts.withColumn(
        "reason", F.when(F.col("stored"), OK).otherwise(NO_EFFECT)
    )
    return _delete_existing_follows(
        site, to_delete.select(*_CALL_PAIR_KEY).toDF(*FOLLOW_KEY)
    ).but(verdicts=verdicts)


def apply_follow_log(
    site: Snapshot, log: DataFrame, users: Timeline | None = None
) -> Change:
    """Apply follows and unfollows together, in call order. The report has the same schema as in `apply_follows`."""
    verdicts = validate_follow_calls(
        log, RowLifetimes(site), users or build_user_timeline(log, *FOLLOW_OPS)
    )
    return merge_follow_verdicts(site, materialize(verdicts))


def join_follower_counts(site: Snapshot) -> DataFrame:
    """Join each streamer's follower count to the follow table. The count is null if the streamer has no account."""
    follower_counts = site["accounts"].select(
        F.col("id").alias("streamer_id"), F.col("followers").alias("streamer_followers")
    )
    follows = site.once("user_follows")
    return follows.join(follower_counts, "streamer_id", "left").select(
        *follows.columns, "streamer_followers"
    )
