"""Replay a log of mixed operations with the same result as applying its calls sequentially.

No loop over calls is needed, because the dependencies between operation types are acyclic.
Deletes have no dependencies. Broadcast endings, follows and friend requests depend on deletes. Watch calls also
depend on endings, and chat on endings and follows. Each type is processed in bulk from the upstream results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true
from tallylight.functions.frames import join_aggregate, union_all
from tallylight.functions.parallel import run_concurrently
from tallylight.functions.timeline import Timeline
from tallylight.operators import chat, following, watching
from tallylight.operators.calls import (
    RowLifetimes,
    filter_accepted,
    get_rejections,
    build_user_timeline,
    with_op,
)
from tallylight.operators.deletes import DELETE_OPS, Cascade, delete_tags
from tallylight.operators.friend_requests import send_friend_requests
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

VIEWING_OPS = ("watch", "end_live")
AUDIENCE_OPS = (*VIEWING_OPS, *following.FOLLOW_OPS)
WRITE_OPS = (*AUDIENCE_OPS, "friend_request", "post_message")
WRITE_AND_DELETE_OPS = (*WRITE_OPS, *DELETE_OPS.values(), "delete_tag")


def chat_verdicts(site: Snapshot, log: DataFrame) -> DataFrame:
    """Return (seq, allowed, reason) for each chat attempt, validated against the state as of that call."""
    lifetimes = RowLifetimes(site)
    user_timeline = build_user_timeline(log, "post_message", *following.FOLLOW_OPS)
    follow_deltas_df = following.get_follow_deltas(
        following.validate_follow_calls(log, lifetimes, user_timeline)
    )
    endings_df = watching.summarize_endings(watching.validate_end_calls(log, lifetimes))
    return chat.build_verdict_report(
        chat.validate_posts_in_order(
            log, lifetimes, user_timeline, follow_deltas_df, endings_df
        )
    )


def replay_viewing(site: Snapshot, log: DataFrame) -> Change:
    """Apply `watch` and `end_live` calls together. Ending a broadcast evicts its viewers as of that call."""
    lifetimes = RowLifetimes(site)
    return _replay_viewing(
        log, lifetimes, materialize(watching.validate_end_calls(log, lifetimes))
    )


def replay_audiences(site: Snapshot, log: DataFrame) -> Change:
    """Apply `watch`, `end_live`, `follow` and `unfollow` calls. The report has (id, viewers) for every media."""
    user_timeline = build_user_timeline(log, *following.FOLLOW_OPS)
    results = run_concurrently(
        log.sparkSession,
        {
            "viewing": lambda: replay_viewing(site, log),
            "follows": lambda: materialize(
                following.validate_follow_calls(log, RowLifetimes(site), user_timeline)
            ),
        },
    )
    viewing_change = results["viewing"]
    return _combine_changes(
        viewing_change,
        following.merge_follow_verdicts(site.after(viewing_change), results["follows"]),
    )


def replay(site: Snapshot, log: DataFrame, with_deletes: bool = False) -> Change:
    """Apply all write calls, plus the five delete operations if `with_deletes` is set.

    All later calls treat a deleted account or media as unknown. As in any cascading delete, counters
    are not decremented for the viewers and followers that are removed. The report has
    (id, end_at, published, watchers, viewers, new_messages) for every remaining media.
    """
    deletions = (
        Cascade.from_calls(site, log, *DELETE_OPS).doomed if with_deletes else {}
    )
    lifetimes = RowLifetimes(site, deletions)
    end_verdicts_df = materialize(watching.validate_end_calls(log, lifetimes))
    results = run_concurrently(
        log.sparkSession,
        {
            "chat": lambda: _replay_follows_and_chat(log, lifetimes, end_verdicts_df),
            "viewing": lambda: _replay_viewing(log, lifetimes, end_verdicts_df),
            "friends": lambda: send_friend_requests(site, log, lifetimes),
        },
    )
    (follow_verdicts_df, chat_change), viewing_change = (
        results["chat"],
        results["viewing"],
    )
    follow_change = following.merge_follow_verdicts(
        site.after(viewing_change), follow_verdicts_df
    )
    change = _combine_changes(
        viewing_change, follow_change, results["friends"], chat_change
    )
    if with_deletes:
        tables = change.tables | Cascade(site.after(change), deletions).survivors()
        tables |= delete_tags(
            site.replace(**tables), with_op(log, "delete_tag").select("text")
        ).tables
        deletes_df = log.filter(~F.col("op").isin(*WRITE_OPS)).distinct()
        change = change.but(
            tables=tables,
            inserted={},
            verdicts=union_all([change.verdicts, deletes_df]),
        )
    return change.but(
        report=build_media_report(
            Snapshot(change.tables), chat_change.records[chat.POSTED_MESSAGES]
        )
    )


def _combine_changes(*changes: Change) -> Change:
    """Merge sequentially applied changes into one, keeping the first change's report."""

    def merge_attribute(attr: str) -> dict:
        return {
            name: value
            for change in changes
            for name, value in getattr(change, attr).items()
        }

    return changes[0].but(
        **{
            attr: merge_attribute(attr)
            for attr in ("tables", "inserted", "last_ids", "records")
        },
        rejected=union_all(change.rejected for change in changes),
        verdicts=union_all(change.verdicts for change in changes),
    )


def build_media_report(site: Snapshot, new_messages_df: DataFrame) -> DataFrame:
    """Return each media's state, audience counts and number of messages in `new_messages_df`."""
    watcher_counts_df = (
        site["accounts"].groupBy("watching_id").count().toDF("id", "watchers")
    )
    return (
        site["media"]
        .join(watcher_counts_df, "id", "left")
        .join(
            new_messages_df.groupBy("media_id").count().toDF("id", "new_messages"),
            "id",
            "left",
        )
        .select("id", "end_at", "published", "watchers", "viewers", "new_messages")
        .fillna(0)
    )


def _replay_follows_and_chat(
    log: DataFrame, lifetimes: RowLifetimes, end_verdicts_df: DataFrame
) -> tuple[DataFrame, Change]:
    user_timeline = build_user_timeline(log, "post_message", *following.FOLLOW_OPS)
    follow_verdicts_df = materialize(
        following.validate_follow_calls(log, lifetimes, user_timeline)
    )
    follow_deltas_df = following.get_follow_deltas(follow_verdicts_df)
    endings_df = watching.summarize_endings(end_verdicts_df)
    post_verdicts_df = materialize(
        chat.validate_posts_in_order(
            log, lifetimes, user_timeline, follow_deltas_df, endings_df
        )
    )
    return follow_verdicts_df, chat.append_messages(lifetimes.site, post_verdicts_df)


def _replay_viewing(
    log: DataFrame, lifetimes: RowLifetimes, end_verdicts_df: DataFrame
) -> Change:
    site = lifetimes.site
    watch_verdicts_df = materialize(watching.validate_watch_calls(log, lifetimes))
    transitions_df = materialize(
        _get_net_transitions(watch_verdicts_df, lifetimes, end_verdicts_df)
    )
    media_df = watching.update_media_state(
        site["media"], transitions_df, watching.summarize_endings(end_verdicts_df)
    ).drop("joined", "departed")
    return Change(
        report=media_df.select("id", "viewers"),
        tables={
            "accounts": watching.update_watching_ids(site["accounts"], transitions_df),
            "media": media_df,
        },
        rejected=get_rejections(watch_verdicts_df).union(
            get_rejections(end_verdicts_df)
        ),
        verdicts=union_all(
            [watch_verdicts_df, watching.with_previous_end_time(end_verdicts_df, site)]
        ),
    )


def _get_net_transitions(
    watch_verdicts_df: DataFrame, lifetimes: RowLifetimes, end_verdicts_df: DataFrame
) -> DataFrame:
    """Return each account's net transition: to the media of its latest watch call, or to null if that media ended later."""
    latest_watches_df = watching.get_latest_watches(watch_verdicts_df)
    no_watch_call = F.col("watch_seq").isNull()
    watch_state_df = (
        watching.get_stored_watch_state(lifetimes.site)
        .join(
            latest_watches_df.select(
                "user_id", F.col("seq").alias("watch_seq"), "new_media_id"
            ),
            "user_id",
            "left",
        )
        .withColumn(
            "media_id",
            F.when(no_watch_call, F.col("old_media_id")).otherwise(
                F.col("new_media_id")
            ),
        )
    )
    is_evicted = F.col("last_end_seq").isNotNull() & (
        no_watch_call | (F.col("watch_seq") < F.col("last_end_seq"))
    )
    return watching.drop_noop_transitions(
        _with_last_ending(watch_state_df, lifetimes, end_verdicts_df).select(
            "user_id",
            "old_media_id",
            F.when(~is_true(is_evicted), F.col("media_id")).alias("new_media_id"),
        )
    )


def _with_last_ending(
    watch_state_df: DataFrame, lifetimes: RowLifetimes, end_verdicts_df: DataFrame
) -> DataFrame:
    """Add `last_end_seq`, the seq of the watched media's last `end_live` call while the account still existed."""
    latest_endings_df = watching.summarize_endings(end_verdicts_df).select(
        "media_id", "last_end_seq"
    )
    if "accounts" not in lifetimes.deletions:
        return join_aggregate(watch_state_df, latest_endings_df, "media_id")

    deletions_df = lifetimes.deletions["accounts"].toDF("user_id", "seq")
    remaining_users_df = join_aggregate(
        watch_state_df.join(deletions_df, "user_id", "left_anti"),
        latest_endings_df,
        "media_id",
    )
    events_df = union_all(
        [
            watch_state_df.join(deletions_df, "user_id"),
            filter_accepted(end_verdicts_df).select("media_id", "seq"),
        ]
    )
    events_df = materialize(events_df)
    is_end_call = F.col("user_id").isNull()
    deleted_users_df = Timeline.fit(events_df, ["media_id"], "seq").annotate(
        events_df, before={"last_end_seq": F.when(is_end_call, F.col("seq"))}
    )
    return remaining_users_df.unionByName(
        deleted_users_df.filter(~is_end_call).drop("seq")
    )
