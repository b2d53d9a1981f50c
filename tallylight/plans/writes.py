"""Jobs that apply the call log to a store.

Each job starts from the store's tables, falling back to the exports for any that are missing, and atomically
commits its tables, rejected calls and handled calls. Jobs can therefore run in sequence on the same
`out_dir`, and a rerun applies only new calls. Late-arriving calls are reordered among the calls of the job's
own ops, so tables and verdicts are independent of arrival order. Deletes are the exception: they take
effect on arrival and cannot be rolled back.

Verdicts are committed too, so the chat, friend and replay jobs return the same rows after a retry or a
resume. Change counts (`evicted`, `joined`, `added` and so on) cover only the calls applied in the current run.
"""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.functions.columns import time_literal
from tallylight.operators import (
    chat,
    daily_follows,
    following,
    friend_requests,
    replay,
    watching,
)
from tallylight.operators.calls import with_op
from tallylight.plans.running import Run, run_calls
from tallylight.settling import CallProcessor, get_tables_for_ops
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.journal import HANDLED_CALLS, to_journal_entries
from tallylight.sources.scratch import materialize, scratch_scope
from tallylight.sources.site import open_site, read_log, read_site

FINISHED_DAYS = "finished_follow_days"


def end_lives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """End live broadcasts in bulk: publish or hide them, evict their viewers and decrement their viewer counts."""
    return run_calls(spark, data_dir, out_dir, ["end_live"], watching.end_lives).report


def apply_watch_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each account's latest watch request and update the viewer counts to match."""
    return run_calls(
        spark, data_dir, out_dir, ["watch"], watching.apply_watch_changes
    ).report


def post_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every chat attempt, store the allowed messages, and return all verdicts."""
    return run_calls(
        spark, data_dir, out_dir, ["post_message"], chat.post_messages
    ).store.read(chat.CHAT_VERDICTS)


def append_posted_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append allowed chat attempts to the deduplicated exported messages, and return them with their message ids."""

    def deduplicate_and_post(site: Snapshot, calls: DataFrame) -> Change:
        return chat.post_messages(site.replace(messages=site.once("messages")), calls)

    store = run_calls(
        spark, data_dir, out_dir, ["post_message"], deduplicate_and_post
    ).store
    return chat.get_posted_messages(
        store.read("messages"), store.read(chat.POSTED_MESSAGES)
    )


def send_friend_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert a pending friendship for each requested pair that has no row in either direction."""
    run = run_calls(
        spark,
        data_dir,
        out_dir,
        ["friend_request"],
        friend_requests.send_friend_requests,
    )
    return run.store.read(friend_requests.REQUEST_VERDICTS)


def apply_follows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new follows from the log and increment the streamers' follower counts."""
    report = run_calls(
        spark, data_dir, out_dir, ["follow"], following.apply_follows
    ).report
    return report.select("id", F.col("gained").alias("added"), "followers")


def apply_unfollows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the follows matching the log's unfollow calls and decrement the streamers' follower counts."""
    report = run_calls(
        spark, data_dir, out_dir, ["unfollow"], following.apply_unfollows
    ).report
    return report.select("id", F.col("lost").alias("removed"), "followers")


def apply_follow_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply follows and unfollows in call order, and return the follows table with updated follower counts."""
    run = run_calls(
        spark, data_dir, out_dir, following.FOLLOW_OPS, following.apply_follow_log
    )
    return following.join_follower_counts(run.written)


def _build_replay_report(run: Run) -> DataFrame:
    return replay.build_media_report(run.written, run.store.read(chat.POSTED_MESSAGES))


def replay_call_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    until_seq: int | None = None,
) -> DataFrame:
    """Replay all write calls in order, so that each sees the effects of earlier calls.

    Set `log_dir` to read the log from a separate directory. The replay stops after `until_seq`, if given.
    """
    ops, operator = replay.WRITE_OPS, replay.replay
    return _build_replay_report(
        run_calls(
            spark,
            data_dir,
            out_dir,
            ops,
            operator,
            log_dir=log_dir,
            until_seq=until_seq,
        )
    )


def replay_with_deletes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
    until_seq: int | None = None,
) -> DataFrame:
    """Replay the write calls interleaved with deletes of users, media, categories, teams and tags."""
    ops = replay.WRITE_AND_DELETE_OPS
    operator = partial(replay.replay, with_deletes=True)
    return _build_replay_report(
        run_calls(
            spark,
            data_dir,
            out_dir,
            ops,
            operator,
            log_dir=log_dir,
            until_seq=until_seq,
        )
    )


def replay_chat_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each chat attempt is allowed, given the preceding follows, unfollows and `end_live` calls."""
    return replay.chat_verdicts(
        read_site(spark, data_dir), read_log(spark, data_dir)
    ).drop("reason")


def resume_daily_follow_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_day: date = date.max,
) -> DataFrame:
    """Apply the follow log in daily batches through `last_day`, and return follower changes for all days so far.

    Each day's changed rows and journal entries are committed atomically, so no call is applied twice. A late-arriving
    call still counts toward its original day, and later days' calls for the same pair are replayed after it.
    """
    (store, site), ops = open_site(spark, data_dir, out_dir), following.FOLLOW_OPS
    processor = CallProcessor(
        ops,
        daily_follows.apply_day_by_day,
        get_tables_for_ops(ops),
        daily_follows.DAILY_CALL_ORDER,
    )
    log = with_op(read_log(spark, data_dir), *ops)
    read_journal = partial(
        store.read_like, HANDLED_CALLS, to_journal_entries(log, None)
    )
    # Days are processed in order, so a call can only be late relative to calls handled by earlier runs.
    is_resuming = HANDLED_CALLS in store
    log = materialize(
        log.join(read_journal(), "seq", "left_anti").withColumn(
            "day", daily_follows.call_day()
        ),
        "day",
    )

    for day, last_seq in sorted(
        log.filter(F.col("day") <= last_day.isoformat())
        .groupBy("day")
        .max("seq")
        .collect()
    ):
        with scratch_scope(spark):
            calls, day_start = log.filter(F.col("day") == day.isoformat()).drop(
                "day"
            ), datetime.combine(day, time.min)
            handled_calls = (
                read_journal().filter(F.col("ts") >= time_literal(day_start))
                if is_resuming
                else None
            )
            _, update = processor.settle(
                store, site, calls, last_seq, handled_calls, laid_out=processor.narrowed
            )
            finished_days = sorted(
                {*store.properties.get(FINISHED_DAYS, []), day.isoformat()}
            )
            store.commit(*update.plus(properties={FINISHED_DAYS: finished_days}))
    return daily_follows.compute_daily_changes(
        store.snapshot(site), with_op(read_journal(), *ops)
    )
