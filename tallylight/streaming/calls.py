"""Streams that apply calls to the site tables, producing the same results as the equivalent batch jobs.

Spark's state store tracks the seq of every call seen and the latest call per subject, such as an account's watch
position or a follow pair. This lets a stream drop duplicates and identify non-conflicting late calls without reading
the journal. Only when a call has been superseded are its subject's later calls loaded from the journal and replayed.
Bloom filters limit that read to the journal files that may contain the subject.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import join_aggregate, union_all
from tallylight.operators import chat, following, friend_requests, replay, watching
from tallylight.operators.calls import OK, RowLifetimes, with_op
from tallylight.operators.lateness import (
    POSITION_SCOPE,
    ConflictScope,
    build_journal_filter,
    explode_scopes,
    get_conflict_scopes,
)
from tallylight.schema import CALL_LOG
from tallylight.settling import Operator, CallProcessor, get_tables_for_ops
from tallylight.snapshot import Snapshot
from tallylight.sources.excerpts import TableSubset
from tallylight.sources.journal import (
    JOURNAL_WRITER,
    Update,
    to_journal_entries,
    read_entries_since,
    get_last_handled_seq,
    filter_unhandled_calls,
)
from tallylight.sources.partitions import BUCKET_KEYS
from tallylight.sources.scratch import materialize, materialize_counted
from tallylight.sources.store import TableStore, build_bucketed_writes
from tallylight.streaming.runner import Batch, Stream


def _deduplicate_and_track_latest(ops: Sequence[str], log: DataFrame) -> DataFrame:
    """Return the calls deduplicated by seq, plus one row per affected `subject` with its latest call."""
    calls = with_op(log, *ops)
    scopes = get_conflict_scopes(ops)
    unique_calls = calls.dropDuplicates(["seq"])
    if not scopes:
        return unique_calls
    write_conditions = [
        (F.col("subject.name") == scope.name) & F.col("op").isin(*scope.touching)
        for scope in scopes
    ]
    write_seq = F.coalesce(
        *[F.when(condition, F.col("seq")) for condition in write_conditions]
    )
    latest_by_subject = (
        calls.select("seq", "op", "media_id", explode_scopes(scopes, "concerning"))
        .groupBy("subject")
        .agg(
            F.max(write_seq).alias("latest_seq"),
            F.max_by("media_id", write_seq).alias("latest_media_id"),
        )
    )
    return union_all([unique_calls, latest_by_subject])


def _find_superseded_calls(
    batch: DataFrame, calls: DataFrame, scopes: Sequence[ConflictScope]
) -> DataFrame:
    """Return (seq, subject, latest_seq, latest_media_id) for calls superseded on any of their subjects."""
    latest_by_subject = batch.filter(F.isnotnull("latest_seq")).select(
        "subject", "latest_seq", "latest_media_id"
    )
    call_subjects = calls.select("seq", explode_scopes(scopes, "yielding"))
    return join_aggregate(call_subjects, latest_by_subject, "subject", "inner").filter(
        F.col("seq") < F.col("latest_seq")
    )


def _resolve_latest_watches(
    store: TableStore, superseded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return journal entries for the latest watch calls that were accepted, and the superseded calls left unresolved."""
    is_position = F.col("subject.name") == POSITION_SCOPE.name
    media_subset = TableSubset.of(
        store,
        "media",
        superseded.filter(is_position).select(F.col("latest_media_id").alias("id")),
    )
    resolved = RowLifetimes(Snapshot({"media": media_subset.rows})).resolve(
        superseded, "latest_media_id", "media", "media"
    )
    has_accepted_watch = is_position & (
        F.isnull("latest_media_id") | F.col("media_exists")
    )
    watches = (
        resolved.filter(has_accepted_watch)
        .select("latest_seq", "subject.first", "latest_media_id")
        .distinct()
    )
    watches = watches.toDF("seq", "user_id", "media_id").withColumns(
        {"op": F.lit("watch"), "reason": F.lit(OK)}
    )
    return to_journal_entries(watches, None), resolved.filter(~has_accepted_watch)


def _load_new_calls_and_history(
    store: TableStore,
    batch: DataFrame,
    calls: DataFrame,
    ops: Sequence[str],
    last_untracked_seq: int | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the calls that the store has not processed, and the journal entries that may supersede them.

    Streaming state excludes calls processed by other jobs, so those up to `last_untracked_seq` need a journal lookup.
    """
    late_calls = calls.filter(F.col("seq") <= get_last_handled_seq(store))
    lookup_seqs = late_calls.filter(F.col("seq") <= F.lit(last_untracked_seq)).select(
        "seq"
    )
    watch_entries = None
    if scopes := get_conflict_scopes(ops):
        superseded, superseded_count = materialize_counted(
            _find_superseded_calls(batch, late_calls, scopes)
        )
        if superseded_count and POSITION_SCOPE in scopes and "media" in store:
            watch_entries, superseded = _resolve_latest_watches(store, superseded)
        lookup_seqs = lookup_seqs.union(superseded.select("seq"))

    entries = []
    if (
        history := read_entries_since(store, lookup_seqs.agg(F.min("seq")).first()[0])
    ) is not None:
        history = history.filter(
            build_journal_filter(late_calls.join(lookup_seqs, "seq", "left_semi"), ops)
        )
        calls = materialize(filter_unhandled_calls(calls, history))
        entries.append(history)
    if watch_entries is not None:
        entries.append(watch_entries.join(calls, "seq", "left_anti"))
    return calls, union_all(entries) if entries else None


def _process_batch(
    procedure: CallProcessor, base: Snapshot, store: TableStore, batch: Batch
) -> Update:
    calls = batch.rows.filter(F.isnotnull("seq")).select(*CALL_LOG.columns)
    history = None
    first_seq, last_seq = calls.agg(F.min("seq"), F.max("seq")).first()
    writer_query_id, last_untracked_seq = store.properties.get(JOURNAL_WRITER) or (
        None,
        None,
    )
    if writer_query_id is None or writer_query_id != batch.query:
        last_untracked_seq = get_last_handled_seq(store)
    if None not in (
        first_seq,
        get_last_handled_seq(store),
    ) and first_seq <= get_last_handled_seq(store):
        calls, history = _load_new_calls_and_history(
            store, batch.rows, calls, procedure.ops, last_untracked_seq
        )

    _, update = procedure.settle(
        store, base, calls, last_seq, history, laid_out=procedure.narrowed
    )
    # Copy read-only tables into the store too, so that later batches can use bucket pruning for lookups.
    tables_to_copy = {
        name: base[name]
        for name in procedure.narrowed
        if name not in store and name not in update.writes
    }
    return update.plus(
        build_bucketed_writes(tables_to_copy),
        {JOURNAL_WRITER: [batch.query, last_untracked_seq]},
    )


def build_call_stream(
    name: str, base: Snapshot, ops: Sequence[str], operator: Operator
) -> Stream:
    """Build a stream that applies `operator` to calls matching `ops`. `base` supplies tables missing from the store."""
    tables = get_tables_for_ops(ops)
    batch_handler = partial(
        _process_batch, CallProcessor(ops, operator, narrowed=tables), base
    )
    bucket_keys = {table: BUCKET_KEYS[table] for table in tables if table != "messages"}
    return Stream(
        name, partial(_deduplicate_and_track_latest, ops), batch_handler, bucket_keys
    )


def viewer_counts(base: Snapshot) -> Stream:
    """Build a stream that applies each account's latest watch call and updates viewer counts."""
    return build_call_stream(
        "viewer_counts", base, ["watch"], watching.apply_watch_changes
    )


def follower_counts(base: Snapshot) -> Stream:
    """Build a stream that applies follows and unfollows and updates follower counts."""
    return build_call_stream(
        "follower_counts", base, following.FOLLOW_OPS, following.apply_follow_log
    )


def chat_gate(base: Snapshot) -> Stream:
    """Build an append-only stream that validates chat attempts and stores accepted messages and all outcomes."""
    return build_call_stream("chat_gate", base, ["post_message"], chat.post_messages)


def pending_friendships(base: Snapshot) -> Stream:
    """Build a stream that appends a pending friendship per new pair. Only a late reverse request rewrites a row."""
    return build_call_stream(
        "pending_friendships",
        base,
        ["friend_request"],
        friend_requests.send_friend_requests,
    )


def audiences(base: Snapshot) -> Stream:
    """Build a stream that applies all calls that site lookups depend on: watch, broadcast end, follow and unfollow."""
    return build_call_stream(
        "audiences", base, replay.AUDIENCE_OPS, replay.replay_audiences
    )
