"""Compute incremental store updates from new calls. Shared by batch and streaming jobs.

Operators are pure functions of a site snapshot and its calls. This module passes them only the affected rows, rolls
back any calls applied ahead of late arrivals, and converts the result into a minimal set of writes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import symmetrize_pairs, union_all
from tallylight.functions.parallel import run_concurrently
from tallylight.operators.calls import with_op
from tallylight.operators.chat import POSTED_MESSAGES
from tallylight.operators.following import FOLLOW_OPS, FOLLOW_KEY
from tallylight.operators.lateness import Revision
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.excerpts import TableSubset, build_replacement_writes
from tallylight.sources.journal import (
    HANDLED_CALLS,
    JOURNAL_WRITER,
    REJECTED_CALLS,
    RUN_END,
    Update,
    to_journal_entries,
    build_update,
)
from tallylight.sources.store import TableStore

Operator = Callable[[Snapshot, DataFrame], Change]

# The tables in which each op reads or modifies the rows that a call references.
TABLES_BY_OP = {
    "watch": ("accounts", "media"),
    "end_live": ("accounts", "media"),
    "follow": ("accounts", "user_follows"),
    "unfollow": ("accounts", "user_follows"),
    "friend_request": ("accounts", "friendships"),
    "post_message": ("accounts", "media", "user_follows", "subscriptions", "messages"),
}


def get_tables_for_ops(ops: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(name for op in ops for name in TABLES_BY_OP[op]))


@dataclass(frozen=True)
class _AffectedKeys:
    """Keys of the rows that `calls` of `ops` can read or modify. Each public method is named after its table."""

    site: Snapshot
    calls: DataFrame
    ops: Collection[str]
    posted: DataFrame | None

    def _ids(self, *id_columns: str) -> DataFrame:
        return self.calls.select(F.explode(F.array(*id_columns)).alias("id"))

    def _chatters(self) -> DataFrame:
        restricted_media = (
            self.site["media"]
            .filter(F.isnotnull("chat_mode"))
            .select(F.col("id").alias("media_id"), "streamer_id")
        )
        return (
            with_op(self.calls, "post_message")
            .join(restricted_media, "media_id")
            .select("user_id", "streamer_id")
            .toDF(*FOLLOW_KEY)
        )

    def accounts(self) -> list[DataFrame]:
        peer_ops = set(self.ops) & {"friend_request", *FOLLOW_OPS}
        viewer_keys = with_op(self.calls, "end_live").select(
            F.col("media_id").alias("watching_id")
        )
        account_ids = (
            self._ids("user_id", "peer_id") if peer_ops else self._ids("user_id")
        )
        return [account_ids, viewer_keys] if "end_live" in self.ops else [account_ids]

    def media(self) -> list[DataFrame]:
        watched_media_ids = self.site["accounts"].select("watching_id")
        return [
            (
                self._ids("media_id").union(watched_media_ids)
                if "watch" in self.ops
                else self._ids("media_id")
            )
        ]

    def user_follows(self) -> list[DataFrame]:
        follow_pairs = (
            with_op(self.calls, *FOLLOW_OPS)
            .select("user_id", "peer_id")
            .toDF(*FOLLOW_KEY)
        )
        return [
            (
                follow_pairs.union(self._chatters())
                if "post_message" in self.ops
                else follow_pairs
            )
        ]

    def subscriptions(self) -> list[DataFrame]:
        return [self._chatters()]

    def friendships(self) -> list[DataFrame]:
        request_pairs = (
            with_op(self.calls, "friend_request")
            .select("user_id", "peer_id")
            .toDF("sender_id", "receiver_id")
        )
        return [symmetrize_pairs(request_pairs, *request_pairs.columns)]

    def messages(self) -> list[DataFrame]:
        revised_messages = (
            self.calls.withColumnRenamed("seq", "id").limit(0)
            if self.posted is None
            else self.posted
        )
        return [revised_messages.select("id", "media_id")]


# Dependency order: media keys come from what accounts are watching, and follow keys from the media's streamers.
_LOOKUP_ORDER = (
    ("accounts", "friendships", "messages"),
    ("media",),
    ("user_follows", "subscriptions"),
)


def _load_table_subsets(
    store: TableStore, affected_keys: _AffectedKeys, table_names: Collection[str]
) -> dict[str, TableSubset]:
    subsets: dict[str, TableSubset] = {}
    for table_group in _LOOKUP_ORDER:
        loaders = {
            name: partial(TableSubset.of, store, name, *getattr(affected_keys, name)())
            for name in table_group
            if name in table_names
        }
        subsets |= run_concurrently(store.spark, loaders)
        affected_keys = replace(
            affected_keys,
            site=affected_keys.site.replace(
                **{name: subsets[name].rows for name in loaders}
            ),
        )
    return subsets


@dataclass(frozen=True)
class CallProcessor:
    """Applies calls of `ops` using `operator`, as if run sequentially by the SQL sort expression `order`.

    Tables in `narrowed` are filtered to the affected rows, provided they already exist in the store.
    """

    ops: Sequence[str]
    operator: Operator
    narrowed: Collection[str] = ()
    order: str = "seq"

    def settle(
        self,
        store: TableStore,
        base: Snapshot,
        calls: DataFrame,
        last_seq: int | None,
        handled_calls: DataFrame | None = None,
        laid_out: Collection[str] = (),
    ) -> tuple[Change, Update]:
        """Return the operator's change and the store update for new, materialized `calls` ending at `last_seq`.

        `base` supplies tables missing from the store. Tables in `laid_out` are bucketed on first write.
        `handled_calls` must include every journal entry that may have been applied ahead of a late call.
        """
        site = store.snapshot(base)
        if "post_message" in self.ops:
            site = replace(
                site, last_ids={**site.last_ids, "messages": site.last_id("messages")}
            )
        revision = (
            None
            if handled_calls is None
            else Revision.find(calls, handled_calls, self.ops, F.expr(self.order))
        )
        posted_messages = None
        if revision and "post_message" in revision.ops:
            posted_messages = TableSubset.of(
                store, POSTED_MESSAGES, revision.entries.select("seq")
            ).rows

        affected_keys = _AffectedKeys(
            site,
            union_all([calls, revision.calls]) if revision else calls,
            self.ops,
            posted_messages,
        )
        subsets = _load_table_subsets(
            store, affected_keys, [name for name in self.narrowed if name in store]
        )
        site = site.replace(**{name: subset.rows for name, subset in subsets.items()})
        if revision:
            revision = revision.on(site, posted_messages)
            change = revision.amend(
                self.operator(revision.rewind(site), union_all([calls, revision.calls]))
            )
        else:
            change = self.operator(site, calls)

        records = _build_call_records(change, calls, last_seq, revision)
        if revision and revision.ops != {"watch"}:
            subsets |= _load_previous_verdicts(store, records, revision)
        remaining_change = change.but(
            tables={
                name: df for name, df in change.tables.items() if name not in subsets
            },
            records={name: df for name, df in records.items() if name not in subsets},
            rejected=None,
        )
        replacement_writes = build_replacement_writes(
            subsets, {**change.tables, **records}
        )
        return change, build_update(store, remaining_change, laid_out).plus(
            replacement_writes, {JOURNAL_WRITER: None}
        )


def _build_call_records(
    change: Change, calls: DataFrame, last_seq: int | None, revision: Revision | None
) -> dict[str, DataFrame]:
    """Build the calls' audit records, keyed by table. A reprocessed call stays assigned to its original run."""
    entries = to_journal_entries(
        calls.distinct() if change.verdicts is None else change.verdicts, last_seq
    )
    if revision:
        original_runs = revision.rejudged.select(
            "seq", F.col(RUN_END).alias("first_run")
        )
        entries = entries.join(original_runs, "seq", "left").withColumn(
            RUN_END, F.coalesce("first_run", RUN_END)
        )
    rejected = {} if change.rejected is None else {REJECTED_CALLS: change.rejected}
    return {**change.records, **rejected, HANDLED_CALLS: entries.drop("first_run")}


def _load_previous_verdicts(
    store: TableStore, table_names: Collection[str], revision: Revision
) -> dict[str, TableSubset]:
    """Load the existing records for reprocessed calls from the given tables."""
    keys = {
        name: revision.rejudged.select("seq") for name in table_names if name in store
    }
    keys[HANDLED_CALLS] = revision.rejudged.select("seq", RUN_END)
    return run_concurrently(
        store.spark,
        {name: partial(TableSubset.of, store, name, keys[name]) for name in keys},
    )
