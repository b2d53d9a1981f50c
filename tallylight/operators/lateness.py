"""Apply late-arriving calls as if they had arrived in order.

Most late calls do not conflict with any later call and are applied directly. For the rest, the later calls on the
same key are rolled back using their journal entries, then replayed after the late call. Only the affected keys
are replayed, and only from that call onward.

What an account watches depends only on its last accepted call, so watch calls are not rolled back. Instead, a single
placeholder call preserves the account's current watch state, using the seq of that last call.

A delete cannot be rolled back, so it takes effect on arrival, and from then on every call treats its rows as unknown.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true
from tallylight.functions.frames import join_aggregate, group_after_join, union_all
from tallylight.operators.calls import (
    REQUIRED_ARGUMENTS,
    OK,
    RowLifetimes,
    filter_accepted,
    get_rejections,
    with_op,
)
from tallylight.operators.chat import FINAL_REJECTION_REASONS, POSTED_MESSAGES
from tallylight.operators.following import (
    FOLLOW_OPS,
    FOLLOW_KEY,
    insert_follows,
    remove_follows,
)
from tallylight.schema import CALL_LOG
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize, materialize_measured


@dataclass(frozen=True)
class ConflictScope:
    """An ordering constraint keyed by `ids`: a `yielding` call must precede later `touching` calls on the same key."""

    name: str
    ids: tuple[str, ...]
    touching: tuple[str, ...]
    yielding: tuple[str, ...]

    @property
    def concerning(self) -> tuple[str, ...]:
        return self.touching + self.yielding


POSITION_SCOPE = ConflictScope("position", ("user_id",), ("watch",), ("watch",))
CONFLICT_SCOPES = (
    POSITION_SCOPE,
    ConflictScope("audience", ("media_id",), ("watch",), ("end_live",)),
    ConflictScope(
        "ending", ("media_id",), ("end_live",), ("end_live", "watch", "post_message")
    ),
    ConflictScope("chat", ("media_id",), ("post_message",), ("end_live",)),
    ConflictScope("poster", ("user_id",), ("post_message",), FOLLOW_OPS),
    ConflictScope("follower", ("user_id",), FOLLOW_OPS, ("post_message",)),
    ConflictScope("follow", ("user_id", "peer_id"), FOLLOW_OPS, FOLLOW_OPS),
    ConflictScope(
        "pair",
        ("least(user_id, peer_id)", "greatest(user_id, peer_id)"),
        *[("friend_request",)] * 2,
    ),
)

# A replayed call counts as late for the ops in subsequent stages, so it can trigger their replay too.
_REVISION_STAGES = (
    ("post_message",),
    ("end_live", "friend_request", *FOLLOW_OPS),
    ("watch",),
)
_REFERENCED_TABLES = {"user_id": "accounts", "peer_id": "accounts", "media_id": "media"}
# Maximum number of calls whose ids are listed in an IN filter. Beyond this, few journal files could be skipped.
MAX_LISTED_CALLS = 1_000


def get_conflict_scopes(ops: Collection[str]) -> list[ConflictScope]:
    """Return the scopes in which call order matters for the given ops."""
    return [
        scope
        for scope in CONFLICT_SCOPES
        if set(scope.touching) & set(ops) and set(scope.yielding) & set(ops)
    ]


def explode_scopes(scopes: Sequence[ConflictScope], role: str) -> Column:
    """Explode a call into one `subject` key per scope that lists its op under `role`: touching, yielding or concerning."""

    def build_scope_key(scope: ConflictScope) -> Column:
        first_id = F.expr(scope.ids[0])
        last_id = F.expr(scope.ids[-1])
        applies = (
            F.col("op").isin(*getattr(scope, role))
            & first_id.isNotNull()
            & last_id.isNotNull()
        )
        return F.when(
            applies,
            F.struct(
                F.lit(scope.name).alias("name"),
                first_id.alias("first"),
                last_id.alias("last"),
            ),
        )

    return F.explode(F.array_compact(F.array(*map(build_scope_key, scopes)))).alias(
        "subject"
    )


def build_journal_filter(calls_df: DataFrame, ops: Collection[str]) -> Column:
    """Build a predicate matching the journal entries of `calls_df` and any entries of `ops` that may need replay with them.

    It uses literal ids so that the scan can skip files containing none of them. It matches all rows if there are too
    many calls to list, or if chat attempts can be revised, since those cascade to other users and broadcasts.
    """
    calls = calls_df.select("seq", "op", "user_id", "peer_id", "media_id").take(
        MAX_LISTED_CALLS + 1
    )
    if len(calls) > MAX_LISTED_CALLS or (
        "post_message" in ops and get_conflict_scopes(ops)
    ):
        return F.lit(True)
    user_ids = {call.user_id for call in calls} | {
        call.peer_id for call in calls if call.op == "friend_request"
    }
    user_ids, media_ids = user_ids - {None}, {
        call.media_id for call in calls if "end_live" in ops
    } - {None}
    # A seq predicate prevents Parquet from using its Bloom filters, so use it only for calls not matched by id.
    unmatched_seqs = {
        call.seq
        for call in calls
        if call.user_id not in user_ids and call.media_id not in media_ids
    }
    return (
        F.col("user_id").isin(*user_ids)
        | F.col("media_id").isin(*media_ids)
        | F.col("seq").isin(*unmatched_seqs)
    )


def _find_out_of_order_calls(
    processed_df: DataFrame,
    calls_df: DataFrame,
    scopes: Sequence[ConflictScope],
    order: Column,
) -> DataFrame:
    """Return the processed `touching` calls that sort after a `yielding` call in `calls_df` with the same scope key."""
    earliest_df = (
        calls_df.select(explode_scopes(scopes, "yielding"), order.alias("turn"))
        .groupBy("subject")
        .agg(F.min("turn"))
    )
    keyed_df = processed_df.select("*", explode_scopes(scopes, "touching"))
    later_df = join_aggregate(
        keyed_df, earliest_df.toDF("subject", "first_turn"), "subject", "inner"
    ).filter(order > F.col("first_turn"))
    return later_df.select(*processed_df.columns).distinct()


def _may_have_effect() -> Column:
    """Return whether a processed call had an effect, or could have one if reordered. Only such calls can conflict."""
    reason = F.col("reason")
    return (
        F.when(F.col("op") == "post_message", ~reason.isin(*FINAL_REJECTION_REASONS))
        .when(F.col("op").isin(*FOLLOW_OPS), reason != "invalid_row")
        .otherwise(reason == OK)
    )


@dataclass(frozen=True)
class Revision:
    """The journal `entries` that conflict with new calls earlier in `order`, and the distinct `ops` of those entries."""

    entries: DataFrame
    ops: frozenset[str]
    order: Column

    @classmethod
    def find(
        cls,
        calls_df: DataFrame,
        processed_df: DataFrame,
        ops: Collection[str],
        order: Column,
    ) -> Revision | None:
        """Find the processed calls of `ops` that must be replayed to apply `calls_df` in order, or return None."""
        processed_df = processed_df.filter(_may_have_effect())
        conflicts = []
        conflict_ops = set()
        for stage in _REVISION_STAGES:
            stage_ops = set(stage).intersection(ops)
            if scopes := [
                scope
                for scope in get_conflict_scopes(ops)
                if stage_ops.intersection(scope.touching)
            ]:
                later_df = _find_out_of_order_calls(
                    with_op(processed_df, *stage_ops),
                    union_all([calls_df, *conflicts]),
                    scopes,
                    order,
                )
                later_df, metrics = materialize_measured(
                    later_df, ops=F.collect_set("op")
                )
                conflicts += [later_df] if metrics["ops"] else []
                conflict_ops.update(metrics["ops"])
        return (
            cls(union_all(conflicts), frozenset(conflict_ops), order)
            if conflicts
            else None
        )

    def on(self, site: Snapshot, posted_df: DataFrame | None) -> Revision:
        """Enrich the entries from the site's tables, and drop calls whose effects have since been deleted.

        `posted_df` is the record of posted messages, required if there are chat attempts to revise.
        """
        entries_df = self.entries
        lifetimes = RowLifetimes(site)
        effect_exists = F.lit(True)
        for column, table in _REFERENCED_TABLES.items():
            # An unfollow does not require its accounts to exist.
            if referencing_ops := [
                op for op in self.ops - {"unfollow"} if column in REQUIRED_ARGUMENTS[op]
            ]:
                extra_columns = ["watching_id"] if "watch" in referencing_ops else []
                entries_df = lifetimes.resolve(
                    entries_df, column, table, column, *extra_columns
                )
                effect_exists &= F.col(f"{column}_exists") | ~F.col("op").isin(
                    *referencing_ops
                )
        if "watch" in self.ops:
            media_id = F.when(F.col("op") == "watch", F.col("watching_id")).otherwise(
                F.col("media_id")
            )
            entries_df = entries_df.withColumn("media_id", media_id)
        columns = self.entries.columns
        if "post_message" in self.ops:
            messages_df = (
                posted_df.select("seq", "id")
                .join(site.once("messages", "text"), "id")
                .toDF("line_id", "seq", "line")
            )
            entries_df = entries_df.join(messages_df, "seq", "left").withColumn(
                "text", F.coalesce("line", "text")
            )
            effect_exists &= F.isnotnull("line_id") | (F.col("op") != "post_message")
            columns = [*columns, "line_id"]
        replayable_df = entries_df.filter(
            effect_exists | (F.col("reason") != OK)
        ).select(*columns)
        return Revision(materialize(replayable_df), self.ops, self.order)

    @property
    def calls(self) -> DataFrame:
        """The calls to replay."""
        return self.entries.select(*CALL_LOG.columns)

    @property
    def rejudged(self) -> DataFrame:
        """The entries to revalidate. Excludes watch calls, whose verdicts do not depend on order."""
        return self.entries.filter(F.col("op") != "watch")

    def _first_effects(self, ops: Sequence[str], *key_columns: str) -> DataFrame:
        """Return (op, since) of the first call that changed each key, which determines the key's previous state."""
        grouped = group_after_join(
            filter_accepted(with_op(self.entries, *ops)), *key_columns
        )
        return grouped.agg(
            F.min_by(F.struct("op", "since"), self.order).alias("first")
        ).select(*key_columns, "first.*")

    def rewind(self, site: Snapshot) -> Snapshot:
        """Return the snapshot with these calls rolled back. Counters change only by the rows actually inserted or deleted."""
        if self.ops.intersection(FOLLOW_OPS):
            pairs_df = materialize(
                self._first_effects(FOLLOW_OPS, "user_id", "peer_id").toDF(
                    *FOLLOW_KEY, "op", "begin_at"
                )
            )
            site = site.after(remove_follows(site, pairs_df))
            site = site.after(
                insert_follows(site, with_op(pairs_df, "unfollow").drop("op"))
            )
        if "end_live" in self.ops:
            endings_df = self._first_effects(
                ["end_live"], "media_id"
            ).withColumnRenamed("media_id", "id")
            end_at = F.when(F.isnull("op"), F.col("end_at")).otherwise(F.col("since"))
            restored_df = (
                site["media"]
                .join(endings_df, "id", "left")
                .withColumn("end_at", end_at)
            )
            site = site.replace(media=restored_df.drop("op", "since"))
        if "friend_request" in self.ops:
            key_columns = ["sender_id", "receiver_id"]
            requests_df = (
                filter_accepted(with_op(self.entries, "friend_request"))
                .select("user_id", "peer_id")
                .toDF(*key_columns)
            )
            pending_df = requests_df.withColumn("is_pending", F.lit(True))
            friendships_df = site["friendships"].withColumn(
                "is_pending", ~is_true("accepted")
            )
            site = site.replace(
                friendships=friendships_df.join(
                    pending_df, pending_df.columns, "left_anti"
                ).drop("is_pending")
            )
        if "post_message" in self.ops:
            message_ids_df = self.entries.select(F.col("line_id").alias("id"))
            site = site.replace(
                messages=site["messages"].join(message_ids_df, "id", "left_anti")
            )
        return site

    def amend(self, change: Change) -> Change:
        """Drop placeholder watch calls and restore original message ids in a change made on the rolled-back snapshot."""
        change = change.but(inserted={})
        if "watch" in self.ops:
            verdicts_df = change.verdicts.join(
                with_op(self.entries, "watch").select("seq"), "seq", "left_anti"
            )
            change = change.but(
                verdicts=verdicts_df, rejected=get_rejections(verdicts_df)
            )
        if "post_message" not in self.ops:
            return change
        posted_df = change.records[POSTED_MESSAGES]
        id_mapping_df = materialize(
            posted_df.join(filter_accepted(self.entries), "seq").select("id", "line_id")
        )

        def restore_ids(df: DataFrame) -> DataFrame:
            return (
                df.join(id_mapping_df, "id", "left")
                .withColumn("id", F.coalesce("line_id", "id"))
                .select(*df.columns)
            )

        return change.but(
            tables={
                **change.tables,
                "messages": restore_ids(change.tables["messages"]),
            },
            records={**change.records, POSTED_MESSAGES: restore_ids(posted_df)},
        )
