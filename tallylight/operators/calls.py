"""Call log filtering and argument validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true
from tallylight.functions.frames import join_aggregate
from tallylight.functions.timeline import Timeline
from tallylight.snapshot import Snapshot

# Maps every supported op to its required arguments.
REQUIRED_ARGUMENTS = {
    "watch": ("user_id",),
    "post_message": ("user_id", "media_id", "text"),
    "follow": ("user_id", "peer_id"),
    "unfollow": ("user_id", "peer_id"),
    "friend_request": ("user_id", "peer_id"),
    "end_live": ("media_id", "publish"),
    "search_media": ("text",),
    "category_viewers": ("category_id",),
    "friends_watching": ("user_id",),
    "top_followed_live": ("user_id",),
    "delete_user": ("user_id",),
    "delete_media": ("media_id",),
    "delete_category": ("category_id",),
    "delete_team": ("team_id",),
    "delete_tag": ("text",),
}

# Maximum length of a chat message or search term passed in a call.
MAX_ARGUMENT_CHARS = 128

# The two verdicts on a call that are not rejections.
OK = "ok"
NO_EFFECT = "no_effect"


def with_op(log: DataFrame, *ops: str) -> DataFrame:
    """Filter the log to the given ops, keeping duplicate rows."""
    return log.filter(F.col("op").isin(*ops))


def get_distinct_calls(
    log: DataFrame, ops: str | Sequence[str], *columns: str
) -> DataFrame:
    """Return `seq` and `columns` for calls of the given ops, deduplicated."""
    return (
        with_op(log, *([ops] if isinstance(ops, str) else ops))
        .select("seq", *columns)
        .distinct()
    )


def build_user_timeline(log: DataFrame, *ops: str) -> Timeline:
    """Build a timeline keyed by user and ordered by `seq`, sized for the volume of the given ops."""
    return Timeline.fit(with_op(log, *ops), ["user_id"], "seq")


def filter_accepted(verdicts: DataFrame) -> DataFrame:
    """Return the validated calls that took effect."""
    return verdicts.filter(F.col("reason") == OK)


def get_rejections(verdicts: DataFrame) -> DataFrame:
    """Return the rejected calls as (seq, op, reason)."""
    return verdicts.filter(~F.col("reason").isin(OK, NO_EFFECT)).select(
        "seq", "op", "reason"
    )


def malformed_reason() -> Column:
    """Return the reason a call is malformed (`unknown_op` or `missing_<argument>`), or null if it is well formed."""
    reason = F.when(~is_true(F.col("op").isin(*REQUIRED_ARGUMENTS)), "unknown_op")
    for argument in dict.fromkeys(
        name for required in REQUIRED_ARGUMENTS.values() for name in required
    ):
        ops = [
            op for op, required in REQUIRED_ARGUMENTS.items() if argument in required
        ]
        reason = reason.when(
            F.col("op").isin(*ops) & F.col(argument).isNull(), f"missing_{argument}"
        )
    return reason


@dataclass(frozen=True)
class RowLifetimes:
    """Point-in-time lookup of which rows exist as of each call.

    No call creates an account or a broadcast, so a row exists from the snapshot until the call that
    deletes it, if any. `deletions` maps each table to those calls, as (id, deleted_seq).
    """

    site: Snapshot
    deletions: Mapping[str, DataFrame] = field(default_factory=dict)

    def resolve(
        self, calls: DataFrame, foreign_key: str, table: str, prefix: str, *columns: str
    ) -> DataFrame:
        """Add `<prefix>_exists`, `<prefix>_deleted` and `columns` from the row that `foreign_key` references."""
        lookup = self.site[table].select("id", *columns, F.lit(True).alias("_found"))
        is_deleted = F.lit(False)
        if table in self.deletions:
            lookup = lookup.join(self.deletions[table], "id", "left")
            is_deleted = is_true(F.col("deleted_seq") < F.col("seq"))
        flags = {
            f"{prefix}_exists": is_true("_found") & ~is_deleted,
            f"{prefix}_deleted": is_deleted,
        }
        resolved = join_aggregate(
            calls, lookup.withColumnRenamed("id", foreign_key), foreign_key
        )
        return resolved.withColumns(flags).drop("_found", "deleted_seq")
