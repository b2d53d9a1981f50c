"""Process friend requests, keeping at most one row per pair of users regardless of direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import filter_grouped_by_keys
from tallylight.operators.calls import (
    OK,
    RowLifetimes,
    filter_accepted,
    get_distinct_calls,
    get_rejections,
)
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

# Recorded with every change: the result of each request.
REQUEST_VERDICTS = "friend_request_verdicts"
UNORDERED_PAIR_KEY = ["low_id", "high_id"]

_ARGUMENT_COLUMNS = {"user_id": "sender_id", "peer_id": "receiver_id"}


def with_unordered_pair(df: DataFrame) -> DataFrame:
    """Add a canonical (low_id, high_id) join key, so that both directions match in an equi-join."""
    id_columns = ("sender_id", "receiver_id")
    return df.withColumns(
        {"low_id": F.least(*id_columns), "high_id": F.greatest(*id_columns)}
    )


def get_friendship_pairs(site: Snapshot) -> DataFrame:
    """Return the distinct unordered pairs that have a friendship row, pending or accepted."""
    return (
        with_unordered_pair(site["friendships"]).select(*UNORDERED_PAIR_KEY).distinct()
    )


def exclude_existing_friendships(pairs: DataFrame, site: Snapshot) -> DataFrame:
    """Filter out pairs that already have a friendship row. Expects one row per unordered pair."""
    return pairs.join(
        filter_grouped_by_keys(
            get_friendship_pairs(site), pairs.select(*UNORDERED_PAIR_KEY)
        ),
        UNORDERED_PAIR_KEY,
        "left_anti",
    )


def get_friend_requests(log: DataFrame) -> DataFrame:
    """Return the deduplicated friend_request calls."""
    return get_distinct_calls(
        log, "friend_request", "ts", "op", *_ARGUMENT_COLUMNS
    ).withColumnsRenamed(_ARGUMENT_COLUMNS)


def with_validity(calls: DataFrame, lifetimes: RowLifetimes) -> DataFrame:
    """Add `is_valid`: whether both the sender and receiver accounts exist."""
    resolved = lifetimes.resolve(calls, "sender_id", "accounts", "sender")
    resolved = lifetimes.resolve(resolved, "receiver_id", "accounts", "receiver")
    return resolved.select(
        *calls.columns,
        (F.col("sender_exists") & F.col("receiver_exists")).alias("is_valid"),
    )


def send_friend_requests(
    site: Snapshot, log: DataFrame, lifetimes: RowLifetimes | None = None
) -> Change:
    """Insert a pending friendship for the first request between two accounts that have no friendship row.

    Self-requests are valid, and a reverse request does not accept a pending one. The report has
    (seq, sender_id, receiver_id, created, reason) for every call.
    """
    calls = materialize(get_friend_requests(log))
    # Accounts are only ever deleted, so if a pair's first request is invalid, all of its requests are.
    first_calls = (
        with_unordered_pair(calls.dropna())
        .groupBy(*UNORDERED_PAIR_KEY)
        .agg(F.min("seq").alias("seq"))
    )
    new_pair_calls = exclude_existing_friendships(first_calls, site).select(
        "seq", F.lit(True).alias("is_new")
    )
    reason = (
        F.when(~F.col("is_valid"), "invalid_row")
        .when(F.col("is_new"), OK)
        .otherwise("exists")
    )
    validated = with_validity(
        calls.join(new_pair_calls, "seq", "left"), lifetimes or RowLifetimes(site)
    )
    verdicts = materialize(validated.select(*calls.columns, reason.alias("reason")))

    pending = filter_accepted(verdicts).select(
        "sender_id", "receiver_id", F.lit(False).alias("accepted")
    )
    report = verdicts.select(
        "seq",
        "sender_id",
        "receiver_id",
        (F.col("reason") == OK).alias("created"),
        "reason",
    )
    return Change(
        report=report,
        tables={"friendships": site["friendships"].unionByName(pending)},
        inserted={"friendships": pending},
        rejected=get_rejections(verdicts),
        records={REQUEST_VERDICTS: report},
        verdicts=verdicts.withColumnsRenamed(
            {
                table_column: log_column
                for log_column, table_column in _ARGUMENT_COLUMNS.items()
            }
        ),
    )
