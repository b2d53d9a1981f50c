"""Partition layouts for stored tables, so that small lookups and updates avoid a full scan or rewrite."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.session import BUCKET_BYTES, STATE_BUCKETS, STATE_SECONDS
from tallylight.sources.files import get_input_bytes

# Bucket key per site table. Child tables use a parent's id so that related rows are looked up and deleted together.
BUCKET_KEYS = {
    "accounts": "id",
    "media": "id",
    "teams": "id",
    "planned_events": "streamer_id",
    "clips": "media_id",
    "messages": "media_id",
    "media_tags": "media_id",
    "user_follows": "follower_id",
    "category_follows": "follower_id",
    "subscriptions": "follower_id",
    "friendships": "least(sender_id, receiver_id), greatest(sender_id, receiver_id)",
}
# Limits the manifest entries per table. Beyond this, buckets grow in size rather than in number.
MAX_BUCKETS = 1 << 16
# Lookup columns of append-only tables, which cannot be bucketed.
BLOOM_FILTER_COLUMNS = {"handled_calls": ("user_id", "media_id")}


@dataclass(frozen=True)
class Partitions:
    """A partition selection: the integer SQL partition expression `by` and the selected `values` (None for all)."""

    by: str
    values: frozenset[int] | None = None

    def __contains__(self, value: int) -> bool:
        return self.values is None or value in self.values

    @property
    def column(self) -> Column:
        return F.expr(self.by)

    @property
    def condition(self) -> Column:
        return F.lit(True) if self.values is None else self.column.isin(*self.values)

    def uses(self, columns: Iterable[str]) -> set[str]:
        """Return the subset of `columns` referenced by the partition expression."""
        return set(re.findall(r"\w+", self.by)).intersection(columns)

    def only(self, values) -> Partitions:
        return replace(self, values=None if values is None else frozenset(values))

    def of(self, rows: DataFrame) -> Partitions:
        """Return the partitions that `rows` belong to."""
        return self.only(rows.agg(F.collect_set(self.column)).first()[0])


def candidate_bucket_layouts(rows: DataFrame, key: str) -> list[Partitions]:
    """List the hash-bucket layouts on the SQL expression `key` that keep buckets small, by ascending bucket count."""
    spark = rows.sparkSession
    counts = [STATE_BUCKETS.of(spark)]
    min_buckets = get_input_bytes(rows) / BUCKET_BYTES.of(spark)
    while 2 * counts[-1] <= MAX_BUCKETS:
        counts.append(2 * counts[-1])
    return [
        Partitions(f"pmod(xxhash64({key}), {count})")
        for count in counts
        if count >= min(min_buckets, counts[-1])
    ]


def choose_bucket_layout(rows: DataFrame, key: str) -> Partitions:
    """Choose a layout whose bucket count scales with table size, keeping the cost per bucket roughly constant."""
    return candidate_bucket_layouts(rows, key)[0]


def choose_site_layout(name: str, rows: DataFrame) -> Partitions | None:
    """Return the bucket layout for a site table, or None if the table is not bucketed."""
    return (
        choose_bucket_layout(rows, BUCKET_KEYS[name]) if name in BUCKET_KEYS else None
    )


def bloom_filter_options(name: str) -> dict[str, str]:
    """Return the Parquet options that enable adaptively sized Bloom filters on a table's lookup columns."""
    options = {"enabled": "true", "candidates.number": "8"}
    column_options = {
        f"parquet.bloom.filter.{option}#{column}": value
        for column in BLOOM_FILTER_COLUMNS.get(name, ())
        for option, value in options.items()
    }
    return {"parquet.bloom.filter.adaptive.enabled": "true", **column_options}


def time_partitions(spark: SparkSession, time_expr: str) -> Partitions:
    """Partition by fixed intervals of the SQL expression `time_expr`: hourly, unless set in the session config."""
    seconds = f"CAST({time_expr} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)"
    return Partitions(f"{seconds} div {STATE_SECONDS.of(spark)}")
