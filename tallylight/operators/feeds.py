"""Personalized feeds for every account: home page live broadcasts, upcoming events and friend suggestions.

A popular streamer or category has many followers, so its items are pruned to the top k
before the join to its followers. Lower-ranked items cannot reach any follower's top k.
The join still fans out, so its output is repartitioned by row count before aggregation and ranking.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true, time_literal, total
from tallylight.functions.frames import (
    repartition_by_row_count,
    join_aggregate,
    top_k,
    top_k_within_partitions,
    union_all,
)
from tallylight.functions.overlap import top_partners
from tallylight.operators.common import (
    filter_by_foreign_key,
    build_friend_graph,
    get_friends,
    get_live_broadcasts,
    most_watched_order,
)
from tallylight.operators.discovery import get_online_watchers
from tallylight.operators.friend_requests import get_friendship_pairs
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize

_FOLLOW_TABLES = {"streamer": "user_follows", "category": "category_follows"}


def _get_follows_by_kind(site: Snapshot, kind: str) -> DataFrame:
    """Return the distinct streamer or category follows as (user_id, <kind>_id, follows_<kind>)."""
    pairs = (
        site[_FOLLOW_TABLES[kind]]
        .select(F.col("follower_id").alias("user_id"), f"{kind}_id")
        .distinct()
    )
    return pairs.withColumn(f"follows_{kind}", F.lit(True))


def _fan_out_to_followers(
    site: Snapshot, items: DataFrame, order_by: list, k: int
) -> DataFrame:
    """Join the top `k` items of each streamer and each category to its followers."""
    return union_all(
        join_aggregate(
            _get_follows_by_kind(site, kind),
            top_k(items, [f"{kind}_id"], order_by, k).drop("place"),
            f"{kind}_id",
            "inner",
        )
        for kind in _FOLLOW_TABLES
    )


def _count_follows(site: Snapshot) -> int:
    return sum(site[table].count() for table in _FOLLOW_TABLES.values())


def home_feed(site: Snapshot, k: int = 10) -> DataFrame:
    """Return each account's top `k` live broadcasts: followed streamers first, then by friends watching, then by viewers."""
    live_broadcasts = get_live_broadcasts(site).select(
        "media_id", "streamer_id", "category_id", "viewers"
    )
    watched_by_friends = (
        get_friends(site)
        .filter(F.col("user_id") != F.col("friend_id"))
        .join(get_online_watchers(site).join(live_broadcasts, "media_id"), "friend_id")
        .groupBy("user_id", *live_broadcasts.columns)
        .agg(F.count("*").alias("friends_watching"))
    )
    watched_by_friends = join_aggregate(
        watched_by_friends,
        _get_follows_by_kind(site, "streamer"),
        ["user_id", "streamer_id"],
    )
    raw_candidates = union_all(
        [
            _fan_out_to_followers(site, live_broadcasts, most_watched_order(), k),
            watched_by_friends,
        ]
    )
    candidates = (
        repartition_by_row_count(
            raw_candidates,
            k * _count_follows(site) + 2 * site["friendships"].count(),
            "user_id",
        )
        .groupBy("user_id", "media_id", "category_id", "viewers")
        .agg(
            is_true(F.max("follows_streamer")).alias("follows_streamer"),
            total("friends_watching").alias("friends_watching"),
        )
    )
    order_by = [
        F.desc("follows_streamer"),
        F.desc("friends_watching"),
        *most_watched_order(),
    ]
    feed = filter_by_foreign_key(
        top_k_within_partitions(candidates, ["user_id"], order_by, k),
        "user_id",
        site,
        "accounts",
    )
    return (
        join_aggregate(
            feed, _get_follows_by_kind(site, "category"), ["user_id", "category_id"]
        )
        .withColumn("follows_category", is_true("follows_category"))
        .select(
            "user_id",
            "place",
            "media_id",
            "follows_streamer",
            "follows_category",
            "friends_watching",
            "viewers",
        )
    )


def upcoming_followed_events(site: Snapshot, now: datetime, k: int = 5) -> DataFrame:
    """Return each account's next `k` events starting at or after `now`, with the matching follow type in `via`."""
    events = (
        site["planned_events"]
        .filter(F.col("begin_at") >= time_literal(now))
        .select(F.col("id").alias("event_id"), "begin_at", "streamer_id", "category_id")
    )
    order_by = ["begin_at", "event_id"]
    follows_streamer = F.max("follows_streamer")
    follows_category = F.max("follows_category")
    via = (
        F.when(follows_streamer & follows_category, "both")
        .when(follows_streamer, "streamer")
        .otherwise("category")
    )
    raw_candidates = repartition_by_row_count(
        _fan_out_to_followers(site, events, order_by, k),
        k * _count_follows(site),
        "user_id",
    )
    candidates = raw_candidates.groupBy("user_id", *order_by).agg(via.alias("via"))
    upcoming = filter_by_foreign_key(
        top_k_within_partitions(candidates, ["user_id"], order_by, k),
        "user_id",
        site,
        "accounts",
    )
    return upcoming.select("user_id", "place", "event_id", "begin_at", "via")


def friend_suggestions(site: Snapshot, k: int = 5) -> DataFrame:
    """Suggest the `k` users with the most mutual friends for each account, excluding pairs with a friendship row."""
    friend_edges = materialize(build_friend_graph(site).toDF("group", "member"))
    return (
        top_partners(friend_edges, k, barred=get_friendship_pairs(site))
        .select("member", "place", "partner", "shared")
        .toDF("user_id", "place", "suggested_id", "mutual_friends")
    )
