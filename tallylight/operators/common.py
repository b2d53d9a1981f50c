"""Column expressions and DataFrame helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import zero_if_null, seconds_between
from tallylight.functions.frames import Ids, symmetrize_pairs, filter_by_ids
from tallylight.snapshot import Snapshot


def is_live() -> Column:
    """Check whether a media row is live, meaning it has no end time."""
    return F.col("end_at").isNull()


def is_video() -> Column:
    """Check whether a media row has ended and is published. Ended, unpublished rows are hidden."""
    return ~is_live() & F.col("published")


def is_visible() -> Column:
    return is_live() | F.col("published")


def duration_seconds() -> Column:
    """Return a media row's duration in seconds, or 0 if it is null or negative."""
    return F.greatest(seconds_between("begin_at", "end_at"), F.lit(0))


def most_watched_order() -> list[Column]:
    """Return the sort order for ranking broadcasts by viewers, with the id as a deterministic tiebreaker."""
    return [F.desc("viewers"), F.asc("media_id")]


def get_broadcasts(site: Snapshot) -> DataFrame:
    """Return the media table for joining and ranking: keyed by `media_id`, with null viewers as 0."""
    return (
        site["media"]
        .withColumnRenamed("id", "media_id")
        .withColumn("viewers", zero_if_null("viewers"))
    )


def get_live_broadcasts(site: Snapshot) -> DataFrame:
    return get_broadcasts(site).filter(is_live())


def get_category_names(site: Snapshot) -> DataFrame:
    return site["categories"].select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )


def get_usernames(site: Snapshot, id_column: str, name_column: str) -> DataFrame:
    return site["accounts"].select(
        F.col("id").alias(id_column), F.col("username").alias(name_column)
    )


def select_ids(site: Snapshot, table: str, foreign_key: str) -> DataFrame:
    """Select a table's ids, aliased as `foreign_key`."""
    return site[table].select(F.col("id").alias(foreign_key))


def filter_by_foreign_key(
    df: DataFrame, foreign_key: str, site: Snapshot, table: str
) -> DataFrame:
    """Keep the rows whose `foreign_key` matches an id in `table`."""
    return df.join(select_ids(site, table, foreign_key), foreign_key, "left_semi")


def get_follow_pairs(site: Snapshot) -> DataFrame:
    """Each (follower_id, streamer_id) once."""
    return site["user_follows"].select("follower_id", "streamer_id").distinct()


def get_friends(site: Snapshot, user_ids: Ids = None) -> DataFrame:
    """Return distinct (user_id, friend_id) pairs for the given users' accepted friendships, sent or received."""
    pairs = (
        site["friendships"]
        .filter("accepted")
        .select("sender_id", "receiver_id")
        .toDF("user_id", "friend_id")
    )
    # Use a union rather than `symmetrize_pairs` so that a single-user filter is pushed down to the scans.
    return filter_by_ids(
        pairs.unionByName(pairs.toDF("friend_id", "user_id")).distinct(),
        "user_id",
        user_ids,
    )


def filter_valid_account_pairs(pairs: DataFrame, site: Snapshot) -> DataFrame:
    """Keep the rows of a two-column DataFrame that reference two different existing accounts."""
    left, right = pairs.columns
    pairs = pairs.filter(F.col(left) != F.col(right))
    return filter_by_foreign_key(
        filter_by_foreign_key(pairs, right, site, "accounts"), left, site, "accounts"
    ).select(left, right)


def build_friend_graph(site: Snapshot) -> DataFrame:
    """Return accepted friendships between different accounts as (node, neighbour) edges in both directions."""
    accepted = site["friendships"].filter("accepted").select("sender_id", "receiver_id")
    return filter_valid_account_pairs(
        symmetrize_pairs(accepted, *accepted.columns).distinct(), site
    ).toDF("node", "neighbour")
