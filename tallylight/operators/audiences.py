"""Audience overlap and similarity between streamers, based on their sets of follower ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import join_aggregate
from tallylight.functions.overlap import similar_members, top_partners
from tallylight.operators.common import get_follow_pairs
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize


def _group_streamers_by_follower(site: Snapshot) -> DataFrame:
    """Return follows as (group, member) rows, with the follower as group and the streamer as member."""
    return materialize(get_follow_pairs(site).toDF("group", "member"))


def audience_overlap(site: Snapshot, k: int = 5) -> DataFrame:
    """For each streamer, return the top `k` other streamers by shared follower count."""
    memberships = _group_streamers_by_follower(site)
    audience_sizes = memberships.groupBy("member").agg(F.count("*").alias("size"))
    top_overlaps = join_aggregate(
        top_partners(memberships, k), audience_sizes, "member"
    )
    top_overlaps = join_aggregate(
        top_overlaps, audience_sizes.toDF("partner", "partner_size"), "partner"
    )
    jaccard = F.col("shared") / (
        F.col("size") + F.col("partner_size") - F.col("shared")
    )
    return top_overlaps.select("member", "place", "partner", "shared", jaccard).toDF(
        "streamer_id", "place", "other_id", "shared_followers", "jaccard"
    )


def similar_audiences(
    site: Snapshot, min_jaccard: float = 0.5, min_followers: int = 5
) -> DataFrame:
    """Return all streamer pairs with near-duplicate follower sets, such as a main and a secondary channel."""
    pairs = similar_members(
        _group_streamers_by_follower(site), min_jaccard, min_followers
    )
    return pairs.toDF("streamer_id", "other_id", "shared_followers", "jaccard")
