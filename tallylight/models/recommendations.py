"""Streamer recommendations based on co-clustering the follow graph.

Users and streamers are assigned to clusters in alternating steps: each joins the cluster where its follow count
most exceeds the expected count (bipartite modularity; Barber, 2007). A streamer's score for a user is then its
share of the follows in the user's cluster, smoothed towards its global share. Every step uses all follows and
needs no self-join, so the cost is linear in the number of follows regardless of per-user skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import (
    floor_div,
    is_true,
    zero_if_null,
    time_literal,
    total,
)
from tallylight.functions.frames import join_aggregate, top_k, union_all
from tallylight.functions.timeline import Timeline
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
)

NUM_CLUSTERS = 32
NUM_ITERATIONS = 6
# Smoothing pseudo-count added to each cluster, distributed according to global popularity.
PRIOR_FOLLOWS = 100
# Rankings are joined to users by page. The first pages, which nearly every user needs, are broadcast.
PAGE_RANKS, BROADCAST_PAGES = 16, 64

_PAIR_KEY = ["user_id", "streamer_id"]
# Sentinel cluster id for the global popularity ranking.
_GLOBAL_CLUSTER_ID = -1


def _materialize_with_cluster_sizes(
    assignments: DataFrame,
) -> tuple[DataFrame, list[int]]:
    """Materialize cluster assignments and sum `follows` per cluster id (`taste`)."""
    size_aggs = {
        f"of_{cluster_id}": total(
            F.when(F.col("taste") == cluster_id, F.col("follows"))
        )
        for cluster_id in range(NUM_CLUSTERS)
    }
    assignments, sizes = materialize_measured(assignments, **size_aggs)
    return assignments, [sizes[name] for name in size_aggs]


def _cluster_size(sizes: list[int]) -> Column:
    return F.lit(list(map(float, sizes)))[F.col("taste")]


def _cluster_users(
    follows: DataFrame, streamers: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return (user_id, taste, follows) for every user, and the total follow count of each cluster."""
    assignments, sizes = _materialize_with_cluster_sizes(
        streamers.select(
            "streamer_id", (F.col("rank") % NUM_CLUSTERS).alias("taste"), "follows"
        )
    )
    for id_column in [*_PAIR_KEY * (NUM_ITERATIONS - 1), "user_id"]:
        counts = (
            follows.join(assignments.drop("follows"), assignments.columns[0])
            .groupBy(id_column, "taste")
            .count()
        )
        counts = counts.groupBy(id_column).agg(
            F.sum("count").alias("follows"),
            F.collect_list(
                F.struct("taste", "count", _cluster_size(sizes).alias("size"))
            ).alias("groups"),
        )
        follow_share = F.col("follows") / max(sum(sizes), 1)
        modularity_scores = F.transform(
            "groups",
            lambda cluster: F.struct(
                cluster["count"] - cluster["size"] * follow_share, cluster["taste"]
            ),
        )
        previous_assignments = assignments
        assignments, sizes = _materialize_with_cluster_sizes(
            counts.select(
                id_column,
                F.array_max(modularity_scores)["taste"].alias("taste"),
                "follows",
            )
        )
        release(previous_assignments)
    return assignments, sizes


def _rank_within_clusters(df: DataFrame) -> DataFrame:
    """Rank rows within each cluster by descending `weight`. A hash breaks ties and spreads them across slices."""
    sort_key = F.shiftleft(F.floor(-F.log("weight") * 2**32), 24) + F.pmod(
        F.xxhash64("streamer_id"), F.lit(2**24)
    )
    df = materialize(df.withColumn("order", sort_key))
    return materialize(
        Timeline.fit(df, ["taste"], "order")
        .annotate(df, totals={"rank": F.lit(1)})
        .drop("order")
    )


def _generate_candidates(users: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Join each user to the top streamers of their cluster's ranking and of the global ranking.

    The cutoff leaves `k` candidates after excluding the user and the streamers they already follow.
    Any streamer below it is outranked by `k` eligible ones, so pruning does not change the result.
    """
    max_rank = F.col("follows") + k + 1
    page = F.col("page")
    user_pages = users.withColumn(
        "ranking", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER_ID)))
    )
    user_pages = user_pages.withColumn(
        "page", F.explode(F.sequence(F.lit(0), floor_div(max_rank, PAGE_RANKS)))
    )
    ranking_pages = rankings.select(
        F.col("taste").alias("ranking"),
        floor_div("rank", PAGE_RANKS).alias("page"),
        "rank",
        "streamer_id",
        "weight",
    )
    head_candidates = user_pages.join(
        F.broadcast(ranking_pages.filter(page < BROADCAST_PAGES)), ["ranking", "page"]
    )
    tail_candidates = user_pages.filter(page >= BROADCAST_PAGES).join(
        ranking_pages, ["ranking", "page"]
    )
    return head_candidates.unionByName(tail_candidates).filter(
        F.col("rank") <= max_rank
    )


def recommend_streamers(
    site: Snapshot, held_out_from: datetime = datetime.max, k: int = 10
) -> DataFrame:
    """Return each follower's top `k` not-yet-followed streamers as (user_id, place, streamer_id, score).

    Follows that began at or after `held_out_from` are ignored.
    """
    training = site["user_follows"].filter(
        ~is_true(F.col("begin_at") >= time_literal(held_out_from))
    )
    follows, follow_count = materialize_counted(
        training.select("follower_id", "streamer_id").toDF(*_PAIR_KEY).distinct()
    )
    prior = F.col("follows") * (PRIOR_FOLLOWS / max(follow_count, 1))
    streamers = follows.groupBy("streamer_id").agg(F.count("*").alias("follows"))
    streamers = _rank_within_clusters(
        streamers.withColumns({"taste": F.lit(_GLOBAL_CLUSTER_ID), "weight": prior})
    )

    users, sizes = _cluster_users(follows, streamers)
    cluster_streamers = (
        follows.join(users, "user_id").groupBy("taste", "streamer_id").count()
    )
    cluster_streamers = join_aggregate(
        cluster_streamers, streamers.select("streamer_id", "follows"), "streamer_id"
    )
    cluster_streamers = _rank_within_clusters(
        cluster_streamers.select(
            "taste", "streamer_id", (F.col("count") + prior).alias("weight")
        )
    )

    candidates = _generate_candidates(
        users, union_all([cluster_streamers, streamers]), k
    )
    candidates = candidates.select(
        *_PAIR_KEY,
        (F.col("weight") / (_cluster_size(sizes) + PRIOR_FOLLOWS)).alias("score"),
    )
    scored = (
        union_all([candidates, follows.withColumn("followed", F.lit(1))])
        .filter(F.col("user_id") != F.col("streamer_id"))
        .groupBy(*_PAIR_KEY)
        .agg(
            F.max("score").alias("score"),
            zero_if_null(F.max("followed")).alias("followed"),
        )
        .filter(F.col("followed") == 0)
    )
    return top_k(scored, ["user_id"], [F.desc("score"), "streamer_id"], k).select(
        "user_id", "place", "streamer_id", "score"
    )
