"""Groups, circles and distances in the graph of accepted friendships.

Every step is a join and a partial aggregation, so an account with very many friends is spread over
tasks like any other rows. State between steps is written to shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.components import connected_components
from tallylight.functions.frames import join_aggregate, union_all
from tallylight.operators.common import (
    filter_by_foreign_key,
    build_friend_graph,
    select_ids,
    get_live_broadcasts,
)
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
)

# Label propagation writes its labels after this many steps, which bounds the work that a failure repeats.
STEPS_PER_CHECKPOINT = 5
# A search that is still going after this many levels is walking along chains, and starts to leap.
MAX_BFS_LEVELS = 16


def _assign_groups(
    site: Snapshot, labels: DataFrame, name: str, group_id: Column
) -> DataFrame:
    """(user_id, <name>_id, <name>_size) for every account. One without a label stands alone."""
    # Nearly all rows may have one label. Against a stored summary, they need not be shuffled by it.
    groups = materialize(
        labels.groupBy("label").agg(
            group_id.alias("group_id"), F.count("*").alias("size")
        )
    )
    return (
        select_ids(site, "accounts", "node")
        .join(labels.join(groups, "label"), "node", "left")
        .select(
            F.col("node").alias("user_id"),
            F.coalesce("group_id", "node").alias(f"{name}_id"),
            F.coalesce("size", F.lit(1)).alias(f"{name}_size"),
        )
    )


def friend_components(site: Snapshot) -> DataFrame:
    """(user_id, component_id, component_size): accounts grouped by chains of friends of any length."""
    return _assign_groups(
        site, connected_components(build_friend_graph(site)), "component", F.min("node")
    )


def friend_communities(site: Snapshot, steps: int = 10) -> DataFrame:
    """(user_id, community_id, community_size), by synchronous label propagation.

    In each step, every account takes the most frequent label among itself and its friends, ties to
    the lowest.
    """
    edges = build_friend_graph(site)
    labels = edges.select("node", F.col("node").alias("label")).distinct()
    ballots = materialize(edges.unionByName(labels.toDF("node", "neighbour")))
    labels = ballots.filter(F.col("node") == F.col("neighbour")).toDF("node", "label")
    superseded = []
    for step in range(1, steps + 1):
        labels = (
            join_aggregate(
                ballots, labels.toDF("neighbour", "label"), "neighbour", "inner"
            )
            .groupBy("node", "label")
            .agg(F.count("*").alias("votes"))
            .groupBy("node")
            .agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("label"))
        )
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
            labels = materialize(labels)
            release(*superseded)
            superseded = [labels]
    return _assign_groups(site, labels, "community", F.col("label"))


def _expand_frontier(reached: DataFrame, links: DataFrame) -> DataFrame:
    return links.join(reached, "node").selectExpr(
        "neighbour AS node", "hops + length AS hops", "source"
    )


def _search_with_path_doubling(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Finish a search in a number of steps that is logarithmic in the length of the graph's chains.

    Each step adds links twice as long as the last ones, through nodes that have just two neighbours,
    so no step adds more links than there are edges. A node may now be reached the long way first,
    and is passed on again when it improves.
    """
    links, edge_count = materialize_counted(links)
    passages = materialize(links.groupBy("node").count().filter("count = 2"))
    leaps = links.withColumns(
        {"second": F.col("neighbour"), "last_but_one": F.col("node")}
    )
    best = frontier.withColumn("improved", F.lit(True))
    improved = 1
    length = 1
    superseded = []
    while improved:
        if length * 2 < edge_count:
            onward = leaps.join(passages, "node", "left_semi").selectExpr(
                "node AS neighbour", "struct(*) AS onward"
            )
            joined = leaps.join(onward, "neighbour").filter(
                "onward.second != last_but_one"
            )
            leaps, found = materialize_counted(
                joined.selectExpr(
                    "node",
                    "second",
                    "onward.last_but_one",
                    "onward.neighbour",
                    "length * 2 AS length",
                )
            )
            links = links.unionByName(leaps.select(*links.columns))
            length = length * 2 if found else edge_count
        known = best.withColumn("known", F.struct("hops", "source"))
        best, measured = materialize_measured(
            union_all([known, _expand_frontier(best.filter("improved"), links)])
            .groupBy("node")
            .agg(
                F.min(F.struct("hops", "source")).alias("best"),
                F.min("known").alias("known"),
            )
            .selectExpr("node", "best.*", "NOT best <=> known AS improved"),
            improved=F.count_if("improved"),
        )
        release(*superseded)
        improved = measured["improved"]
        superseded = [best]
    return best.drop("improved")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(node, hops, source) for each node that a source reaches, ties to the lowest source.

    A breadth-first search from all sources at once. In a symmetric graph, a level can only touch the
    level before it, itself and new nodes, so no growing set of visited nodes is carried along.
    """
    links = materialize(edges).withColumn("length", F.lit(1))
    level, size = materialize_counted(
        sources.selectExpr("node", "0 AS hops", "node AS source")
    )
    levels = [level]
    nearest = [F.min("hops").alias("hops"), F.min("source").alias("source")]
    while size and len(levels) <= MAX_BFS_LEVELS:
        touched = (
            union_all([_expand_frontier(level, links), *levels[-2:]])
            .groupBy("node")
            .agg(*nearest)
        )
        level, size = materialize_counted(touched.filter(F.col("hops") == len(levels)))
        levels.append(level)
    if size:
        done = materialize(union_all(levels[:-1]).select("node"))
        ahead = links.join(done, "node", "left_anti").join(
            done.toDF("neighbour"), "neighbour", "left_anti"
        )
        levels[-1] = _search_with_path_doubling(ahead, level)
    return union_all(levels)


def friend_hops_to_streamer(site: Snapshot) -> DataFrame:
    """(user_id, hops, streamer_id): each account's nearest broadcaster along friendships, if any."""
    on_air = filter_by_foreign_key(
        get_live_broadcasts(site).select(F.col("streamer_id").alias("node")).distinct(),
        "node",
        site,
        "accounts",
    )
    nearest = nearest_sources(build_friend_graph(site), on_air)
    return (
        select_ids(site, "accounts", "node")
        .join(nearest, "node", "left")
        .toDF("user_id", "hops", "streamer_id")
    )
