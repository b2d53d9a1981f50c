"""Connected components of an edge list, computed in few iterations regardless of graph topology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import join_aggregate
from tallylight.sources.scratch import materialize, materialize_counted, release


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose a representative (`leader`) for each node, using random priorities seeded by `iteration`.

    The representative is the node's top-priority neighbour or that neighbour's top-priority neighbour, whichever
    ranks first. Looking two hops ahead merges a hub with all of its leaf nodes in one iteration.
    """

    def priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col)

    best_neighbours = edges.groupBy("node").agg(
        F.min_by("neighbour", priority("neighbour")).alias("near")
    )
    representative = F.when(
        priority("near") < priority("far"), F.col("near")
    ).otherwise(F.col("far"))
    return join_aggregate(
        best_neighbours, best_neighbours.toDF("near", "far"), "near"
    ).select("node", representative.alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for a symmetric edge list, with one distinct label per connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    node into its representative, shrinking the graph by a constant factor regardless of topology. The number
    of iterations is logarithmic even for a long chain, and the first iteration dominates the cost.
    """
    edges, edge_count = materialize_counted(edges)
    contractions = []
    while edge_count or not contractions:
        representatives = materialize(_choose_representatives(edges, len(contractions)))
        contractions.append(representatives)
        previous_edges = edges
        edges, edge_count = materialize_counted(
            edges.join(representatives, "node")
            .join(representatives.toDF("neighbour", "other_leader"), "neighbour")
            .select(
                F.col("leader").alias("node"), F.col("other_leader").alias("neighbour")
            )
            .filter(F.col("node") != F.col("neighbour"))
            .distinct()
        )
        release(previous_edges)

    roots = contractions[-1]
    for representatives in reversed(contractions[:-1]):
        roots = representatives.join(
            roots.toDF("leader", "root"), "leader", "left"
        ).select("node", F.coalesce("root", "leader").alias("leader"))
    labels = materialize(roots.toDF("node", "label"))
    release(*contractions)
    return labels
