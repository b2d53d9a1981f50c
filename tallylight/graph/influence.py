"""PageRank over the follow graph.

Most accounts have no followers, and so have the same fixed score. Dangling nodes (accounts that follow nobody)
distribute their score uniformly, which only scales the result. Iteration is therefore limited to the core, the
accounts that both follow and are followed, and the full follow table is read only before and after iterating.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import total
from tallylight.functions.frames import join_aggregate
from tallylight.operators.common import (
    filter_valid_account_pairs,
    get_follow_pairs,
    select_ids,
)
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
)

# Number of score propagation steps between checkpoints.
STEPS_PER_PASS = 3
# Number of previous passes used to extrapolate the starting scores of the next one.
EXTRAPOLATION_PASSES = 6
# Far more than any graph needs at the usual damping factor; the job fails instead of running indefinitely.
MAX_PASSES = 500


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the combined residual, given the residuals' Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _solve_core_scores(
    core: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve score = base + inflow over `edges` for a `core` of (node, base), and return (node, score).

    Uses Anderson acceleration (Anderson, JACM 1965): each pass starts from the combination of previous results
    that minimises the residual, which saves most of the iterations that short cycles of mutual follows would need.
    The state holds those results and residuals per node, newest first; only their inner products are collected.
    Sort-merge joins are used because a broadcast would send all scores or edges through the driver at every step.
    """
    # A self-loop carrying each node's base score reduces a step to one join and one aggregation.
    self_loops = core.selectExpr("node", "node AS target", "0D AS share", "base")
    edges_with_loops = materialize(
        edges.selectExpr("node", "target", "share", "0D AS base").unionByName(
            self_loops
        )
    )
    score_agg = F.expr("sum(score * share + base) AS score")

    state = core.selectExpr(
        "node", "array(base) AS results", "CAST(array() AS array<double>) AS errors"
    )
    weights, gram_matrix, previous_checkpoints = np.ones(1), np.zeros((0, 0)), []
    for _ in range(MAX_PASSES):
        extrapolated = sum(
            F.col("results")[i] * float(weight) for i, weight in enumerate(weights)
        )
        state = state.withColumn("start", extrapolated)
        scores = state.selectExpr("node", "start AS score")
        for _ in range(STEPS_PER_PASS):
            contributions = join_aggregate(
                edges_with_loops.hint("merge"), scores, "node", "inner"
            )
            scores = (
                contributions.groupBy("target").agg(score_agg).toDF("node", "score")
            )

        history_size = min(len(gram_matrix) + 1, EXTRAPOLATION_PASSES)
        state, metrics = materialize_measured(
            scores.join(state.hint("merge"), "node").selectExpr(
                "node",
                f"slice(array(score) || results, 1, {history_size}) AS results",
                f"slice(array(score - start) || errors, 1, {history_size}) AS errors",
            ),
            moved=F.expr("max(abs(errors[0]) / greatest(results[0], 1))"),
            **{
                f"product_{i}": F.expr(f"sum(errors[0] * errors[{i}])")
                for i in range(history_size)
            },
        )
        release(*previous_checkpoints)
        previous_checkpoints = [state]
        if metrics["moved"] <= tolerance:
            return state.selectExpr("node", "results[0] AS score")
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_size, :history_size]
        gram_matrix[0, :] = gram_matrix[:, 0] = [
            metrics[f"product_{i}"] for i in range(history_size)
        ]
        weights = _extrapolation_weights(gram_matrix)
    raise RuntimeError(
        f"the scores did not settle to {tolerance} in {MAX_PASSES} passes"
    )


def follow_influence(
    site: Snapshot, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return (user_id, score) with the PageRank of every account, normalised to a mean of 1.

    Iteration stops when no score's relative change in a pass exceeds `tolerance`.
    """
    follows = materialize(
        filter_valid_account_pairs(get_follow_pairs(site), site).toDF("node", "target")
    )
    shares = follows.groupBy("node").agg((damping / F.count("*")).alias("share"))
    followed = follows.select(
        F.col("target").alias("node"), F.lit(True).alias("in_core")
    ).distinct()
    followers = materialize(shares.join(followed, "node", "left").fillna(False))
    edges = follows.join(followers, "node")

    non_core_inflow = total(F.when(~F.col("in_core"), F.col("share")))
    base_scores = edges.groupBy("target").agg(1 + non_core_inflow).toDF("node", "base")
    core, core_size = materialize_counted(
        base_scores.join(followers.filter("in_core"), "node", "left_semi")
    )
    scores = core.toDF("node", "score")
    if core_size:
        core_edges = edges.filter("in_core").join(
            core.toDF("target", "base"), "target", "left_semi"
        )
        scores = _solve_core_scores(core, core_edges, tolerance)

    outgoing = followers.join(scores, "node", "left").selectExpr(
        "node", "coalesce(score, 1) * share AS score"
    )
    incoming = join_aggregate(follows, outgoing, "node").select(
        F.col("target").alias("user_id"), "score"
    )
    teleport_scores = select_ids(site, "accounts", "user_id").withColumn(
        "score", F.lit(1.0)
    )
    raw_scores, metrics = materialize_measured(
        teleport_scores.unionByName(incoming)
        .groupBy("user_id")
        .agg(F.sum("score").alias("score")),
        mean=F.avg("score"),
    )
    return raw_scores.withColumn("score", F.col("score") / (metrics["mean"] or 1.0))
