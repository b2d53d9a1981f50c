"""Greedy conflict resolution: each claimant, in priority order, acquires all of its resources or none of them.

A claimant loses if an earlier winner holds one of its resources. In a chain of overlapping claims each outcome depends
on the previous one, so an iterative join would need one iteration per link. Instead, claimants are grouped into
connected components, and each component is scanned once, in order. Very large components are processed in batches.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.components import connected_components
from tallylight.functions.frames import (
    symmetrize_pairs,
    join_aggregate,
    semi_join,
    union_all,
)
from tallylight.functions.timeline import Timeline
from tallylight.session import HOT_KEY_ROWS
from tallylight.sources.scratch import materialize, materialize_counted


def _find_conflicting_claims(claims: DataFrame) -> tuple[DataFrame, int]:
    """Return the claims on contested resources, each with the resource's `first` claimant, and the row count."""
    claimant_bounds = claims.groupBy("thing").agg(
        F.min("claimant").alias("first"), F.max("claimant").alias("last")
    )
    contested = claimant_bounds.filter(F.col("first") < F.col("last")).drop("last")
    return materialize_counted(
        join_aggregate(claims.select("claimant", "thing"), contested, "thing", "inner")
    )


def _find_guaranteed_winners(claims: DataFrame) -> DataFrame:
    """Return the claimants that rank first for all of their resources, and so win regardless of other claims."""
    first_flags = claims.groupBy("claimant").agg(
        F.every(F.col("claimant") == F.col("first")).alias("leads")
    )
    return first_flags.filter("leads").select("claimant")


def _find_greedy_winners(claims: DataFrame) -> DataFrame:
    """Return the winners among each component's earliest claimants, limited to the claims that fit in one task."""

    def select_winners(component: pa.Table) -> pa.Table:
        allocated, winners = set(), []
        for claimant, claimant_rows in groupby(
            component.sort_by("claimant").to_pylist(), lambda claim: claim["claimant"]
        ):
            if allocated.isdisjoint(
                resources := {claim["thing"] for claim in claimant_rows}
            ):
                allocated |= resources
                winners.append(claimant)
        return pa.table({"claimant": pa.array(winners, pa.int64())})

    conflicts = (
        claims.filter(F.col("claimant") > F.col("first"))
        .select("claimant", "first")
        .distinct()
    )
    components = connected_components(
        symmetrize_pairs(conflicts, *conflicts.columns).toDF("node", "neighbour")
    )
    claim_counts = materialize(
        claims.groupBy("claimant")
        .count()
        .join(components.toDF("claimant", "group"), "claimant")
    )
    running_counts = Timeline.fit(claim_counts, ["group"], "claimant").annotate(
        claim_counts, totals={"load": F.col("count")}
    )
    batch_claimants = running_counts.filter(
        F.col("load") <= HOT_KEY_ROWS.of(claims.sparkSession)
    ).select("claimant", "group")
    batch_claims = join_aggregate(
        claims, batch_claimants, "claimant", "inner"
    ).withColumn("thing", F.to_json(F.struct("thing")))
    return (
        batch_claims.select("group", "claimant", "thing")
        .groupBy("group")
        .applyInArrow(select_winners, "claimant long")
    )


def find_losing_claimants(claims: DataFrame) -> DataFrame:
    """Return each losing `claimant` once, given distinct (claimant, resource) rows.

    Claimants are identified by their integer priority, and lower values go first.
    """
    claims, conflict_count = _find_conflicting_claims(claims.toDF("claimant", "thing"))
    losers = [claims.select("claimant").limit(0)]
    while conflict_count:
        # Run the cheap pass first and between greedy passes, since it eliminates heavily contested resources.
        winners = materialize(
            _find_guaranteed_winners(claims)
            if len(losers) % 2
            else _find_greedy_winners(claims)
        )
        resolved = materialize(
            semi_join(claims, semi_join(claims, winners).select("thing"))
            .select("claimant")
            .distinct()
        )
        losers.append(resolved.join(winners, "claimant", "left_anti"))
        claims, conflict_count = _find_conflicting_claims(
            join_aggregate(claims, resolved, "claimant", "left_anti")
        )
    return union_all(losers)
