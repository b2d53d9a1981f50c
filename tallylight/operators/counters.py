"""Reconcile and repair the two denormalized counters.

Viewer and follower counters are only updated by watch and follow calls. Loads and cascading deletes
bypass them, so they drift from the actual row counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import zero_if_null
from tallylight.functions.frames import union_all
from tallylight.operators.common import get_follow_pairs
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

COUNTER_TABLES = {"viewers": "media", "followers": "accounts"}


def _get_counter_source_rows(site: Snapshot, counter: str) -> DataFrame:
    """Return one row per counted item, with the `id` of the row that stores the counter."""
    if counter == "viewers":
        return site["accounts"].select(F.col("watching_id").alias("id"))
    return get_follow_pairs(site).select(F.col("streamer_id").alias("id"))


def reconcile_counters(site: Snapshot) -> DataFrame:
    """Compare each stored counter with its actual count, returning (counter, id, stored, actual, drift)."""
    return union_all(
        site[table]
        .join(
            _get_counter_source_rows(site, counter)
            .groupBy("id")
            .agg(F.count("*").alias("actual")),
            "id",
            "left",
        )
        .select(
            F.lit(counter).alias("counter"),
            "id",
            F.col(counter).alias("stored"),
            zero_if_null("actual").alias("actual"),
            (zero_if_null(counter) - zero_if_null("actual")).alias("drift"),
        )
        for counter, table in COUNTER_TABLES.items()
    )


def repair_counters(site: Snapshot) -> Change:
    """Set every null or incorrect counter to its actual count. The report has (counter, id, stored, repaired)."""
    mismatches = reconcile_counters(site).filter(
        ~F.col("stored").eqNullSafe(F.col("actual"))
    )
    repairs = materialize(
        mismatches.select("counter", "id", "stored", F.col("actual").alias("repaired"))
    )
    tables = {
        table: site[table]
        .join(
            repairs.filter(F.col("counter") == counter).select("id", "repaired"),
            "id",
            "left",
        )
        .withColumn(counter, F.coalesce("repaired", counter))
        .drop("repaired")
        for counter, table in COUNTER_TABLES.items()
    }
    return Change(report=repairs, tables=tables)


def repair_counters_after_delete(
    site: Snapshot, tables_after_delete: Mapping[str, DataFrame]
) -> Change:
    """Repair counters after a delete from `site`. The report adds `lost_by_delete`, the drop in the actual count."""
    repair = repair_counters(site.replace(**tables_after_delete))
    counts_before_delete = reconcile_counters(site).select("counter", "id", "actual")
    report = repair.report.join(counts_before_delete, ["counter", "id"]).select(
        *repair.report.columns,
        (F.col("actual") - F.col("repaired")).alias("lost_by_delete"),
    )
    return Change(report=report, tables={**tables_after_delete, **repair.tables})
