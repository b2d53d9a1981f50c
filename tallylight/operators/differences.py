"""Change data capture: diff two snapshots and incrementally update a copy of the earlier one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import normalize_tags, zero_if_null
from tallylight.functions.frames import join_aggregate, union_all
from tallylight.operators.counters import COUNTER_TABLES
from tallylight.schema import TABLES, Field, Table
from tallylight.snapshot import Snapshot

INSERTED = "inserted"
DELETED = "deleted"
UPDATED = "updated"


def _normalize_value(table: Table, field: Field, side: str) -> Column:
    """Normalize a value for comparison: null counters become 0, and tag lists become case-insensitive sets."""
    value = F.col(side)[field.name]
    if field.is_list:
        return F.sort_array(normalize_tags(value))
    return (
        zero_if_null(value) if COUNTER_TABLES.get(field.name) == table.name else value
    )


def _deduplicate_with_key(rows: DataFrame, table: Table, side: str) -> DataFrame:
    """Return the key and each distinct row as the struct `side`. Deduplication and the join share one shuffle."""
    rows = rows.select(*table.columns).repartition(*table.key)
    return (rows.distinct() if table.has_copies else rows).select(
        *table.key, F.struct(*table.columns).alias(side)
    )


def diff_table(old_snapshot: Snapshot, new_snapshot: Snapshot, name: str) -> DataFrame:
    """Return the key columns, `change`, `changed_columns`, and `old` and `new` structs for each changed row.

    Rows are deduplicated and matched by primary key. `changed_columns` is empty except for updates.
    """
    table = TABLES[name]
    old = _deduplicate_with_key(old_snapshot[name], table, "old")
    new = _deduplicate_with_key(new_snapshot[name], table, "new")
    column_diffs = [
        F.when(
            ~_normalize_value(table, field, "old").eqNullSafe(
                _normalize_value(table, field, "new")
            ),
            field.name,
        )
        for field in table.fields
    ]
    change_type = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), DELETED)
        .otherwise(UPDATED)
    )
    changed_columns = F.when(
        change_type == UPDATED, F.array_compact(F.array(*column_diffs))
    ).otherwise(F.array())
    return (
        old.join(new, list(table.key), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *table.key,
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
            "old",
            "new",
        )
        .filter((F.col("change") != UPDATED) | (F.size("changed_columns") > 0))
    )


def catch_up(rows: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    """Apply the upserts and deletes from `diff_table` to a copy of table `name`. This is idempotent."""
    key = list(TABLES[name].key)
    unchanged_rows = join_aggregate(
        rows, changes.select(*key), key, "left_anti"
    ).select(*rows.columns)
    return unchanged_rows.unionByName(
        changes.filter(F.isnotnull("new")).select("new.*")
    )


def build_change_report(
    old_snapshot: Snapshot, changes: Mapping[str, DataFrame]
) -> DataFrame:
    """For each (table_name, column_name), return table row counts by change type and the column's `changed_values`."""

    def build_table_report(table: Table) -> DataFrame:
        row_counts = {
            f"{change_type}_rows": F.count_if(F.col("change") == change_type)
            for change_type in (INSERTED, DELETED, UPDATED)
        }
        row_counts["unchanged_rows"] = (
            F.count_if(F.isnull("change"))
            - row_counts["deleted_rows"]
            - row_counts["updated_rows"]
        )
        column_stats = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                *[count.alias(metric) for metric, count in row_counts.items()],
                F.count_if(F.array_contains("changed_columns", column)).alias(
                    "changed_values"
                ),
            )
            for column in table.columns
        ]
        rows = union_all(
            [old_snapshot.once(table.name, *table.key), changes[table.name]]
        )
        return rows.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(build_table_report(TABLES[name]) for name in changes)
