"""Insert rows: apply defaults, assign ids, and append with constraint validation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import search_case
from tallylight.functions.frames import join_aggregate, semi_join, union_all
from tallylight.functions.timeline import add_row_numbers
from tallylight.operators.following import insert_follows
from tallylight.operators.integrity import all_violations, build_row_rules
from tallylight.operators.tags import replace_tag_links
from tallylight.schema import TABLES, TAG_LINKS, Table
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize, materialize_measured


def apply_defaults(
    df: DataFrame, table_name: str, now: datetime | None = None
) -> DataFrame:
    """Add the table's columns that are missing from `df`, each set to its default or null.

    Explicit nulls are preserved. A missing `id` is left for `assign_ids`.
    """
    missing_fields = [
        field
        for field in TABLES[table_name].fields
        if field.name not in ("id", *df.columns)
    ]
    return df.withColumns(
        {field.name: field.default_value(now) for field in missing_fields}
    )


def assign_ids(df: DataFrame, order_by: str, last_id: int = 0) -> tuple[DataFrame, int]:
    """Assign sequential ids after `last_id`, ordered by the unique integer column `order_by`. Return (rows, new last id).

    The ids do not depend on partitioning, and numbering in two runs gives the same ids as in one.
    """
    numbered, row_count = add_row_numbers(df, order_by, "id")
    return numbered.withColumn("id", F.col("id") + last_id), last_id + row_count


def complete_rows(
    inputs: Sequence[DataFrame],
    table_name: str,
    order_by: str,
    last_id: int = 0,
    now: datetime | None = None,
) -> tuple[DataFrame, int]:
    """Conform partial `inputs` to the table schema, with `order_by` as a leading column. Return (rows, new last id)."""
    numbered, last_id = assign_ids(
        union_all(apply_defaults(df, table_name, now) for df in inputs),
        order_by,
        last_id,
    )
    return numbered.select(order_by, *_typed_columns(TABLES[table_name])), last_id


def _typed_columns(table: Table) -> list[Column]:
    return [F.col(field.name).cast(field.dtype) for field in table.fields]


def _with_violations(
    site: Snapshot, table: Table, submitted: DataFrame, check_foreign_keys: bool
) -> DataFrame:
    """Add `violations`, the names of all constraints that each submitted row violates.

    Existing tables are first filtered to the submitted keys, so a small append does not shuffle them.
    """
    submitted = materialize(submitted)
    rules = dict(build_row_rules(table))
    validated = submitted

    unique_keys: dict[str, Column] = {"primary_key": F.struct(*table.key)}
    unique_keys.update(
        {field.name: search_case(field.name) for field in table.fields if field.unique}
    )
    for key_name, key_expr in unique_keys.items():
        existing_keys, new_keys = (
            df.select(key_expr.alias("_value")).dropna()
            for df in (site[table.name], submitted)
        )
        key_values = semi_join(existing_keys, new_keys).union(new_keys)
        duplicates = (
            key_values.groupBy("_value")
            .agg((F.count("*") > 1).alias(f"_clash_{key_name}"))
            .filter(f"_clash_{key_name}")
        )
        validated = join_aggregate(
            validated.withColumn("_value", key_expr), duplicates, "_value"
        )
        rules[f"duplicate:{key_name}"] = F.col(f"_clash_{key_name}")

    for field in table.foreign_keys if check_foreign_keys else ():
        parent_keys = (
            site[field.parent].select(*TABLES[field.parent].key).toDF(field.name)
        )
        matched_keys = semi_join(parent_keys, submitted.select(field.name)).withColumn(
            f"_found_{field.name}", F.lit(True)
        )
        validated = validated.join(matched_keys, field.name, "left")
        rules[f"orphan:{field.name}"] = F.col(field.name).isNotNull() & F.isnull(
            f"_found_{field.name}"
        )

    return validated.select(
        *submitted.columns, all_violations(rules).alias("violations")
    )


def bulk_append(
    site: Snapshot,
    table_name: str,
    df: DataFrame,
    *,
    batch_by: str | None = None,
    order_by: str | None = None,
    check_foreign_keys: bool = True,
    now: datetime | None = None,
) -> Change:
    """Append `df` to the table by column name, accepting or rejecting each batch atomically.

    `batch_by` names the column that identifies batches; without it all rows are one batch. Missing
    columns take their defaults, and missing ids are assigned in the order of `order_by`. Appended
    follows increment follower counts. The report has (batch, offered_rows, bad_rows) per batch, and
    `rejected` has (batch, row_key, violations) per invalid row.
    """
    table = TABLES[table_name]
    if unknown_columns := set(df.columns) - {*table.columns, batch_by, order_by}:
        raise ValueError(
            f"table {table_name} has no column {', '.join(sorted(unknown_columns))}"
        )
    last_id = site.last_id(table_name) if "id" in table.columns else None
    df = apply_defaults(df, table_name, now)
    if last_id is not None and "id" not in df.columns:
        if order_by is None:
            raise ValueError(
                "rows without ids need order_by, the column to number them by"
            )
        df, last_id = assign_ids(df, order_by, last_id)
    submitted = df.select(
        (F.col(batch_by) if batch_by else F.lit(0)).alias("batch"),
        *_typed_columns(table),
    )
    validated, metrics = materialize_measured(
        _with_violations(site, table, submitted, check_foreign_keys),
        highest_key=F.max(table.key[0]),
    )

    is_invalid = F.size("violations") > 0
    # Wrap the batch in a struct to make the join key null-safe.
    with_batch_key = validated.withColumn("_batch", F.struct("batch"))
    rejected_batches = materialize(
        with_batch_key.filter(is_invalid).select("_batch").distinct()
    )
    appended = with_batch_key.join(rejected_batches, "_batch", "left_anti").select(
        *table.columns
    )
    change = Change(
        report=validated.groupBy("batch").agg(
            F.count("*").alias("offered_rows"), F.count_if(is_invalid).alias("bad_rows")
        ),
        tables={table_name: site[table_name].unionByName(appended)},
        inserted={table_name: appended},
        rejected=validated.filter(is_invalid).select(
            "batch", table.row_key().alias("row_key"), "violations"
        ),
        last_ids=(
            {}
            if last_id is None
            else {table_name: max(last_id, metrics["highest_key"] or 0)}
        ),
    )
    if table_name in TAG_LINKS.values():
        return change.but(
            tables=replace_tag_links(
                site, table_name, change.tables[table_name], appended
            )
        )
    return (
        change.but(tables=insert_follows(site, appended).tables)
        if table_name == "user_follows"
        else change
    )
