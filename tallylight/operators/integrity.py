"""Schema constraint checks, and consistency checks for rows that satisfy the schema but are logically invalid.

Every check covers the tables in the snapshot and returns one row per violation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import normalize_tags, search_case
from tallylight.functions.frames import join_aggregate, union_all
from tallylight.functions.parallel import run_concurrently
from tallylight.operators.common import is_live
from tallylight.schema import TABLES, Field, Table
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize

ValidationRules = Mapping[str, Column]


def null_rules(table: Table) -> ValidationRules:
    """Return per-column conditions that are true when a required value or an array element is null."""
    return {
        field.name: (
            F.exists(field.name, F.isnull) if field.is_list else F.isnull(field.name)
        )
        for field in table.fields
        if field.required or field.is_list
    }


def _get_domain_check(field: Field) -> Callable[[Column], Column] | None:
    if field.choices:
        return lambda value: ~value.isin(*field.choices)
    if field.max_chars:
        return lambda value: F.char_length(value) > field.max_chars
    if field.max_bytes:
        return lambda value: F.octet_length(value) > field.max_bytes
    return None


def domain_rules(table: Table) -> ValidationRules:
    """Return per-column conditions that are true when a value is outside its enum or exceeds its length limit."""
    return {
        field.name: (
            F.exists(field.name, is_invalid)
            if field.is_list
            else is_invalid(F.col(field.name))
        )
        for field in table.fields
        if (is_invalid := _get_domain_check(field))
    }


def build_row_rules(table: Table) -> ValidationRules:
    """Return all row-level validation rules, with names such as `null:title` and `domain:status`."""
    rules_by_kind = {"null": null_rules(table), "domain": domain_rules(table)}
    return {
        f"{kind}:{name}": rule
        for kind, rules in rules_by_kind.items()
        for name, rule in rules.items()
    }


def first_violation(rules: ValidationRules) -> Column:
    """Return the name of the first violated rule, or null if there is none."""
    return F.coalesce(*[F.when(condition, name) for name, condition in rules.items()])


def all_violations(rules: ValidationRules) -> Column:
    """Return an array with the names of all violated rules."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )


def _find_violations(
    df: DataFrame, table_name: str, rules: ValidationRules, key: Column
) -> DataFrame:
    """Return one row per input row and violated rule, in a single pass that filters out valid rows first."""
    invalid_df = df.filter(first_violation(rules).isNotNull())
    return invalid_df.select(
        F.lit(table_name).alias("table_name"),
        F.explode(all_violations(rules)).alias("rule"),
        key,
    )


def _check_rows(
    site: Snapshot, get_rules: Callable[[Table], ValidationRules]
) -> DataFrame:
    return union_all(
        _find_violations(
            site[table.name], table.name, rules, table.row_key().alias("row_key")
        )
        for table in site.declared()
        if (rules := get_rules(table))
    ).distinct()


def check_not_null(site: Snapshot) -> DataFrame:
    """Return NOT NULL violations as (table_name, rule, row_key). `rule` is the column name."""
    return _check_rows(site, null_rules)


def check_domains(site: Snapshot) -> DataFrame:
    """Return enum and length violations as (table_name, rule, row_key). `rule` is the column name."""
    return _check_rows(site, domain_rules)


def check_unique(site: Snapshot) -> DataFrame:
    """Return case-insensitive duplicate keys, names and tags as (table_name, rule, row_key, occurrences)."""

    def find_duplicates(table: Table, rule: str, values_df: DataFrame) -> DataFrame:
        counts_df = (
            values_df.dropna()
            .groupBy(*values_df.columns)
            .agg(F.count("*").alias("occurrences"))
        )
        return counts_df.filter(F.col("occurrences") > 1).select(
            F.lit(table.name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.concat_ws(":", *values_df.columns).alias("row_key"),
            "occurrences",
        )

    violations = []
    for table in site.declared():
        df = site[table.name]
        violations.append(find_duplicates(table, "primary_key", df.select(*table.key)))
        for field in table.fields:
            if field.unique:
                violations.append(
                    find_duplicates(
                        table,
                        field.name,
                        df.select(search_case(field.name).alias("value")),
                    )
                )
            if field.is_list:
                candidates_df = df.filter(
                    F.size(normalize_tags(field.name)) < F.size(field.name)
                )
                elements_df = candidates_df.select(
                    *table.key, F.explode(field.name).alias("value")
                )
                violations.append(
                    find_duplicates(
                        table,
                        field.name,
                        elements_df.withColumn("value", search_case("value")),
                    )
                )
    return union_all(violations)


def _get_foreign_key_references(site: Snapshot) -> dict[str, DataFrame]:
    """Map each parent table to the foreign key references to it, as (table_name, rule, row_key, target)."""
    refs_by_parent: dict[str, list[DataFrame]] = {}
    for table in site.declared():
        table_name = F.lit(table.name)
        row_key = table.row_key()
        for field in table.foreign_keys:
            if field.parent in site:
                df = site[table.name].select(
                    table_name, F.lit(field.name), row_key, field.name
                )
                refs_by_parent.setdefault(field.parent, []).append(
                    df.toDF("table_name", "rule", "row_key", "target")
                )
    return {parent: union_all(dfs) for parent, dfs in refs_by_parent.items()}


def _find_missing_keys(site: Snapshot, parent: str, refs_df: DataFrame) -> DataFrame:
    parent_keys_df = site[parent].select(*TABLES[parent].key).toDF("target")
    return (
        refs_df.select("target")
        .dropna()
        .distinct()
        .join(parent_keys_df, "target", "left_anti")
    )


def find_missing_parent_keys(site: Snapshot) -> dict[str, DataFrame]:
    """Map each parent table to the referenced keys that are missing from it."""
    return {
        parent: _find_missing_keys(site, parent, refs_df)
        for parent, refs_df in _get_foreign_key_references(site).items()
    }


def check_foreign_keys(site: Snapshot) -> DataFrame:
    """Return foreign key violations as (table_name, rule, row_key, missing_id).

    Only the distinct referenced keys are shuffled. Usually few are missing, and a second scan then finds
    the rows that reference them. A link to a missing tag has a null `missing_id`; its `row_key` names the tag.
    """

    def find_orphans(parent: str, refs_df: DataFrame) -> DataFrame:
        orphans_df = refs_df.join(
            materialize(_find_missing_keys(site, parent, refs_df)),
            "target",
            "left_semi",
        )
        missing_id = F.lit(None).cast("long") if parent == "tags" else F.col("target")
        return orphans_df.select(
            "table_name", "rule", "row_key", missing_id.alias("missing_id")
        )

    checks = {
        parent: partial(find_orphans, parent, refs_df)
        for parent, refs_df in _get_foreign_key_references(site).items()
    }
    return union_all(run_concurrently(site.spark, checks).values()).distinct()


def check_live_state(site: Snapshot) -> DataFrame:
    """Return stale references, extra live broadcasts per streamer and invalid intervals as (table_name, rule, id)."""
    col = F.col
    is_reversed = col("end_at") < col("begin_at")

    def join_media(
        df: DataFrame, join_key: str, alias: str, *columns: str
    ) -> DataFrame:
        media_df = site["media"].select(
            col("id").alias(join_key), F.struct(*columns).alias(alias)
        )
        return df.join(media_df, join_key, "left")

    accounts_df = join_media(
        site["accounts"], "streaming_id", "streamed", "end_at", "streamer_id"
    )
    accounts_df = join_media(accounts_df, "watching_id", "watched", "end_at")
    account_rules = {
        "streaming_ended": col("streamed.end_at").isNotNull(),
        "watching_ended": col("watched.end_at").isNotNull(),
        "streaming_other": col("streamed.streamer_id") != col("id"),
        "watching_offline": (col("status") == "offline")
        & col("watching_id").isNotNull(),
    }

    live_df = site["media"].filter(is_live()).select("id", "streamer_id")
    live_df = join_aggregate(
        live_df,
        live_df.groupBy("streamer_id").agg(F.max("id").alias("newest_id")),
        "streamer_id",
    )

    clips_df = join_media(site["clips"], "media_id", "source", "begin_at", "end_at")
    is_outside_media = (col("begin_at") < col("source.begin_at")) | (
        col("end_at") > col("source.end_at")
    )

    return union_all(
        _find_violations(df, name, rules, col("id"))
        for name, df, rules in (
            ("accounts", accounts_df, account_rules),
            ("media", live_df, {"extra_live": col("id") < col("newest_id")}),
            ("media", site["media"], {"reversed": is_reversed}),
            (
                "clips",
                clips_df,
                {"reversed": is_reversed, "outside_media": is_outside_media},
            ),
            ("planned_events", site["planned_events"], {"reversed": is_reversed}),
        )
    )
