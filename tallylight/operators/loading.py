"""Load raw exports into the site's tables.

As in any bulk load, foreign keys and the chat rules are not checked. Follower counters are still
updated: every loaded follow increments its streamer's stored count.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import (
    normalize_tags,
    zero_if_null,
    search_case,
    to_seconds,
    total,
)
from tallylight.functions.frames import join_aggregate, union_all
from tallylight.functions.parallel import run_concurrently
from tallylight.operators.following import apply_follower_deltas
from tallylight.operators.integrity import first_violation, build_row_rules
from tallylight.operators.tags import get_tag_links, refresh_tag_lists
from tallylight.schema import (
    BINARY,
    BOOLEAN,
    MAX_NAME_CHARS,
    STRING,
    STRING_ARRAY,
    TABLES,
    TAG_LINKS,
    TIME,
    Field,
    Table,
)
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.scratch import materialize

# Excluded from the rejected rows output, which has broader read access than the account data.
_PRIVATE_COLUMNS = ("password", "profile_picture")


def profile_columns(site: Snapshot) -> DataFrame:
    """Return (table_name, column_name, row_count, null_count, max_bytes), computed in one pass per table."""

    def profile_table(table: Table) -> DataFrame:
        row_count = F.count("*")
        column_stats = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - F.count(field.name)).alias("null_count"),
                (
                    F.max(F.octet_length(field.name))
                    if field.dtype in (STRING, BINARY)
                    else F.lit(None)
                )
                .cast("long")
                .alias("max_bytes"),
            )
            for field in table.fields
        ]
        return (
            site[table.name]
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    return union_all(profile_table(table) for table in site.declared())


def _validate_rows(df: DataFrame, table: Table) -> DataFrame:
    """Add a `reason` column naming the violated constraint, or null if valid. Invalid tags do not reject their row.

    When otherwise valid rows share a unique value (ignoring case), only the row with the lowest id is accepted.
    """
    rules = {
        name: rule
        for name, rule in build_row_rules(table).items()
        if not name.endswith(":tags")
    }
    validated_df = df.withColumn("reason", first_violation(rules))
    valid_df = validated_df.filter(F.col("reason").isNull())
    for field in table.fields:
        if field.unique:
            normalized_value = search_case(field.name)
            duplicates_df = (
                valid_df.groupBy(normalized_value.alias("_value"))
                .agg(F.min("id").alias("_owner"), F.count("*").alias("_claims"))
                .filter(F.col("_claims") > 1)
            )
            duplicate_reason = F.when(
                F.col("_owner") < F.col("id"), f"duplicate:{field.name}"
            )
            joined_df = join_aggregate(
                validated_df.withColumn("_value", normalized_value),
                duplicates_df,
                "_value",
            )
            validated_df = joined_df.select(
                *df.columns, F.coalesce("reason", duplicate_reason).alias("reason")
            )
    return validated_df


def _split_valid_and_rejected(
    df: DataFrame, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the rejected rows as (table_name, row_key, reason, row)."""
    validated_df = materialize(_validate_rows(df, table))
    redacted_row = F.struct(
        *[name for name in table.columns if name not in _PRIVATE_COLUMNS]
    )
    rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
        F.lit(table.name).alias("table_name"),
        table.row_key().alias("row_key"),
        "reason",
        F.to_json(redacted_row).alias("row"),
    )
    return validated_df.filter(F.col("reason").isNull()).drop("reason"), rejected_df


def load_table(exports: Snapshot, name: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate one export, validate it against the schema, and return its valid and rejected rows."""
    return _split_valid_and_rejected(exports.once(name), TABLES[name])


def _with_follower_counts(accounts_df: DataFrame, follows_df: DataFrame) -> DataFrame:
    return apply_follower_deltas(accounts_df, follows_df.withColumn("step", F.lit(1)))


def load_follows(exports: Snapshot) -> Change:
    """Load only the follow export. The report has (id, loaded_follows, followers) per account."""
    follows_df, rejected_df = load_table(exports, "user_follows")
    accounts_df = _with_follower_counts(exports["accounts"], follows_df)
    return Change(
        report=accounts_df.select(
            "id", F.col("gained").alias("loaded_follows"), "followers"
        ),
        tables={
            "user_follows": follows_df,
            "accounts": accounts_df.drop("gained", "lost"),
        },
        rejected=rejected_df,
    )


def _load_tables(source: Snapshot) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    tasks = {
        table.name: partial(load_table, source, table.name)
        for table in source.declared()
    }
    results = run_concurrently(source.spark, tasks)
    tables = {name: valid_df for name, (valid_df, _) in results.items()}
    tables["accounts"] = _with_follower_counts(
        tables["accounts"], tables["user_follows"]
    ).drop("gained", "lost")
    return tables, [rejected_df for _, rejected_df in results.values()]


def load_site(exports: Snapshot) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return all 14 loaded tables and the rejected rows. Media and categories also keep their loaded tags as an array."""
    tables, rejected_dfs = _load_tables(exports)
    for parent, link_table in TAG_LINKS.items():
        tables[link_table], rejected_links_df = _split_valid_and_rejected(
            get_tag_links(Snapshot(tables), parent), TABLES[link_table]
        )
        rejected_dfs.append(rejected_links_df)
        valid_tags = F.filter(
            normalize_tags(), lambda tag: F.length(tag) <= MAX_NAME_CHARS
        )
        tables[parent] = tables[parent].withColumn("tags", valid_tags)
    tables["tags"] = (
        union_all(
            tables[link_table].select("tag_name") for link_table in TAG_LINKS.values()
        )
        .distinct()
        .toDF("name")
    )
    return tables, union_all(rejected_dfs)


def restore_site(dump: Snapshot) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load a dump of all 14 tables. Like `load_site`, but the tag arrays are rebuilt from the link tables."""
    tables, rejected_dfs = _load_tables(dump)
    return tables | aggregate_tag_links(Snapshot(tables)), union_all(rejected_dfs)


def aggregate_tag_links(site: Snapshot) -> dict[str, DataFrame]:
    """Return media and categories with sorted tag arrays aggregated from the link tables.

    The links are never broadcast: in a dump they share files with other tables, so Spark cannot estimate their size.
    """
    links = {
        parent: site[link_table].hint("merge")
        for parent, link_table in TAG_LINKS.items()
    }
    return {
        parent: refresh_tag_lists(
            site[parent], links[parent], site[parent].select("id")
        )
        for parent in TAG_LINKS
    }


def serialize_rows(site: Snapshot) -> DataFrame:
    """Serialize every row as (table_name, row_key, fields, tags) for comparison across databases.

    Booleans are written as 0 or 1, timestamps as Unix seconds and binary values in hexadecimal.
    """

    def serialize_field(field: Field) -> Column:
        converters = {
            BOOLEAN: lambda name: F.col(name).cast("int"),
            TIME: to_seconds,
            BINARY: F.hex,
        }
        return converters.get(field.dtype, F.col)(field.name).cast("string")

    return union_all(
        site[table.name].select(
            F.lit(table.name).alias("table_name"),
            table.row_key().alias("row_key"),
            F.array(
                *[serialize_field(field) for field in table.fields if not field.is_list]
            ).alias("fields"),
            (
                F.col("tags")
                if table.name in TAG_LINKS
                else F.lit(None).cast(STRING_ARRAY)
            ).alias("tags"),
        )
        for table in site.declared()
    )


def compute_column_totals(site: Snapshot, rejected_df: DataFrame) -> DataFrame:
    """Return (table_name, column_name, loaded_rows, rejected_rows, null_count, total) for reconciling a restore.

    Booleans are summed as 0 or 1, timestamps as Unix seconds, and strings and binaries by byte length. Arrays are excluded.
    """

    def to_numeric(field: Field) -> Column:
        converter = {
            STRING: F.octet_length,
            BINARY: F.octet_length,
            TIME: to_seconds,
        }.get(field.dtype, F.col)
        return converter(field.name).cast("decimal(28, 0)")

    def compute_totals(table: Table) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count_if(F.isnull(field.name)).alias("null_count"),
                total(to_numeric(field)).alias("total"),
            )
            for field in table.fields
            if not field.is_list
        ]
        stats_df = site[table.name].agg(
            F.count("*").alias("loaded_rows"), F.array(*column_stats).alias("columns")
        )
        return stats_df.select(
            F.lit(table.name).alias("table_name"), "loaded_rows", F.inline("columns")
        )

    totals_df = union_all(map(compute_totals, site.declared())).join(
        rejected_df.groupBy("table_name").count(), "table_name", "left"
    )
    return totals_df.select(
        "table_name",
        "column_name",
        "loaded_rows",
        zero_if_null("count").alias("rejected_rows"),
        "null_count",
        "total",
    )


def build_load_report(
    tables: Mapping[str, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    """Return (table_name, loaded_rows, rejected_rows, follower_total) for each loaded table."""
    loaded_counts_df = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("loaded_rows"),
            (
                total("followers") if name == "accounts" else F.lit(None).cast("long")
            ).alias("follower_total"),
        )
        for name, df in tables.items()
    )
    rejected_counts_df = rejected_df.groupBy("table_name").agg(
        F.count("*").alias("rejected_rows")
    )
    return loaded_counts_df.join(rejected_counts_df, "table_name", "left").select(
        "table_name",
        "loaded_rows",
        zero_if_null("rejected_rows").alias("rejected_rows"),
        "follower_total",
    )


def summarize_messages_by_day(messages_df: DataFrame) -> DataFrame:
    """Return (sent_date, row_count, min_id, max_id, text_bytes) for reconciling a loaded message table."""
    return messages_df.groupBy(F.col("sent_at").cast("date").alias("sent_date")).agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.octet_length("text")).alias("text_bytes"),
    )
