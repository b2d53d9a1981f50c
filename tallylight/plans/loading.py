"""Jobs that ingest exports and dumps into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.operators import loading
from tallylight.operators.counters import reconcile_counters
from tallylight.operators.follow_batches import SUBMITTED_FOLLOWS, append_follow_batches
from tallylight.operators.following import FOLLOW_KEY
from tallylight.plans.writes import replay_with_deletes
from tallylight.schema import SITE_TABLES
from tallylight.snapshot import Snapshot
from tallylight.sources import files
from tallylight.sources.excerpts import TableSubset, build_replacement_writes
from tallylight.sources.exports import (
    read_exports,
    scan_table,
    verify_exports,
    write_exports,
)
from tallylight.sources.insert_dump import NameMap, read_insert_dump
from tallylight.sources.journal import commit_change
from tallylight.sources.scratch import materialize_measured, new_scratch_path
from tallylight.sources.site import resolve_exports_folder, open_site, read_site
from tallylight.sources.store import (
    TableStore,
    build_bucketed_writes,
    overwrite_table,
    build_replace_writes,
)

REJECTED_ROWS = "rejected_rows"
UNREADABLE_LINES = "unreadable_lines"
LOADED_DRIFT = "loaded_drift"


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every export against its declared schema, and profile each column."""
    verify_exports(spark, data_dir)
    return loading.profile_columns(read_exports(spark, data_dir))


def load_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all 14 tables, overwriting the store's contents and quarantining rejected rows."""
    verify_exports(spark, data_dir)
    tables, rejected = loading.load_site(read_exports(spark, data_dir))
    store = TableStore(spark, out_dir, origin=data_dir)
    store.commit(
        build_bucketed_writes({**tables, REJECTED_ROWS: rejected}), start_over=True
    )
    return loading.build_load_report(store.snapshot().tables, store.read(REJECTED_ROWS))


def load_follows_with_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the follow export, incrementing the streamer's stored counter for each loaded follow."""
    change = loading.load_follows(read_exports(spark, data_dir))
    TableStore(spark, out_dir, origin=data_dir).commit(
        build_replace_writes({**change.tables, REJECTED_ROWS: change.rejected})
    )
    return change.report


def overwrite_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the store's messages with the export's valid rows, and return a daily summary of the new table."""
    messages, _ = loading.load_table(read_exports(spark, data_dir), "messages")
    return loading.summarize_messages_by_day(
        overwrite_table(
            TableStore(spark, out_dir, origin=data_dir), "messages", messages
        )
    )


def import_insert_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "messages",
) -> DataFrame:
    """Load one table from a directory of INSERT dumps, quarantining unparseable lines."""
    dump = read_insert_dump(spark, data_dir, table)
    return overwrite_table(
        TableStore(spark, out_dir),
        table,
        dump.tables[table],
        **{UNREADABLE_LINES: dump.unreadable},
    )


def import_site_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore all 14 tables from one dump using the `load_snapshot` rules, and return totals of the stored columns."""
    dump = read_insert_dump(spark, data_dir, *[table.name for table in SITE_TABLES])
    tables, rejected = loading.restore_site(Snapshot(dump.tables))
    store = TableStore(spark, out_dir)
    store.commit(
        build_bucketed_writes(
            {**tables, REJECTED_ROWS: rejected, UNREADABLE_LINES: dump.unreadable}
        ),
        start_over=True,
    )
    return loading.compute_column_totals(store.snapshot(), store.read(REJECTED_ROWS))


def migrate_source_dump(
    spark: SparkSession, data_dir: str, name_map: str, out_dir: str | None = None
) -> DataFrame:
    """Convert another database's dump into the eleven exports without validation, and return the rows as read back.

    `name_map` is a JSON file such as {"tables": {"member": "accounts"}, "columns": {"starts": "begin_at"}}. The exports
    are written to the new directory `out_dir`, with unparseable lines quarantined in `unreadable_lines.parquet`.
    """
    mapping = NameMap.from_json(files.read_text(spark, str(name_map)))
    out_dir = out_dir or new_scratch_path(spark)
    dump = read_insert_dump(
        spark, data_dir, *[table.name for table in SITE_TABLES], name_map=mapping
    )
    site = Snapshot(dump.tables)
    dump.unreadable.write.parquet(f"{out_dir}/{UNREADABLE_LINES}.parquet")
    write_exports(site.replace(**loading.aggregate_tag_links(site)), out_dir)
    return loading.serialize_rows(read_exports(spark, out_dir))


def _commit_follow_batches(
    store: TableStore, site: Snapshot, new_rows: DataFrame, first_batch: int
) -> None:
    """Incrementally commit materialized new rows on top of earlier runs, reading and writing only affected rows."""
    reopened_batches = (
        store.read(SUBMITTED_FOLLOWS)
        .filter(F.col("batch_id") >= first_batch)
        .select("batch_id")
    )
    subsets = {
        SUBMITTED_FOLLOWS: (
            processed := TableSubset.of(store, SUBMITTED_FOLLOWS, reopened_batches)
        )
    }
    follow_keys = new_rows.select(*FOLLOW_KEY).union(processed.rows.select(*FOLLOW_KEY))
    subsets["user_follows"] = TableSubset.of(store, "user_follows", follow_keys)
    subsets["accounts"] = TableSubset.of(
        store,
        "accounts",
        follow_keys.select(F.explode(F.array(*FOLLOW_KEY)).alias("id")),
    )

    site_subset = site.replace(
        user_follows=subsets["user_follows"].rows, accounts=subsets["accounts"].rows
    )
    change = append_follow_batches(
        site_subset, new_rows, None if processed.is_empty else processed.rows
    )
    store.commit(build_replacement_writes(subsets, {**change.tables, **change.records}))


def bulk_append_follows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until_batch: int | None = None,
) -> DataFrame:
    """Append each batch in `follow_batches.parquet` atomically and in order, and increment the follower counters.

    Returns every row submitted so far with its outcome and its streamer's follower count. No row is submitted
    twice, and the result does not depend on how the rows are split across runs.
    """
    store, site = open_site(spark, data_dir, out_dir)
    incoming = scan_table(
        spark, resolve_exports_folder(spark, data_dir), "follow_batches"
    )
    if until_batch is not None:
        incoming = incoming.filter(F.col("batch_id") <= until_batch)
    if SUBMITTED_FOLLOWS not in store:
        commit_change(store, append_follow_batches(site, incoming))
    else:
        new_rows = incoming.join(store.read(SUBMITTED_FOLLOWS), "id", "left_anti")
        new_rows, metrics = materialize_measured(
            new_rows, first_batch=F.min("batch_id")
        )
        if metrics["first_batch"] is not None:
            _commit_follow_batches(store, site, new_rows, metrics["first_batch"])
    follower_counts = (
        store.read("accounts")
        .select("id", "followers")
        .toDF("streamer_id", "streamer_followers")
    )
    outcomes = store.read(SUBMITTED_FOLLOWS).join(
        follower_counts, "streamer_id", "left"
    )
    return outcomes.select("id", "batch_id", "outcome", "streamer_followers")


def load_replay_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Load the exports, replay the full log, and compare each counter's drift before and after the replay.

    A rerun on the same store resumes where the last run stopped. Use `load_snapshot` to reset the store.
    """
    store = TableStore(spark, out_dir)
    if LOADED_DRIFT not in store:
        load_snapshot(spark, data_dir, store.root)
        store = TableStore(spark, store.root)
        baseline = reconcile_counters(store.snapshot()).select(
            "counter", "id", F.col("drift").alias("loaded_drift")
        )
        store.commit(build_replace_writes({LOADED_DRIFT: baseline}))
    replay_with_deletes(spark, data_dir, store.root, log_dir)
    return reconcile_counters(read_site(spark, store.root)).join(
        store.read(LOADED_DRIFT), ["counter", "id"]
    )
