"""Write caller-supplied rows and tags to a store. These functions take DataFrames, so they have no CLI command."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import total
from tallylight.functions.frames import union_all
from tallylight.operators import inserts, search, tags
from tallylight.snapshot import Snapshot
from tallylight.sources.journal import commit_change
from tallylight.sources.store import LAST_IDS, Append, TableStore, build_replace_writes


def insert_rows(
    store: TableStore, table_name: str, inputs: Sequence[DataFrame], order_by: str
) -> DataFrame:
    """Insert partial rows without validation, filling in column defaults and generating new ids.

    Ids are assigned in ascending order of the `order_by` column. Returns the inserted rows along with that column.
    """
    last_id = store.snapshot().last_id(table_name) if table_name in store else 0
    rows, last_id = inserts.complete_rows(inputs, table_name, order_by, last_id)
    store.commit(
        {table_name: Append(rows.drop(order_by))},
        {LAST_IDS: {**store.last_ids, table_name: last_id}},
    )
    return rows


def append_batches(
    store: TableStore, base: Snapshot, table_name: str, rows: DataFrame, batch_by: str
) -> DataFrame:
    """Append batches that satisfy all constraints, and write the invalid rows of the rest to `refused_<table_name>`.

    Rows are grouped into batches by the table's `batch_by` column. `base` supplies any tables missing
    from the store. Returns (rows_before, offered_rows, bad_rows, rows_after) per `batch_by` value.
    """
    site = store.snapshot(base)
    change = inserts.bulk_append(site, table_name, rows, batch_by=batch_by)
    commit_change(
        store,
        change.but(rejected=None),
        {f"refused_{table_name}": Append(change.rejected)},
    )
    counts = union_all(
        [
            site[table_name].select(batch_by, F.lit(1).alias("rows_before")),
            change.report.withColumnRenamed("batch", batch_by),
            store.read(table_name).select(batch_by, F.lit(1).alias("rows_after")),
        ]
    )
    return counts.groupBy(batch_by).agg(
        *[total(metric).alias(metric) for metric in counts.columns[1:]]
    )


def apply_tag_changes(
    store: TableStore,
    base: Snapshot,
    attach: DataFrame,
    detach: DataFrame,
    words: DataFrame,
) -> DataFrame:
    """Attach and detach (media_id, tag) links, and report how the search results for `words` change.

    Rejected changes go to `rejected_tag_changes`. Returns (word, id, change), computed from the committed tables.
    """
    if "media_tags" not in store:
        site = store.snapshot(base)
        store.commit(
            build_replace_writes(
                {
                    "media": site["media"],
                    "media_tags": tags.get_tag_links(site, "media"),
                }
            )
        )
    before = store.snapshot(base)
    change = tags.update_tags(before, attach, detach)
    commit_change(
        store,
        change.but(rejected=None),
        {"rejected_tag_changes": Append(change.rejected)},
    )
    return search.diff_search_results(before, store.snapshot(base), words)
