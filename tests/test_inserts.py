"""Test column defaults, ID assignment and validated appends. All accounts and chat messages are synthetic."""

from __future__ import annotations

import pytest

from tallylight import TableStore, read_exports
from tallylight.operators.inserts import (
    apply_defaults,
    assign_ids,
    bulk_append,
    complete_rows,
)
from tallylight.plans.inserting import append_batches, insert_rows
from tallylight.schema import TABLES
from tests.support.compare import assert_rows, collect_as_dict
from tests.support.rows import (
    account,
    at,
    follow,
    make_dataframe,
    media,
    message,
    snapshot,
    table,
)
from tests.support.work import measured


@pytest.fixture(scope="module")
def site(spark):
    tables = {
        "accounts": [account(1, followers=5), account(2)],
        "media": [media(1)],
        "messages": [message(40, at(0))],
        "user_follows": [follow(2, 1)],
    }
    return snapshot(spark, tables)


def test_defaults_apply_only_to_omitted_columns(spark):
    without_status_df = table(spark, arrival=[30], username=["c"])
    with_status_df = table(
        spark, arrival=[20, 10], username=["b", "a"], status=[None, "online"]
    )

    result_df, last_id = complete_rows(
        [without_status_df, with_status_df], "accounts", "arrival", last_id=7
    )

    assert last_id == 10
    assert_rows(
        result_df.select("id", "username", "status", "views", "followers", "team_id"),
        [
            (8, "a", "online", 0, 0, None),
            (9, "b", None, 0, 0, None),
            (10, "c", "offline", 0, 0, None),
        ],
    )


def test_message_sent_at_defaults_to_insert_time(spark):
    assert apply_defaults(
        table(spark, text=["hi"]), "messages", now=at(5)
    ).first().sent_at == at(5)


@pytest.mark.usefixtures("everything_is_hot")
def test_ids_are_consecutive_and_ordered_with_skewed_sort_keys(spark):
    sort_keys = [
        -(2**63),
        *range(-50, 50),
        *(10**power for power in range(2, 19)),
        2**63 - 1,
    ]

    result_df, last_id = assign_ids(
        table(spark, seq=sort_keys).repartition(5), "seq", last_id=100
    )

    assert collect_as_dict(result_df, "seq", "id") == {
        seq: id for id, seq in enumerate(sort_keys, 101)
    }
    assert last_id == 100 + len(sort_keys)


def test_assign_ids_rejects_null_sort_keys(spark):
    with pytest.raises(ValueError, match="nulls"):
        assign_ids(table(spark, seq=[1, None]), "seq")


def test_batch_append_is_atomic(spark, site):
    incoming_df = table(
        spark,
        upload=["a", "a", "b", "b", None, None],
        line=[1, 2, 3, 4, 5, 6],
        text=["one", "two", "fine", None, "fine", "x" * 256],
        sender_id=[1, 2, 1, 1, 1, 99],
        media_id=[1] * 6,
    )

    change = bulk_append(
        site, "messages", incoming_df, batch_by="upload", order_by="line", now=at(9)
    )

    assert_rows(
        change.inserted["messages"],
        [(41, "one", at(9), 1, 1), (42, "two", at(9), 2, 1)],
    )
    assert_rows(change.report, [("a", 2, 0), ("b", 2, 1), (None, 2, 1)])
    assert_rows(
        change.rejected,
        [("b", "44", ["null:text"]), (None, "46", ["domain:text", "orphan:sender_id"])],
    )
    assert site.after(change).last_id("messages") == 46


def test_unique_constraints_apply_across_existing_and_incoming_rows(spark, site):
    new_rows = [
        account(2, username="x", email="x"),
        account(3, username="USER1"),
        account(4),
        account(5, email="X"),
    ]

    change = bulk_append(site, "accounts", make_dataframe(spark, "accounts", new_rows))

    assert collect_as_dict(change.rejected, "row_key", "violations") == {
        "2": ["duplicate:primary_key", "duplicate:email"],
        "3": ["duplicate:username"],
        "5": ["duplicate:email"],
    }
    assert_rows(change.tables["accounts"], site["accounts"])


def test_appended_follows_increment_counters_without_foreign_key_checks(spark, site):
    incoming_df = make_dataframe(
        spark, "user_follows", [follow(1, 1), follow(99, 1), follow(1, 2)]
    )

    unchecked = bulk_append(site, "user_follows", incoming_df, check_foreign_keys=False)
    checked = bulk_append(site, "user_follows", incoming_df)

    assert collect_as_dict(unchecked.tables["accounts"], "id", "followers") == {
        1: 7,
        2: 1,
    }
    assert collect_as_dict(checked.tables["accounts"], "id", "followers") == {
        1: 5,
        2: 0,
    }


def test_rejects_unknown_columns(spark, site):
    with pytest.raises(ValueError, match="colour"):
        bulk_append(site, "teams", table(spark, id=[1], colour=["red"]))


def test_inserts_continue_from_last_stored_id(spark):
    store = TableStore(spark)
    insert_rows(
        store, "teams", [table(spark, arrival=[7, 3], name=["b", "a"])], "arrival"
    )
    insert_rows(
        store,
        "teams",
        [table(spark, arrival=[1], name=["c"], description=["late"])],
        "arrival",
    )

    assert store.read("teams").columns == TABLES["teams"].columns
    assert_rows(store.read("teams"), [(1, "a", None), (2, "b", None), (3, "c", "late")])


def test_resubmitted_batches_append_no_rows(spark, site):
    store = TableStore(spark)
    incoming_df = make_dataframe(
        spark, "messages", [message(41, at(1)), message(42, at(2), media_id=9)]
    )

    first_report = append_batches(store, site, "messages", incoming_df, "media_id")
    assert_rows(first_report, [(1, 1, 1, 0, 2), (9, 0, 1, 1, 0)])
    assert_rows(store.read("refused_messages"), [(9, "42", ["orphan:media_id"])])

    second_report = append_batches(store, site, "messages", incoming_df, "media_id")
    assert_rows(second_report, [(1, 2, 1, 1, 2), (9, 0, 1, 1, 0)])


def test_small_append_does_not_shuffle_existing_tables(spark, sample_dir):
    site = read_exports(spark, sample_dir)
    with measured(spark) as metrics:
        bulk_append(
            site, "messages", make_dataframe(spark, "messages", [message(-1, at(0))])
        ).report.collect()
    assert metrics.rows_shuffled < 20
