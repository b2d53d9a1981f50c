"""Tests for table state after deletes and counter repairs."""

from __future__ import annotations

import shutil

import pytest

from tallylight import Snapshot, TableStore, read_exports
from tallylight.operators.counters import reconcile_counters, repair_counters
from tallylight.operators.integrity import check_foreign_keys
from tallylight.operators.replay import replay
from tallylight.plans import get_equivalent_sql
from tallylight.plans.catalog import JOBS
from tallylight.sources.exports import read_call_log
from tallylight.sources.store import build_bucketed_writes
from tests.support.ahead import submit_selected_cases
from tests.support.compare import assert_rows
from tests.support.rows import (
    account,
    at,
    follow,
    make_dataframe,
    friendship,
    media,
    message,
    snapshot,
    table,
)


@pytest.fixture(scope="module")
def site(spark) -> Snapshot:
    exports = {
        "accounts": [
            account(1, followers=1, streaming_id=10),
            account(2, followers=1, watching_id=10),
        ],
        "categories": [{"id": 1, "name": "Chess", "tags": ["board", "blitz"]}],
        "media": [
            media(10, viewers=1, tags=["blitz"]),
            media(20, streamer_id=2, tags=["board"]),
        ],
        "user_follows": [follow(2, 1), follow(1, 2)],
        "friendships": [friendship(1, 2), friendship(2, 1)],
        "messages": [
            message(1, at(0), sender_id=2, media_id=10),
            message(2, at(0), sender_id=2, media_id=20),
        ],
    }
    return snapshot(spark, exports).replace(
        tags=table(spark, name=["blitz", "board"]),
        media_tags=table(spark, media_id=[10, 20], tag_name=["blitz", "board"]),
        category_tags=table(spark, category_id=[1, 1], tag_name=["blitz", "board"]),
    )


@pytest.fixture(scope="module")
def runs_on_buckets(request, spark, messy_dir, tmp_path_factory):
    base_store = TableStore(spark, tmp_path_factory.mktemp("bucketed"))
    copies_dir = tmp_path_factory.mktemp("copies")
    base_store.commit(build_bucketed_writes(read_exports(spark, messy_dir).tables))

    def run_job(job: str):
        return JOBS[job](
            spark, messy_dir, shutil.copytree(base_store.root, copies_dir / job)
        ), TableStore(spark, copies_dir / job)

    return submit_selected_cases(request, run_job)


def test_foreign_key_check_reports_missing_tag(spark, site):
    violations_df = check_foreign_keys(site.replace(tags=table(spark, name=["board"])))
    assert_rows(
        violations_df,
        [
            ("media_tags", "tag_name", "10:blitz", None),
            ("category_tags", "tag_name", "1:blitz", None),
        ],
    )


def test_repair_updates_only_incorrect_counters(spark, site):
    drifted_site = site.replace(
        media=make_dataframe(
            spark, "media", [media(10, viewers=7), media(20, viewers=None), media(30)]
        )
    )

    change = repair_counters(drifted_site)

    assert_rows(change.report, [("viewers", 10, 7, 1), ("viewers", 20, None, 0)])
    assert_rows(
        change.tables["media"],
        make_dataframe(spark, "media", [media(10, viewers=1), media(20), media(30)]),
    )
    assert_rows(change.tables["accounts"], site["accounts"])


def test_replay_without_deletes_preserves_counter_drift(spark, messy_dir):
    exports = read_exports(spark, messy_dir)
    replayed = exports.after(replay(exports, read_call_log(spark, messy_dir)))
    drift_columns = ["counter", "id", "drift"]
    assert_rows(
        reconcile_counters(replayed).select(*drift_columns),
        reconcile_counters(exports).select(*drift_columns),
    )
