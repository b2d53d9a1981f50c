"""Tests that search reflects all tag link changes and uses per-character case folding."""

from __future__ import annotations

import re

import pytest

from tallylight import TableStore
from tallylight.operators.inserts import bulk_append
from tallylight.operators.search import search_media
from tallylight.operators.tags import get_tag_links
from tallylight.plans.inserting import apply_tag_changes
from tallylight.session import BROADCAST_ROWS
from tests.support.compare import assert_rows, settings
from tests.support.rows import media, snapshot, table
from tests.support.work import measured


@pytest.fixture
def site(spark):
    site = snapshot(
        spark,
        {"media": [media(1, tags=["Blitz"]), media(2), media(3, title="blitz night")]},
    )
    return site.replace(
        media_tags=get_tag_links(site, "media"), tags=table(spark, name=["blitz"])
    )


def test_tag_changes_are_reported_and_idempotent(spark, site):
    attach_df = table(
        spark,
        id=[2, 3, 2, 2, 2, 9],
        tag=["BLITZ", "blitz", "New", "t" * 129, None, "blitz"],
    )
    detach_df = table(spark, id=[1, 2], tag=["blitZ", "absent"])
    store = TableStore(spark)
    search_terms_df = table(spark, word=["Blitz"])

    changes_df = apply_tag_changes(store, site, attach_df, detach_df, search_terms_df)
    assert_rows(changes_df, [("Blitz", 1, "vanished"), ("Blitz", 2, "appeared")])
    reasons_df = store.read("rejected_tag_changes").select("reason")
    assert_rows(
        reasons_df, [("domain:tag_name",), ("null:tag_name",), ("orphan:media_id",)]
    )

    assert (
        apply_tag_changes(store, site, attach_df, detach_df, search_terms_df).collect()
        == []
    )
    assert_rows(store.read("media_tags"), [(2, "blitz"), (2, "new"), (3, "blitz")])
    assert_rows(store.read("tags"), [("blitz",), ("new",)])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_search_case_folds_sigma_and_dotted_i_in_any_position(spark, broadcast_rows):
    site = snapshot(
        spark,
        {
            "media": [
                media(1, title="ΚΟΣΜΟΣ"),
                media(2, title="İzmir"),
                media(3, tags=["κος"]),
            ]
        },
    )
    with settings(spark, {BROADCAST_ROWS.key: broadcast_rows}):
        matches_df = search_media(
            site, table(spark, word=["ΚΟΣ", "μος", "iz", "_zmİr"])
        ).select("word", "id")
    assert_rows(
        matches_df, [("ΚΟΣ", 1), ("ΚΟΣ", 3), ("μος", 1), ("iz", 2), ("_zmİr", 2)]
    )


def test_search_without_broadcast_shuffles_only_matching_ngrams(spark):
    titles = {
        id: f"a long evening of chess, part {id:04d}, in more words than anybody asks for"
        for id in range(500)
    }
    site = snapshot(
        spark, {"media": [media(id, title=title) for id, title in titles.items()]}
    )
    search_terms = ["part 01_7", "zebra"]
    with settings(
        spark, {BROADCAST_ROWS.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ), measured(spark) as metrics:
        matches = (
            search_media(site, table(spark, word=search_terms)).select("id").collect()
        )
    assert_rows(
        matches,
        [(id,) for id, title in titles.items() if re.search("part 01.7", title)],
    )
    assert metrics.rows_shuffled < 4 * len(titles)
