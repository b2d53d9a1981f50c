"""Test lookup queries on a small synthetic site against hand-computed results."""

from __future__ import annotations

import itertools
import re

import pytest

from tallylight.operators import discovery
from tallylight.operators.search import search_media
from tallylight.plans import discovery as jobs
from tests.support.compare import assert_rows
from tests.support.rows import account, at, follow, friendship, media, snapshot, table


@pytest.fixture(scope="module")
def site(spark):
    return snapshot(
        spark,
        {
            "categories": [
                {"id": 1, "name": "Chess", "tags": ["board"]},
                {"id": 2, "name": "Baking"},
                {"id": 3},
            ],
            "media": [
                media(10, title="Opening Traps", viewers=4, tags=["Blitz"]),
                media(11, title="Endgame drills", viewers=4, streamer_id=2),
                media(12, title="Rye bread", viewers=1, category_id=2, streamer_id=2),
                media(
                    13,
                    title="Grand opening",
                    viewers=9,
                    category_id=2,
                    end_at=at(0),
                    published=True,
                ),
                media(
                    14,
                    title="Hidden opening",
                    viewers=None,
                    end_at=at(0),
                    tags=["blitz"],
                ),
            ],
            "accounts": [
                account(1),
                account(2),
                account(3, watching_id=10),
                account(4, watching_id=13),
                account(5, watching_id=10, status="invisible"),
                account(6, watching_id=12),
            ],
            "friendships": [
                friendship(1, 3),
                friendship(3, 1),
                friendship(4, 1),
                friendship(1, 5),
                friendship(1, 6, accepted=False),
                friendship(6, 6),
            ],
            "user_follows": [follow(3, 1), follow(3, 2), follow(3, 2), follow(4, 1)],
        },
    )


def test_category_viewers_for_single_multiple_and_all_ids(spark, site):
    chess = (1, "Chess", 8, 8)
    baking = (2, "Baking", 10, 1)
    assert_rows(discovery.category_viewers(site), [chess, baking])
    assert_rows(discovery.category_viewers(site, 2), [baking])
    assert_rows(
        discovery.category_viewers(site, table(spark, id=[1, 1, 3, 99, None])), [chess]
    )


def test_friends_watching_returns_distinct_accepted_online_friends(site):
    live_row = (1, 3, "user3", "user1", 10, 1, "Chess", True)
    video_row = (1, 4, "user4", "user1", 13, 2, "Baking", False)
    assert_rows(discovery.search_friends_watching(site, 1), [live_row, video_row])
    assert_rows(discovery.search_friends_watching(site, 1, live_only=True), [live_row])
    assert_rows(discovery.search_friends_watching(site, 6).select("friend_id"), [(6,)])


def test_top_followed_live_is_sorted_by_rank_for_single_user(site):
    ranked_rows = (
        discovery.search_top_followed_live(site, 3)
        .select("place", "id", "streamer_username")
        .collect()
    )
    assert ranked_rows == [(1, 10, "user1"), (2, 11, "user2"), (3, 12, "user2")]


def test_top_followed_live_limits_to_ten_and_breaks_ties_by_id(spark):
    tables = {
        "accounts": [account(1)],
        "media": [media(id) for id in range(12, 0, -1)],
        "user_follows": [follow(7, 1)],
    }
    ranked_df = discovery.search_top_followed_live(snapshot(spark, tables), 7)
    assert [row.id for row in ranked_df.collect()] == list(range(1, 11))


def test_category_with_ended_top_stream_is_excluded_unless_live_only(site):
    chess = (1, "Chess", 10, "Opening Traps")
    assert_rows(discovery.search_top_live_by_category(site), [chess])
    assert_rows(
        discovery.search_top_live_by_category(site, live_only=True),
        [chess, (2, "Baking", 12, "Rye bread")],
    )


def test_top_live_by_category_is_registered_as_view(spark, messy_dir):
    top_live_df = jobs.search_top_live_by_category(spark, messy_dir)
    assert_rows(spark.sql("SELECT * FROM search_top_live_by_category"), top_live_df)


@pytest.mark.parametrize(
    ("word", "ids"),
    [
        ("OPENING", [10, 13]),
        ("blitz", [10]),
        ("blit", []),
        ("board", []),
        ("r_e b", [12]),
        ("end%lls", [11]),
        ("br\\ead", [12]),
        ("", [10, 11, 12, 13]),
        ("%" * 129, []),
        (None, []),
    ],
)
def test_search_media_with_single_term(site, word, ids):
    assert sorted(row.id for row in search_media(site, word).collect()) == ids


def title_matches(title: str, pattern: str) -> bool:
    tokens = re.findall(r"\\.|.", f"%{pattern.lower()}%", re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return re.fullmatch(regex, title.lower(), re.DOTALL) is not None


def test_search_matches_regex_reference_for_all_short_patterns_and_titles(spark):
    texts = [
        "".join(text)
        for length in range(4)
        for text in itertools.product("a%_\\😀\n", repeat=length)
    ]
    texts += [
        "😀" * 6,
        "😀" * 7,
        "A😀a😀a😀a",
        "a😀a_a😀",
        "a😀a😀a😀%a",
        ".*",
        "[a]",
        "\\Q",
        "\\E$",
    ]
    site = snapshot(
        spark, {"media": [media(id, title=title) for id, title in enumerate(texts)]}
    )

    matches_df = search_media(site, table(spark, word=texts + texts)).select(
        "word", "title"
    )

    assert_rows(
        matches_df,
        [
            (pattern, title)
            for pattern in texts
            for title in texts
            if title_matches(title, pattern)
        ],
    )


def test_search_with_many_wildcards_completes_on_long_title(spark):
    site = snapshot(
        spark,
        {"media": [media(1, title="a" * 100_000), media(2, title="a" * 100_000 + "b")]},
    )
    assert_rows(
        search_media(site, table(spark, word=["a%" * 60 + "b"])).select("id"), [(2,)]
    )
    assert_rows(search_media(site, "a%" * 60 + "b").select("id"), [(2,)])
