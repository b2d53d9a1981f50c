"""Tests that rows per task stay bounded as personalized feeds fan out to (follows x feed length) candidates."""

from __future__ import annotations

from tallylight.operators import feeds
from tallylight.session import TASK_ROWS
from tests.support.compare import assert_rows, settings
from tests.support.rows import account, at, media, snapshot
from tests.support.work import measured

USERS = range(100)
CATEGORIES = range(10)
ITEMS = range(200)


def make_site(spark, **extra_tables):
    """Build a snapshot in which every user follows every category."""
    follows = [
        {"follower_id": user, "category_id": category}
        for user in USERS
        for category in CATEGORIES
    ]
    accounts = [account(user) for user in USERS]
    tables = {
        "accounts": accounts,
        "category_follows": follows,
        "user_follows": [],
        "friendships": [],
    }
    return snapshot(spark, tables | extra_tables)


def test_home_feed_shuffles_candidates_once_with_enough_parallelism(spark):
    site = make_site(
        spark,
        media=[media(id, category_id=id % len(CATEGORIES), viewers=0) for id in ITEMS],
    )
    num_candidates = len(USERS) * len(CATEGORIES) * 10

    with settings(spark, {TASK_ROWS.key: 100}), measured(spark) as metrics:
        feed = feeds.home_feed(site).collect()

    assert_rows(
        feed,
        [(user, id + 1, id, False, True, 0, 0) for user in USERS for id in range(10)],
    )
    assert metrics.most_tasks >= num_candidates / 100
    assert metrics.rows_shuffled < 1.6 * num_candidates


def test_upcoming_events_shuffle_candidates_once_with_enough_parallelism(spark):
    events = [
        {
            "id": id,
            "begin_at": at(id),
            "streamer_id": 1,
            "category_id": id % len(CATEGORIES),
        }
        for id in ITEMS
    ]
    site = make_site(spark, planned_events=events)
    num_candidates = len(USERS) * len(CATEGORIES) * 5

    with settings(spark, {TASK_ROWS.key: 50}), measured(spark) as metrics:
        upcoming_events = feeds.upcoming_followed_events(site, at(0)).collect()

    assert_rows(
        upcoming_events,
        [(user, id + 1, id, at(id), "category") for user in USERS for id in range(5)],
    )
    assert metrics.most_tasks >= num_candidates / 50
    assert metrics.rows_shuffled < 1.6 * num_candidates
