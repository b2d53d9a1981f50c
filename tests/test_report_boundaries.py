"""Boundary and tie-breaking tests for the reports, with hand-computed expected results."""

from __future__ import annotations

from tallylight.operators import feeds, intervals, viewing
from tests.support.compare import assert_rows
from tests.support.rows import (
    account,
    at,
    call,
    follow,
    friendship,
    make_call_log,
    media,
    message,
    snapshot,
)


def watch(user_id: int | None, media_id: int | None, **overrides) -> dict:
    return call("watch", user_id=user_id, media_id=media_id, **overrides)


def clip(id: int, begin: int, end: int, media_id: int = 1) -> dict:
    return {
        "id": id,
        "begin_at": at(begin),
        "end_at": at(end),
        "creator_id": 1,
        "media_id": media_id,
    }


def test_peak_viewers_uses_first_call_reaching_peak_above_initial_count(spark):
    accounts = [account(1, watching_id=2), account(2), account(3, watching_id=3)]
    site = snapshot(
        spark,
        {
            "accounts": accounts,
            "media": [media(1, viewers=None), media(2, viewers=0), media(3)],
        },
    )
    log_df = make_call_log(
        spark,
        watch(1, 1),
        watch(2, 1),
        watch(2, None),
        watch(2, 1),
        watch(1, 2),
        watch(3, 3),
        watch(9, 1),
    )

    assert_rows(
        viewing.peak_viewers(site, log_df), [(1, 2, 2, at(2), 1), (2, 0, None, None, 0)]
    )


def test_watch_sessions_merge_repeats_skip_invalid_calls_and_clamp_negative_durations(
    spark,
):
    site = snapshot(
        spark, {"accounts": [account(1, watching_id=1)], "media": [media(1), media(2)]}
    )
    log_df = make_call_log(
        spark,
        watch(1, 1),
        watch(1, 99),
        watch(1, 1),
        watch(1, 2),
        watch(1, None, ts=at(0)),
        watch(1, 2),
    )

    expected = [
        (1, 1, 1, at(1), at(4), 3, 2),
        (4, 1, 2, at(4), at(0), 0, None),
        (6, 1, 2, at(6), None, None, None),
    ]
    assert_rows(viewing.watch_sessions(site, log_df), expected)


def test_search_converts_on_next_watch_call_within_300_seconds(spark):
    def make_search_call(user_id: int | None, text: str, second: int) -> dict:
        return call("search_media", user_id=user_id, text=text, ts=at(second))

    searches = [
        make_search_call(1, "Chess", 0),
        make_search_call(1, "chess", 300),
        make_search_call(1, "chess", -1),
        make_search_call(1, "chess", 301),
    ]
    non_converting_calls = [
        make_search_call(2, "go", 0),
        make_search_call(None, "go", 0),
        watch(2, None),
        watch(2, 1),
        watch(None, 1),
    ]
    log_df = make_call_log(
        spark, *searches, watch(1, 1, ts=at(300)), *non_converting_calls
    )

    assert_rows(
        viewing.search_to_watch(log_df),
        [("chess", 4, 1, 2, 150.0), ("go", 2, 1, 0, None)],
    )


def test_event_coverage_counts_overlaps_once_and_excludes_adjacent_broadcasts(spark):
    def make_event(id: int, begin: int, end: int, streamer_id: int = 1) -> dict:
        return {
            "id": id,
            "begin_at": at(begin),
            "end_at": at(end),
            "streamer_id": streamer_id,
            "category_id": 1,
        }

    broadcast_intervals = [
        (-200, -100),
        (-110, -70),
        (-80, -60),
        (-50, -50),
        (-30, -40),
        (0, 10),
    ]
    media_rows = [
        media(id, begin_at=at(begin), end_at=at(end))
        for id, (begin, end) in enumerate(broadcast_intervals)
    ]
    events = [
        make_event(1, -100, 0),
        make_event(2, -100, 1),
        make_event(3, -5, -5),
        make_event(4, -100, 0, streamer_id=2),
    ]
    site = snapshot(
        spark,
        {"media": [*media_rows, media(9, begin_at=at(-10))], "planned_events": events},
    )

    assert_rows(
        intervals.planned_event_coverage(site, at(0)),
        [(1, 1, 100, 3, 50), (4, 2, 100, 0, 0)],
    )


def test_chat_peak_picks_earliest_half_open_minute_and_excludes_adjacent_clips(spark):
    messages = [
        message(id, at(second), sender_id=id % 2)
        for id, second in enumerate([0, 59, 60, 200, 201])
    ]
    messages += [messages[4], message(8, None), message(9, at(0), media_id=2)]
    clips = [
        clip(1, -10, 0),
        clip(2, 60, 70),
        clip(3, 30, 20),
        clip(4, 59, 70, media_id=2),
    ]
    site = snapshot(
        spark,
        {"media": [media(1), media(2), media(3)], "messages": messages, "clips": clips},
    )

    assert_rows(
        intervals.chat_peak_moments(site),
        [(1, at(0), 2, 2, 5, False), (2, at(0), 1, 1, 1, True)],
    )


def test_clip_chat_activity_includes_begin_and_excludes_end(spark):
    messages = [
        message(id, at(second)) for id, second in enumerate([9, 10, 10, 19, 20])
    ]
    clips = [
        clip(1, 10, 20),
        clip(2, 19, 21),
        clip(3, 10, 10),
        clip(4, 20, 9),
        clip(5, 0, 99, media_id=2),
    ]
    site = snapshot(
        spark, {"messages": [*messages, messages[1], message(9, None)], "clips": clips}
    )

    expected_empty = [
        (3, 1, 0, None, None),
        (4, 1, 0, None, None),
        (5, 2, 0, None, None),
    ]
    assert_rows(
        intervals.clip_chat_activity(site),
        [(1, 1, 3, at(10), at(19)), (2, 1, 2, at(19), at(20)), *expected_empty],
    )


def test_home_feed_ranks_by_followed_streamer_then_friends_then_viewers_then_id(spark):
    live_media = [
        media(30, streamer_id=7, viewers=-1),
        media(29, category_id=2, viewers=None),
        media(28, viewers=5),
    ]
    tables = {
        "accounts": [
            account(1),
            account(2, watching_id=29),
            account(3, watching_id=29, status="invisible"),
        ],
        "media": [
            *live_media,
            *map(media, range(1, 10)),
            media(31, streamer_id=7, end_at=at(0)),
        ],
        "user_follows": [follow(1, 7)],
        "category_follows": [{"follower_id": 1, "category_id": 1}],
        "friendships": [friendship(1, 2), friendship(2, 1), friendship(3, 1)],
    }

    expected_top = [
        (1, 1, 30, True, True, 0, -1),
        (1, 2, 29, False, False, 1, 0),
        (1, 3, 28, False, True, 0, 5),
    ]
    expected_ties = [(1, id + 3, id, False, True, 0, 0) for id in range(1, 8)]
    assert_rows(feeds.home_feed(snapshot(spark, tables)), expected_top + expected_ties)
