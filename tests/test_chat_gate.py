"""Boundary tests for each chat message validation rule. All messages are synthetic."""

from __future__ import annotations

import pytest

from tallylight.operators import chat, replay
from tests.support.compare import collect_as_dict
from tests.support.rows import account, at, call, follow, make_call_log, media, snapshot

HOST = 1
FOLLOWER = 2
SUBSCRIBER = 3
STRANGER = 4
UNKNOWN = 99
OPEN = 1
FOR_FOLLOWERS = 2
FOR_SUBSCRIBERS = 3
ENDED = 4

CASES = {
    "open chat ignores its age": (STRANGER, OPEN, "hi", 0, "ok"),
    "empty text": (STRANGER, OPEN, "", 0, "ok"),
    "128 characters": (STRANGER, OPEN, "x" * 128, 0, "ok"),
    "129 characters come before all else": (
        UNKNOWN,
        UNKNOWN,
        "x" * 129,
        0,
        "text_too_long",
    ),
    "255 bytes": (STRANGER, OPEN, "猫" * 85, 0, "ok"),
    "256 bytes": (STRANGER, OPEN, "猫" * 85 + "x", 0, "invalid_row"),
    "null text": (STRANGER, OPEN, None, 0, "invalid_row"),
    "unknown sender": (UNKNOWN, OPEN, "hi", 0, "invalid_row"),
    "unknown sender at a closed door": (
        UNKNOWN,
        FOR_FOLLOWERS,
        "hi",
        0,
        "not_follower",
    ),
    "unknown media": (FOLLOWER, UNKNOWN, "hi", 0, "unknown_media"),
    "null media": (FOLLOWER, None, "hi", 0, "unknown_media"),
    "ended media": (FOLLOWER, ENDED, "hi", 0, "ended"),
    "one second too early": (FOLLOWER, FOR_FOLLOWERS, "hi", 119, "too_recent"),
    "exactly old enough": (FOLLOWER, FOR_FOLLOWERS, "hi", 120, "ok"),
    "the streamer is not exempt": (HOST, FOR_FOLLOWERS, "hi", 500, "not_follower"),
    "a subscriber is no follower": (
        SUBSCRIBER,
        FOR_FOLLOWERS,
        "hi",
        500,
        "not_follower",
    ),
    "a follower is no subscriber": (
        FOLLOWER,
        FOR_SUBSCRIBERS,
        "hi",
        500,
        "not_subscriber",
    ),
    "a subscriber of any tier": (SUBSCRIBER, FOR_SUBSCRIBERS, "hi", 0, "ok"),
}


@pytest.fixture(scope="module")
def site(spark):
    return snapshot(
        spark,
        {
            "accounts": [account(id) for id in (HOST, FOLLOWER, SUBSCRIBER, STRANGER)],
            "media": [
                media(OPEN, chat_mode_age=10**9),
                media(FOR_FOLLOWERS, chat_mode="follow_only", chat_mode_age=120),
                media(FOR_SUBSCRIBERS, chat_mode="sub_only"),
                media(ENDED, end_at=at(0)),
            ],
            "user_follows": [follow(FOLLOWER, HOST, at(0))],
            "subscriptions": [follow(SUBSCRIBER, HOST, at(0), tier=None)],
        },
    )


@pytest.fixture(scope="module")
def reasons(spark, site):
    calls = [
        call(
            "post_message",
            user_id=user_id,
            media_id=media_id,
            text=text,
            ts=at(seconds),
        )
        for user_id, media_id, text, seconds, _ in CASES.values()
    ]
    reason_by_seq = collect_as_dict(
        chat.post_messages(site, make_call_log(spark, *calls)).report, "seq", "reason"
    )
    return {name: reason_by_seq[seq] for seq, name in enumerate(CASES, 1)}


@pytest.mark.parametrize("case", CASES)
def test_post_messages_reports_expected_reason(reasons, case):
    assert reasons[case] == CASES[case][-1]


def test_follow_age_resets_on_refollow_but_not_on_duplicate_follow(spark, site):
    def post_call(seconds: int) -> dict:
        return call(
            "post_message",
            user_id=FOLLOWER,
            media_id=FOR_FOLLOWERS,
            text="hi",
            ts=at(seconds),
        )

    def follow_call(op: str, seconds: int) -> dict:
        return call(op, user_id=FOLLOWER, peer_id=HOST, ts=at(seconds))

    end_call = call("end_live", media_id=FOR_FOLLOWERS, publish=False)
    calls = [
        follow_call("follow", 200),
        post_call(201),
        follow_call("unfollow", 202),
        post_call(203),
        follow_call("follow", 300),
        post_call(419),
        post_call(420),
    ]

    reason_by_seq = collect_as_dict(
        replay.chat_verdicts(
            site, make_call_log(spark, *calls, end_call, post_call(421))
        ),
        "seq",
        "reason",
    )

    assert reason_by_seq == {
        2: "ok",
        4: "not_follower",
        6: "too_recent",
        7: "ok",
        9: "ended",
    }
