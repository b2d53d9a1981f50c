"""Generate random synthetic site data that is small and dense enough to exercise interactions between all rules.

The data includes nulls in every nullable column, duplicate rows, dangling and negative ids, ties,
reversed intervals, values at and above each limit, and skew: a third of all foreign keys reference id 1.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallylight.schema import TABLES
from tests.support.rows import Tables, at, fill_missing_columns

USERS, MEDIA, CATEGORIES, TEAMS = 40, 60, 6, 5

_TAGS = [
    "wow",
    "WOW",
    "Über",
    "über",
    "",
    " wow",
    "50%",
    "a_b",
    None,
    "t" * 128,
    "T" * 129,
    "猫",
    "😀",
]
_TITLES = [
    "Wow, what a run",
    "a_b",
    "axb",
    "50% off",
    "sale 50%",
    "a\\b",
    "ÜBER\nalles",
    "",
    "(x+y)*",
    "😀猫😀",
]
_SEARCH_TERMS = [
    "wow",
    "WOW",
    "wo",
    "a_b",
    "a\\_b",
    "a\\\\b",
    "50%",
    "50\\",
    "%",
    "",
    "_",
    "über%alles",
    "r_a",
    "(x+y)*",
]
_MESSAGE_TEXTS = [
    "gg",
    "GG  wp",
    "it's \\n (fine),;",
    "NULL",
    "",
    "a\tb\r\nc",
    "x" * 128,
    "x" * 129,
    "猫" * 85,
    "猫" * 86,
]
_OP_WEIGHTS = {
    "watch": 200,
    "post_message": 250,
    "follow": 130,
    "unfollow": 70,
    "friend_request": 70,
    "search_media": 60,
    "end_live": 10,
    "category_viewers": 10,
    "friends_watching": 15,
    "top_followed_live": 15,
    "delete_user": 6,
    "delete_media": 4,
    "delete_category": 1,
    "delete_team": 2,
    "delete_tag": 3,
    "WATCH": 3,
}
# Daylight saving time starts in New York, so this local hour does not exist there.
_DST_TRANSITION = datetime(2024, 3, 10, 2)


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random() < null_probability else value

    def pick(self, *values):
        return self.maybe(self.choice(values))

    def pointer(self, count: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(-2, count + 1)

    def moment(self) -> datetime | None:
        base_time = self.choice(
            [
                at(0),
                at(0),
                at(0),
                _DST_TRANSITION,
                datetime(2024, 5, 1),
                datetime(1970, 1, 1),
            ]
        )
        return self.maybe(
            base_time
            + timedelta(seconds=30 * self.randint(-30, 20) + self.choice([0, 0, 0, 1]))
        )

    def name(self, id: int) -> str | None:
        return self.pick(
            *[f"name{id}"] * 12, f"NAME{id - 1}", "Émile", "émile", "n" * 128, "n" * 129
        )

    def note(self) -> str | None:
        return self.pick(*[None, "hi"] * 5, "猫" * 85, "猫" * 86)

    def tags(self) -> list | None:
        return self.maybe(self.choices(_TAGS, k=self.randint(0, 4)))

    def rows(self, table_name: str, count: int, make_row) -> list[dict]:
        """Generate rows with unique keys, then add exact duplicates if the export allows them."""
        table = TABLES[table_name]
        generated_rows = (
            fill_missing_columns(table_name, make_row(id)) for id in range(-1, count)
        )
        rows = list(
            {
                tuple(row[column] for column in table.key): row
                for row in generated_rows
            }.values()
        )
        if table.has_copies:
            rows += self.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        self.shuffle(rows)
        return rows


def _generate_call(rng: _RandomDataGenerator, index: int) -> dict:
    op = rng.choices(list(_OP_WEIGHTS), list(_OP_WEIGHTS.values()))[0]
    # Sample ids uniformly for deletes and end_live so that the hot user and stream usually stay active.
    random_id = (
        (lambda count: rng.randint(0, count + 1))
        if op.startswith(("delete", "end"))
        else rng.pointer
    )
    texts = {
        "search_media": [*_SEARCH_TERMS, "_猫_", "猫", "t" * 128, "T" * 129],
        "delete_tag": _TAGS,
    }.get(op, _MESSAGE_TEXTS)
    return {
        "seq": 7 * index - 100,
        "ts": at(
            index // 300 * 86_400
            + index % 300 * 30
            + rng.choice([0, 0, 0, 1, -300, -3_600, 3_601])
        ),
        "op": op,
        "user_id": rng.maybe(random_id(USERS)),
        "peer_id": rng.maybe(random_id(USERS)),
        "media_id": rng.maybe(random_id(MEDIA // 2)),
        "category_id": rng.maybe(random_id(CATEGORIES)),
        "team_id": rng.maybe(random_id(TEAMS)),
        "text": rng.pick(*texts),
        "publish": rng.pick(True, False),
    }


def generate_messy_site(seed: int) -> Tables:
    rng = _RandomDataGenerator(seed)
    pick = rng.pick
    random_fk = rng.pointer
    random_ts = rng.moment

    def make_follow(_: int) -> dict:
        return {
            "follower_id": random_fk(USERS),
            "streamer_id": random_fk(USERS),
            "begin_at": random_ts(),
        }

    def make_base_row(id: int) -> dict:
        return {
            "id": id,
            "begin_at": random_ts(),
            "streamer_id": random_fk(USERS),
            "category_id": random_fk(CATEGORIES),
        }

    def make_account(id: int) -> dict:
        return {
            "id": id,
            "username": rng.name(id),
            "email": rng.name(id),
            "password": pick(*["p"] * 10, "p" * 254, "p" * 255),
            "biography": rng.note(),
            "profile_picture": pick(
                *[None] * 10, b"", b"\0" * 65_535, b"\xff" * 65_536
            ),
            "status": pick(*["online"] * 6, "offline", "invisible", "Online"),
            "views": pick(0, 7),
            "followers": pick(-1, 0, 3),
            "streaming_id": rng.maybe(random_fk(MEDIA), 0.5),
            "watching_id": rng.maybe(random_fk(MEDIA), 0.2),
            "team_id": rng.maybe(random_fk(TEAMS), 0.4),
        }

    def make_media(id: int) -> dict:
        row = make_base_row(id) | {
            "file_id": pick(*["f"] * 10, "f" * 256),
            "title": pick(*_TITLES, "é" * 255, "é" * 256),
            "end_at": rng.maybe(random_ts(), 0.65),
            "published": pick(True, False),
            "views": pick(-3, 0, 10, 500),
            "viewers": pick(-2, 0, 0, 1, 5, 5),
            "chat_mode": pick(None, "follow_only", "follow_only", "sub_only", "emotes"),
            "chat_mode_age": pick(None, -60, 0, 60, 900),
            "tags": rng.tags(),
        }
        hot_key_overrides = {
            "streamer_id": 1,
            "end_at": None,
            "chat_mode": "follow_only",
            "chat_mode_age": 60,
        }
        return row | hot_key_overrides if id == 1 else row

    def make_event(id: int) -> dict:
        return make_base_row(id) | {
            "name": rng.name(id),
            "description": rng.note(),
            "end_at": random_ts(),
        }

    def make_clip(id: int) -> dict:
        times = {
            "begin_at": random_ts(),
            "end_at": random_ts(),
            "create_at": random_ts(),
        }
        return {
            "id": id,
            **times,
            "views": pick(0, 1, 9),
            "creator_id": random_fk(USERS),
            "media_id": random_fk(MEDIA),
        }

    def make_message(id: int) -> dict:
        foreign_keys = {"sender_id": random_fk(USERS), "media_id": random_fk(MEDIA)}
        return {
            "id": 3 * id,
            "text": pick(*_MESSAGE_TEXTS),
            "sent_at": random_ts(),
            **foreign_keys,
        }

    def make_friendship(_: int) -> dict:
        return {
            "sender_id": random_fk(USERS),
            "receiver_id": random_fk(USERS),
            "accepted": pick(True, True, True, False),
        }

    table_specs = {
        "accounts": (USERS, make_account),
        "media": (MEDIA, make_media),
        "categories": (
            CATEGORIES,
            lambda id: {"id": id, "name": rng.name(id), "tags": rng.tags()},
        ),
        "teams": (
            TEAMS,
            lambda id: {"id": id, "name": rng.name(id), "description": rng.note()},
        ),
        "planned_events": (120, make_event),
        "clips": (120, make_clip),
        "user_follows": (400, make_follow),
        "category_follows": (
            70,
            lambda _: {
                "follower_id": random_fk(USERS),
                "category_id": random_fk(CATEGORIES),
            },
        ),
        "friendships": (160, make_friendship),
        "subscriptions": (
            200,
            lambda id: make_follow(id) | {"tier": pick("1", "2", "3", "4")},
        ),
        "messages": (500, make_message),
        "call_log": (900, lambda index: _generate_call(rng, index)),
    }
    return {
        name: rng.rows(name, count, make_row)
        for name, (count, make_row) in table_specs.items()
    }
