"""Brute-force Python reference implementation of the bulk replay that processes one call at a time."""

from __future__ import annotations

from tests.support.rows import Tables

_PAIR_TABLES = ("user_follows", "category_follows", "friendships", "subscriptions")
_USER_COLUMNS = ("streamer_id", "follower_id", "sender_id", "receiver_id", "creator_id")


class SequentialSite:
    def __init__(self, tables: Tables):
        self.tables = {
            name: {
                tuple(row.values())[:2] if name in _PAIR_TABLES else row["id"]: dict(
                    row
                )
                for row in rows
            }
            for name, rows in tables.items()
            if name != "call_log"
        }
        self.accounts, self.media = self.tables["accounts"], self.tables["media"]
        self.follows = self.tables["user_follows"]
        for rows, counter_col in (
            (self.accounts, "followers"),
            (self.media, "viewers"),
        ):
            for row in rows.values():
                row[counter_col] = row[counter_col] or 0
        self.last_message_id = max([0, *self.tables["messages"]])
        self.rejected: list[tuple] = []
        self.answers: list[tuple] = []

    def replay(self, call_log: list[dict], ops: tuple[str, ...]) -> SequentialSite:
        for seq, call in sorted({call["seq"]: call for call in call_log}.items()):
            if call["op"] in ops and (reason := getattr(self, call["op"])(**call)):
                self.rejected.append((seq, call["op"], reason))
        return self

    def watch(self, user_id, media_id, **_):
        if user_id not in self.accounts:
            return None
        if media_id is not None and media_id not in self.media:
            return "unknown_media"
        for watched_id, delta in (
            (self.accounts[user_id]["watching_id"], -1),
            (media_id, 1),
        ):
            if watched_id in self.media:
                self.media[watched_id]["viewers"] += delta
        self.accounts[user_id]["watching_id"] = media_id
        return None

    def end_live(self, media_id, publish, ts, **_):
        if media_id not in self.media:
            return None
        if publish is None:
            return "invalid_row"
        self.media[media_id].update(end_at=ts, published=publish)
        for user_id, user in self.accounts.items():
            if user["watching_id"] == media_id:
                self.watch(user_id, None)
        return None

    def follow(self, user_id, peer_id, ts, **_):
        if not {user_id, peer_id} <= self.accounts.keys():
            return "invalid_row"
        if (user_id, peer_id) in self.follows:
            return "exists"
        self.follows[user_id, peer_id] = {
            "follower_id": user_id,
            "streamer_id": peer_id,
            "begin_at": ts,
        }
        self.accounts[peer_id]["followers"] += 1
        return None

    def unfollow(self, user_id, peer_id, **_):
        if self.follows.pop((user_id, peer_id), None) and peer_id in self.accounts:
            self.accounts[peer_id]["followers"] -= 1

    def friend_request(self, user_id, peer_id, **_):
        friendships = self.tables["friendships"]
        if not {user_id, peer_id} <= self.accounts.keys():
            return "invalid_row"
        if {(user_id, peer_id), (peer_id, user_id)} & friendships.keys():
            return "exists"
        friendships[user_id, peer_id] = {
            "sender_id": user_id,
            "receiver_id": peer_id,
            "accepted": False,
        }
        return None

    def _chat_refusal(self, user_id, media_row, ts):
        if media_row["end_at"]:
            return "ended"
        if media_row["chat_mode"] is None:
            return None
        is_follow_only = media_row["chat_mode"] == "follow_only"
        relationships = self.follows if is_follow_only else self.tables["subscriptions"]
        begin_at = relationships.get((user_id, media_row["streamer_id"]), {}).get(
            "begin_at"
        )
        if begin_at is None:
            return "not_follower" if is_follow_only else "not_subscriber"
        too_recent = (
            media_row["chat_mode_age"] is not None
            and (ts - begin_at).total_seconds() < media_row["chat_mode_age"]
        )
        return "too_recent" if too_recent else None

    def post_message(self, user_id, media_id, text, ts, **_):
        if len(text or "") > 128:
            return "text_too_long"
        if media_id not in self.media:
            return "unknown_media"
        if rejection_reason := self._chat_refusal(user_id, self.media[media_id], ts):
            return rejection_reason
        if text is None or len(text.encode()) > 255 or user_id not in self.accounts:
            return "invalid_row"
        self.last_message_id += 1
        message = {
            "id": self.last_message_id,
            "text": text,
            "sent_at": ts,
            "sender_id": user_id,
            "media_id": media_id,
        }
        self.tables["messages"][self.last_message_id] = message
        return None

    def category_viewers(self, seq, op, category_id, **_):
        counts = [
            row["viewers"]
            for row in self.media.values()
            if row["category_id"] == category_id
        ]
        self.answers.append(
            (
                seq,
                op,
                (
                    [sum(counts)]
                    if counts and category_id in self.tables["categories"]
                    else []
                ),
            )
        )

    def _is_seen_watching(self, user_id):
        user = self.accounts.get(user_id)
        media_row = (
            user and user["status"] == "online" and self.media.get(user["watching_id"])
        )
        return (
            media_row
            and media_row["streamer_id"] in self.accounts
            and media_row["category_id"] in self.tables["categories"]
        )

    def friends_watching(self, seq, op, user_id, **_):
        pairs = [
            pair
            for pair, row in self.tables["friendships"].items()
            if user_id in pair and row["accepted"]
        ]
        friend_ids = {
            receiver if sender == user_id else sender for sender, receiver in pairs
        }
        self.answers.append(
            (seq, op, sorted(filter(self._is_seen_watching, friend_ids)))
        )

    def top_followed_live(self, seq, op, user_id, **_):
        live_media = [
            row
            for row in self.media.values()
            if row["end_at"] is None and row["streamer_id"] in self.accounts
        ]
        ranked = sorted(
            (-row["viewers"], row["id"])
            for row in live_media
            if (user_id, row["streamer_id"]) in self.follows
        )
        self.answers.append((seq, op, [id for _, id in ranked[:10]]))

    def _delete(self, table_name, id, cascade_columns, set_null_columns=()):
        if self.tables[table_name].pop(id, None) is None:
            return
        for child_table, rows in self.tables.items():
            for key in [
                key
                for key, row in rows.items()
                if any(row.get(column) == id for column in cascade_columns)
            ]:
                if child_table == "media":
                    self.delete_media(key)
                else:
                    del rows[key]
        for user in self.accounts.values():
            user.update(
                {column: None for column in set_null_columns if user[column] == id}
            )

    def delete_user(self, user_id, **_):
        self._delete("accounts", user_id, _USER_COLUMNS)

    def delete_media(self, media_id, **_):
        self._delete("media", media_id, ["media_id"], ["streaming_id", "watching_id"])

    def delete_category(self, category_id, **_):
        self._delete("categories", category_id, ["category_id"])

    def delete_team(self, team_id, **_):
        self._delete("teams", team_id, [], ["team_id"])

    def delete_tag(self, text, **_):
        for row in (*self.media.values(), *self.tables["categories"].values()):
            normalized_tags = {
                tag.lower() for tag in row["tags"] or [] if tag is not None
            }
            if text is not None and text.lower() in normalized_tags:
                row["tags"] = sorted(normalized_tags - {text.lower()})
