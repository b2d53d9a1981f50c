"""Declarative schemas for the site's tables: columns, types, keys, limits, defaults and foreign keys.

Parquet enforces none of these constraints. Loading, validation and cascading deletes read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallylight.functions.columns import time_literal

LONG = LongType()
STRING = StringType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIME = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)

MAX_NAME_CHARS = 128
MAX_TEXT_BYTES = 255

# Sentinel default that resolves to the insert timestamp.
NOW = object()


class SchemaMismatchError(ValueError):
    """Raised when data does not have the expected tables, columns or types."""


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For array columns, limits apply to each element.

    `parent` is the table that the column references as a foreign key. Required columns behave as
    ON DELETE CASCADE, and optional columns as ON DELETE SET NULL.
    """

    name: str
    dtype: DataType
    required: bool = True
    default: object = None
    max_chars: int | None = None
    max_bytes: int | None = None
    choices: tuple[str, ...] = ()
    unique: bool = False
    parent: str | None = None

    @property
    def is_list(self) -> bool:
        return isinstance(self.dtype, ArrayType)

    def default_value(self, now: datetime | None = None) -> Column:
        """Return the column's default value for a row inserted at `now` (UTC).

        The current time is read on the driver so that a retried task writes the same value.
        """
        if self.default is NOW:
            return time_literal(
                now or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
            )
        return F.lit(self.default).cast(self.dtype)


@dataclass(frozen=True)
class Table:
    """A table schema and its primary key. `has_copies` means its export may contain exact duplicate rows."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    has_copies: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.dtype) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def row_key(self) -> Column:
        """Return the primary key as a colon-delimited string column."""
        return F.concat_ws(":", *[F.col(name).cast("string") for name in self.key])


_ID = Field("id", LONG)
_NAME = Field("name", STRING, max_chars=MAX_NAME_CHARS, unique=True)
_DESCRIPTION = Field("description", STRING, required=False, max_bytes=MAX_TEXT_BYTES)
_TAGS = Field("tags", STRING_ARRAY, required=False, max_chars=MAX_NAME_CHARS)
_TAG = Field("tag_name", STRING, max_chars=MAX_NAME_CHARS, parent="tags")
_VIEWS = Field("views", LONG, default=0)
_BEGIN_AT = Field("begin_at", TIME)
_FOLLOWER = Field("follower_id", LONG, parent="accounts")
_STREAMER = Field("streamer_id", LONG, parent="accounts")
_SENDER = Field("sender_id", LONG, parent="accounts")
_CATEGORY = Field("category_id", LONG, parent="categories")
_MEDIA = Field("media_id", LONG, parent="media")

EXPORT_TABLES = (
    Table(
        "accounts",
        (
            _ID,
            Field("username", STRING, max_chars=MAX_NAME_CHARS, unique=True),
            Field("email", STRING, max_chars=MAX_NAME_CHARS, unique=True),
            Field("password", STRING, max_chars=254),
            Field("biography", STRING, required=False, max_bytes=MAX_TEXT_BYTES),
            Field("profile_picture", BINARY, required=False, max_bytes=65_535),
            Field(
                "status",
                STRING,
                default="offline",
                choices=("online", "offline", "invisible"),
            ),
            _VIEWS,
            Field("followers", LONG, default=0),
            Field("streaming_id", LONG, required=False, parent="media"),
            Field("watching_id", LONG, required=False, parent="media"),
            Field("team_id", LONG, required=False, parent="teams"),
        ),
    ),
    Table(
        "media",
        (
            _ID,
            Field("file_id", STRING, max_chars=255),
            Field("title", STRING, max_chars=255),
            _BEGIN_AT,
            Field("end_at", TIME, required=False),
            Field("published", BOOLEAN, default=False),
            _VIEWS,
            Field("viewers", LONG, default=0),
            Field(
                "chat_mode", STRING, required=False, choices=("follow_only", "sub_only")
            ),
            Field("chat_mode_age", LONG, required=False),
            _STREAMER,
            _CATEGORY,
            _TAGS,
        ),
    ),
    Table("categories", (_ID, _NAME, _TAGS)),
    Table("teams", (_ID, _NAME, _DESCRIPTION)),
    Table(
        "planned_events",
        (
            _ID,
            _NAME,
            _DESCRIPTION,
            _BEGIN_AT,
            Field("end_at", TIME),
            _STREAMER,
            _CATEGORY,
        ),
    ),
    Table(
        "clips",
        (
            _ID,
            _BEGIN_AT,
            Field("end_at", TIME),
            _VIEWS,
            Field("create_at", TIME),
            Field("creator_id", LONG, parent="accounts"),
            _MEDIA,
        ),
    ),
    Table(
        "user_follows",
        (_FOLLOWER, _STREAMER, _BEGIN_AT),
        key=("follower_id", "streamer_id"),
        has_copies=True,
    ),
    Table(
        "category_follows",
        (_FOLLOWER, _CATEGORY),
        key=("follower_id", "category_id"),
        has_copies=True,
    ),
    Table(
        "friendships",
        (
            _SENDER,
            Field("receiver_id", LONG, parent="accounts"),
            Field("accepted", BOOLEAN, default=False),
        ),
        key=("sender_id", "receiver_id"),
        has_copies=True,
    ),
    Table(
        "subscriptions",
        (
            _FOLLOWER,
            _STREAMER,
            _BEGIN_AT,
            Field("tier", STRING, choices=("1", "2", "3")),
        ),
        key=("follower_id", "streamer_id"),
        has_copies=True,
    ),
    Table(
        "messages",
        (
            _ID,
            Field("text", STRING, max_bytes=MAX_TEXT_BYTES),
            Field("sent_at", TIME, default=NOW),
            _SENDER,
            _MEDIA,
        ),
        has_copies=True,
    ),
)

# The exports store tags as arrays. Loading normalizes them into a tag table and two junction tables.
TAG_TABLES = (
    Table("tags", (Field("name", STRING, max_chars=MAX_NAME_CHARS),), key=("name",)),
    Table("media_tags", (_MEDIA, _TAG), key=("media_id", "tag_name")),
    Table("category_tags", (_CATEGORY, _TAG), key=("category_id", "tag_name")),
)
TAG_LINKS = {"media": "media_tags", "categories": "category_tags"}

CALL_LOG = Table(
    "call_log",
    (
        Field("seq", LONG),
        Field("ts", TIME),
        Field("op", STRING),
        Field("user_id", LONG, required=False),
        Field("peer_id", LONG, required=False),
        Field("media_id", LONG, required=False),
        Field("category_id", LONG, required=False),
        Field("team_id", LONG, required=False),
        Field("text", STRING, required=False),
        Field("publish", BOOLEAN, required=False),
    ),
    key=("seq",),
    has_copies=True,
)

# Candidate follows to append. Each batch is accepted or rejected atomically.
FOLLOW_BATCHES = Table(
    "follow_batches",
    (_ID, Field("batch_id", LONG), _FOLLOWER, _STREAMER, _BEGIN_AT),
    has_copies=True,
)

SITE_TABLES = EXPORT_TABLES + TAG_TABLES
TABLES = {table.name: table for table in (*SITE_TABLES, CALL_LOG, FOLLOW_BATCHES)}
