"""Column expressions shared by many operators.

Timestamps use `timestamp_ntz`. These helpers never convert them to time-zone-aware timestamps, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def is_true(value: Column | str) -> Column:
    """Return whether `value` is true, treating null as false."""
    return _to_column(value).eqNullSafe(True)


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` precedes `start`."""
    return (_to_column(end) - _to_column(start)).cast("long")


def to_seconds(time: Column | str) -> Column:
    return seconds_between(time_literal(_EPOCH), time)


def from_seconds(seconds: Column | str) -> Column:
    return time_literal(_EPOCH) + F.expr("INTERVAL 1 SECOND") * _to_column(seconds)


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding towards negative infinity. The divisor must be positive."""
    value, divisor = _to_column(value), F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def search_case(text: Column | str) -> Column:
    """Lowercase text per character, mapping final sigma to regular sigma and dotted capital I to a single `i`."""
    return F.replace(
        F.lower(F.replace(text, F.lit("İ"), F.lit("i"))), F.lit("ς"), F.lit("σ")
    )


def normalize_tags(tags: Column | str = "tags") -> Column:
    """Return the distinct non-null tags, normalized with `search_case`. A null array is treated as empty."""
    non_null_tags = F.array_compact(F.coalesce(tags, F.array().cast("array<string>")))
    return F.array_distinct(F.transform(non_null_tags, search_case))
