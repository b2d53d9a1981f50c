"""Column functions for arrays of spans. A span has a `kind`, a zero-based `start` and an exclusive `end`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
