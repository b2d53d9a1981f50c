"""Batch and streaming Spark jobs for live-video platform data."""

from tallylight.session import build_session
from tallylight.snapshot import Change, Snapshot
from tallylight.sources.exports import read_exports, scan_table
from tallylight.sources.store import TableStore

__all__ = [
    "Change",
    "Snapshot",
    "TableStore",
    "build_session",
    "read_exports",
    "scan_table",
]
