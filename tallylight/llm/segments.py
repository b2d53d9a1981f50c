"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings, as in winnowing (Schleimer, Wilkerson and
Aiken, 2003). It depends only on the window's bytes, and adjacent windows usually share it. A segment is
a run of windows with the same anchor, so every window of a text belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tallylight.llm.buffers import (
    GOLDEN_RATIO,
    Texts,
    run_start_mask,
    expand_counts,
    mix64,
    lengths_to_offsets,
)

BLOCK_BYTES = 1 << 16

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


class Segments(NamedTuple):
    """Segment locations and keys. Only a `periodic` segment can contain the same window twice."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    periodic: np.ndarray


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = int(GOLDEN_RATIO), pow(int(GOLDEN_RATIO), -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _anchors(data: np.ndarray, window: int, anchor_length: int) -> np.ndarray:
    powers, inverses = _powers(BLOCK_BYTES + window)
    prefix_sums = lengths_to_offsets(_BYTE_HASHES.take(data) * powers[: len(data)])
    min_hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
    min_hashes *= inverses[: len(min_hashes)]
    n_covered = 1
    hashes_per_window = window - anchor_length + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes


def _segment_block(block: Texts, window: int, anchor_length: int) -> Segments:
    anchors = _anchors(block.data, window, anchor_length)
    text_bounds = np.concatenate([block.offsets, block.offsets - window + 1]).clip(
        0, len(anchors)
    )
    bounds = np.union1d(np.flatnonzero(run_start_mask(anchors)), text_bounds)
    rows = np.searchsorted(block.offsets, bounds[:-1], "right") - 1
    is_within_text = bounds[:-1] + window <= block.offsets[rows + 1]

    # Only periodic text keeps the same anchor for longer than one substring stays in the window. Split such runs.
    max_windows = window - anchor_length + 1
    run_indices, split_indices = expand_counts(
        -(-np.diff(bounds) // max_windows) * is_within_text
    )
    starts = bounds[run_indices] + split_indices * max_windows
    rows = rows[run_indices]
    ends = np.minimum(starts + max_windows, bounds[run_indices + 1]) + window - 1
    contents = list(
        map(
            block.data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
    )
    digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64, len(starts))
    # Every window in a segment contains the end of the first window, so those bytes repeat if two windows are equal.
    periodic = np.array(
        [
            content[max_windows - 1 : window] in content[max_windows:]
            for content in contents
        ],
        np.int64,
    )
    return Segments(
        rows,
        starts - block.offsets[rows],
        ends - starts,
        anchors[starts],
        digests,
        periodic,
    )


def iter_segments(texts: Texts, window: int, anchor_length: int) -> Iterator[Segments]:
    """Yield the segments of all texts, one block at a time. Memory use does not grow with text length."""
    row_offset = 0
    for chunk in texts.chunks(BLOCK_BYTES):
        for block_start in range(0, len(chunk.data) - window + 1, BLOCK_BYTES):
            data = chunk.data[block_start : block_start + BLOCK_BYTES + window - 1]
            segments = _segment_block(
                Texts(data, (chunk.offsets - block_start).clip(0, len(data))),
                window,
                anchor_length,
            )
            yield segments._replace(
                rows=segments.rows + row_offset, starts=segments.starts + block_start
            )
        row_offset += len(chunk)
