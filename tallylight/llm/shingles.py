"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylight.llm.buffers import (
    GOLDEN_RATIO,
    Texts,
    UInt64Reader,
    run_start_mask,
    expand_counts,
    mix64,
    lengths_to_offsets,
    word_slices,
)

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def shingle_sets(texts: Texts, shingle_size: int) -> pa.ListArray:
    """Return each text's distinct word shingle hashes, after lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than `shingle_size` words yields one shingle of all its words. A text with no words yields none.
    """
    lowercased = Texts.of(pc.ascii_lower(texts.to_arrow().view(pa.large_string())))
    starts, lengths, offsets = word_slices(lowercased, _IS_WORD_BYTE)
    n_words = np.diff(offsets)
    # Zero-pad after each text so that shingles do not cross text boundaries.
    hashes = np.insert(
        UInt64Reader(lowercased.data).hash(starts, lengths),
        np.repeat(offsets[1:], shingle_size),
        0,
    )
    combined = hashes[:-shingle_size].copy()
    for step in range(1, shingle_size):
        combined *= GOLDEN_RATIO
        combined += hashes[step : step - shingle_size]

    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    rows, positions = expand_counts(counts)
    shingles = mix64(
        combined[lengths_to_offsets(n_words + shingle_size)[rows] + positions]
    ).view(np.int64)
    bounds = lengths_to_offsets(counts)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles) | (positions == 0)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(distinct_mask)[bounds], shingles[distinct_mask]
    )


def to_numpy_sets(sets: pa.ListArray) -> list[np.ndarray]:
    values = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy().tolist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]
