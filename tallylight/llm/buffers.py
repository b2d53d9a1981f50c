"""A contiguous byte buffer for batches of texts, and array utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored contiguously: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> Texts:
        return Texts.of(self.to_arrow().take(indices))

    def distinct(self) -> tuple[Texts, np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def chunks(self, max_bytes: int) -> Iterator[Texts]:
        """Yield chunks of at most `max_bytes` without splitting strings. A longer string gets its own chunk."""
        start = 0
        while start < len(self):
            end = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1,
            )
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    offsets = np.zeros(
        len(lengths) + 1, np.uint64 if lengths.dtype == np.uint64 else np.int64
    )
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, position) index arrays covering positions 0 to `counts[row] - 1` of every row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - lengths_to_offsets(counts)[rows]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class UInt64Reader:
    """Vectorised reader of little-endian integers of up to eight bytes at arbitrary byte offsets."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        self._eights = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))

    def read(self, starts: np.ndarray, lengths: np.ndarray | int = 8) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTES.take(lengths, mode="clip")

    def hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full length of each slice."""

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                self.read(starts, remaining) + remaining.view(np.uint64) * GOLDEN_RATIO
            )

        hashes = hash_block(starts, lengths)
        long_rows = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_rows] - 1) >> 3
        rows, block_indices = expand_counts(extra_blocks)
        rows = long_rows[rows]
        offsets = 8 * block_indices + 8
        hashes[long_rows] += segment_sums(
            hash_block(starts[rows] + offsets, lengths[rows] - offsets),
            lengths_to_offsets(extra_blocks),
        )
        return hashes


def word_slices(
    texts: Texts, word_byte_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, lengths and per-text offsets. A word is a run of bytes flagged in `word_byte_table`."""
    is_word_byte = word_byte_table.take(texts.data)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    last_positions = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return starts, last_positions - starts + 1, np.searchsorted(starts, texts.offsets)
