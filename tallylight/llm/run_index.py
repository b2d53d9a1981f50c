"""Run-length Burrows-Wheeler transform (BWT) index for one shard, and matching statistics for its texts.

The index stores one entry per run of equal symbols in the BWT, so a repetitive shard yields a small index,
and extra copies of a text only lengthen its runs (Gagie, Navarro and Prezza, 2020). It uses only the suffix
array samples at the two ends of each run. Texts are streamed through it from right to left: within a run,
the match lengths with the adjacent rows grow by one byte, and at a run boundary they are reset to the
longest common prefix (LCP) of the samples on either side of that boundary (Boucher et al., 2021).
"""

from __future__ import annotations

import numpy as np

from tallylight.llm.buffers import (
    Texts,
    UInt64Reader,
    run_start_mask,
    lengths_to_offsets,
)

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive symbols by prefix doubling. Each round sorts only suffixes still tied."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard may have {MAX_SYMBOLS} symbols, not {size}")
    index_bits = size.bit_length()
    symbol_bits = int(symbols.max()).bit_length()
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    ranks = np.zeros(size + 1, np.int32)
    rows = np.arange(1, size + 1, dtype=np.int32)
    positions = np.arange(size)
    while len(rows):
        keys <<= index_bits
        keys |= positions
        keys.sort()
        positions = keys & (1 << index_bits) - 1
        is_group_start = run_start_mask(keys >> index_bits)
        ranks[positions] = groups = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, positions = rows[tied], positions[tied]
        keys = groups[tied].astype(np.int64) << index_bits | ranks.take(
            positions + prefix_length, mode="clip"
        )
        prefix_length *= 2

    order = np.empty(size, np.int64)
    order[ranks[:-1] - 1] = np.arange(size)
    return order


def _common_prefix_lengths(
    reader: UInt64Reader, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length in bytes for each pair of offsets, capped at its limit."""

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = reader.read(left) ^ reader.read(right)
        return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3

    lengths = count_matching_bytes(left, right).astype(np.int32)
    active = np.flatnonzero((lengths == 8) & (limits > 8))
    offset = 8
    while len(active):
        n_matched = count_matching_bytes(left[active] + offset, right[active] + offset)
        lengths[active] += n_matched
        offset += 8
        active = active[(n_matched == 8) & (limits[active] > offset)]
    return np.minimum(lengths, limits)


class _RunBitVector:
    """Bit vector marking the first row of each run, with cumulative popcounts for constant-time rank queries."""

    def __init__(self, run_starts: np.ndarray, n_rows: int):
        is_run_start = np.zeros(n_rows + -n_rows % 64, bool)
        is_run_start[run_starts] = True
        self._words = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words)) - 1

    def run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] << (~rows & 63).view(np.uint64)
        )


class RunLengthIndex:
    """Run-length BWT index over a collection with `copies[i]` copies of text `i`, each followed by a sentinel."""

    def __init__(self, texts: Texts, copies: np.ndarray):
        self._lengths = texts.lengths
        self._ends = lengths_to_offsets(texts.lengths + 1)[1:] - 1
        data = np.insert(texts.data, texts.offsets[1:], 0)
        symbols = (
            (np.cumsum(np.bincount(data, minlength=256) > 0) + 1)
            .astype(np.uint16)
            .take(data)
        )
        symbols[self._ends] = 1
        suffixes = suffix_array(symbols)

        # Copies of a suffix occupy adjacent rows.
        suffix_rows = lengths_to_offsets(
            np.repeat(copies.astype(np.uint8), self._lengths + 1).take(suffixes)
        )
        self._end_rows = suffix_rows[np.argsort(suffixes[: len(texts)])]
        prev_positions = suffixes - 1
        bwt = symbols.take(prev_positions)
        bounds = np.append(np.flatnonzero(run_start_mask(bwt)), len(bwt))
        run_rows = suffix_rows[bounds]
        self._finder = _RunBitVector(run_rows[:-1], run_rows[-1])

        # The LF mapping sends the runs, sorted by symbol, to consecutive rows.
        by_symbol = np.argsort(bwt[bounds[:-1]], kind="stable")
        heads = prev_positions[bounds[:-1]][by_symbol][1:]
        tails = prev_positions[bounds[1:] - 1][by_symbol][:-1]
        limits = (
            np.repeat(self._ends, self._lengths + 1) - np.arange(len(data))
        ).astype(np.int32)
        boundary_lcps = np.pad(
            _common_prefix_lengths(
                UInt64Reader(data),
                heads,
                tails,
                np.minimum(limits[heads], limits[tails]),
            ),
            1,
        )
        run_ranks = np.empty_like(by_symbol)
        run_ranks[by_symbol] = np.arange(len(run_ranks))
        lf_shifts = (
            lengths_to_offsets(np.diff(run_rows)[by_symbol])[run_ranks] - run_rows[:-1]
        )
        columns = (
            run_rows[:-1],
            run_rows[1:] - 1,
            lf_shifts,
            boundary_lcps[:-1][run_ranks],
            boundary_lcps[1:][run_ranks],
        )
        self._runs = np.stack(columns, axis=1, dtype=np.int32)

    @property
    def n_runs(self) -> int:
        return len(self._runs)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere."""
        longest_first = np.argsort(-self._lengths)
        rows = self._end_rows[longest_first]
        positions = np.cumsum(self._lengths)[longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.empty(self._lengths.sum(), np.int32)
        for n_active in len(rows) - np.cumsum(np.bincount(self._lengths))[:-1]:
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            first_row, last_row, lf_shift, head_lcp, tail_lcp = self._runs.take(
                self._finder.run_of(rows), axis=0
            ).T
            lcp_above = np.where(rows == first_row, head_lcp, lcp_above[:n_active] + 1)
            lcp_below = np.where(rows == last_row, tail_lcp, lcp_below[:n_active] + 1)
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
            rows = rows + lf_shift
        return match_lengths
