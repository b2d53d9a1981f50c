"""Phrase counting by sorting pointers to word suffixes with a multikey quicksort (Bentley and Sedgewick, 1997).

Each partition holds suffixes with a common prefix and is split three ways around a pivot for the next word.
The equal partition holds every occurrence of a phrase one word longer, so its size is that phrase's count.
Partitions too small to contain a frequent phrase are pruned unsorted. Each step is vectorised across all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallylight.llm.buffers import lengths_to_offsets

_LESS, _EQUAL, _GREATER = range(3)


@dataclass(frozen=True)
class Phrases:
    """For each phrase, the position of its last word in one occurrence, its length in words and its count."""

    ends: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def frequent_prefixes(
    words: np.ndarray,
    is_last: np.ndarray,
    weights: np.ndarray,
    is_partial: np.ndarray,
    min_count: int,
) -> Iterator[Phrases]:
    """Yield each distinct prefix shared by suffixes with a total weight of at least `min_count`.

    `words` holds the concatenated suffixes, already truncated to the maximum depth, and `is_last` marks their ends.
    Each position carries its suffix's weight. Where `is_partial` is set, the phrase ending there may have more
    occurrences elsewhere, so it is emitted regardless of its local count.
    """
    pointers = np.flatnonzero(np.roll(is_last, 1))
    sizes = np.array([len(pointers)])
    depths = np.array([1])
    rng = np.random.default_rng(0)
    while len(pointers):
        n_parts, keys = len(sizes), words[pointers]
        candidates = lengths_to_offsets(sizes)[:-1] + rng.integers(
            sizes, size=(3, n_parts)
        )
        pivots = pointers[
            np.choose(np.argsort(keys[candidates], axis=0)[1], candidates)
        ]
        sides = np.sign(keys - np.repeat(words[pivots], sizes)) + 1
        part_ids = sides * n_parts + np.repeat(np.arange(n_parts), sizes)

        totals = np.bincount(part_ids, weights[pointers], 3 * n_parts)
        keep_mask = totals >= min_count
        keep_mask[part_ids[is_partial[pointers]]] = True
        matches = np.flatnonzero(keep_mask[n_parts : 2 * n_parts])
        yield Phrases(
            pivots[matches], depths[matches], totals[n_parts + matches].astype(np.int64)
        )

        # Suffixes equal to the pivot advance to their next word, unless they end here.
        is_active = keep_mask[part_ids] & ~((sides == _EQUAL) & is_last[pointers])
        order = np.concatenate(
            [
                np.flatnonzero(is_active & (sides == side))
                for side in (_LESS, _EQUAL, _GREATER)
            ]
        )
        pointers = (pointers + (sides == _EQUAL))[order]
        sizes = np.bincount(part_ids[order], minlength=3 * n_parts)
        sizes, depths = (
            sizes[sizes > 0],
            np.concatenate([depths, depths + 1, depths])[sizes > 0],
        )
