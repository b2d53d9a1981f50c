"""Geometry for the Jaccard similarity join: pivot distances, Voronoi cells and windows, and the per-task recursion.

Jaccard distance is a metric, so given a set's distances to the pivots, the triangle inequality determines which
other cells may contain a set within the join radius (Jacox and Samet, 2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallylight.llm.buffers import lengths_to_offsets

PIVOTS = 16
# Values found in at least one in this many sets are stored in a bitmap. Rarer values use an inverted index.
COMMON_ONE_IN = 16
# Windows are widened by this tolerance, so rounding errors can only cause extra replication, never a missed pair.
_DISTANCE_TOLERANCE = 1e-9


class JaccardSpace:
    """An index of non-empty sets for vectorised Jaccard distances. Sets match at a similarity of `percent` or more."""

    def __init__(self, sets: pa.ListArray, percent: int):
        self.radius = 1 - percent / 100
        self._percent = percent
        self._sizes = np.diff(sets.offsets).astype(np.int64)
        values = sets.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)
        frequencies = np.bincount(values)

        is_common = frequencies >= max(2, len(sets) / COMMON_ONE_IN)
        columns = np.cumsum(is_common)
        common_mask = is_common[values]
        bitmap = np.zeros((len(sets), columns[-1] // 64 * 64 + 64), bool)
        bitmap[set_ids[common_mask], columns[values[common_mask]]] = True
        self._bits = np.packbits(bitmap, axis=1).view(np.uint64).T.copy()

        rare_indices = np.flatnonzero(((frequencies > 1) & ~is_common)[values])
        self._rare = self._holders = None
        if len(rare_indices):
            values = values[rare_indices]
            set_ids = set_ids[rare_indices]
            self._rare = pa.ListArray.from_arrays(
                np.searchsorted(set_ids, np.arange(len(sets) + 1)), values
            )
            self._holders = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(values)), set_ids[np.argsort(values)]
            )

    def measure(self, pivot: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's distance to the pivot, and a match mask computed with exact integer arithmetic."""
        intersection = np.zeros(len(self._sizes), np.int64)
        intersection[members] = np.bitwise_count(
            self._bits.take(members, 1) & self._bits[:, [pivot]]
        ).sum(axis=0)
        if self._rare is not None:
            np.add.at(
                intersection,
                self._holders.take(self._rare[pivot].values).values.to_numpy(),
                1,
            )
        intersection[pivot] = self._sizes[pivot]
        intersection = intersection[members]
        union = self._sizes[members] + self._sizes[pivot] - intersection
        return 1 - intersection / union, 100 * intersection >= self._percent * union

    def distances(self, pivots: list[int]) -> np.ndarray:
        """Return the distance matrix, with one row per pivot and one column per set."""
        return np.array(
            [self.measure(pivot, np.arange(len(self._sizes)))[0] for pivot in pivots]
        )


def merge_components(labels: np.ndarray, members: np.ndarray) -> None:
    """Merge the connected components of `members` in place under their smallest label. Labels are member indices."""
    is_merged = np.zeros(len(labels), bool)
    is_merged[labels[members]] = True
    labels[is_merged[labels]] = labels[members].min()


def partition(
    distances: np.ndarray, pivots: list[int], radius: float
) -> tuple[list[int], np.ndarray]:
    """Return the pivots selected as centres, and membership masks for each centre's cell and a final outer cell.

    `distances` has one row per pivot. Centres are far apart and central pivots are preferred, so a dense cluster
    stays in one cell. Each set is assigned to its nearest centre, or to the outer cell if none is within `2 * radius`.
    It is replicated to each earlier cell whose window contains it, and to the outer cell if it is near the boundary.
    Every matching pair therefore shares a cell, and an inner one unless either set is assigned to the outer cell.
    """
    cell_radius, centres = 2 * radius, []
    for i in np.argsort(distances[:, pivots].sum(axis=1), kind="stable"):
        if (distances[centres, pivots[i]] > cell_radius).all():
            centres.append(i)
    distances = distances[centres]
    nearest = distances.argmin(axis=0)
    min_dist = distances.min(axis=0)
    in_window = (
        distances
        <= np.minimum(min_dist + 2 * radius, cell_radius + radius) + _DISTANCE_TOLERANCE
    )
    inner = (
        in_window
        & (np.arange(len(centres))[:, None] <= nearest)
        & (min_dist <= cell_radius)
    )
    return [pivots[i] for i in centres], np.vstack(
        [inner, min_dist >= cell_radius - radius - _DISTANCE_TOLERANCE]
    )


def join_region(space: JaccardSpace, labels: np.ndarray) -> None:
    """Merge the `labels` of all matching sets in place by recursively partitioning the region into cells.

    Sets that already share a label need no comparison, so pivots are sampled at random from outside the largest
    component, and a cell is finished once it has a single component. Each pivot is compared with every set in its
    cell and then removed, so the recursion terminates even when partitioning does not shrink the cells.
    """
    stack = [np.random.default_rng(0).permutation(len(labels))]
    while stack:
        members = stack.pop()
        largest_component = np.bincount(labels[members]).argmax()
        pivots, distances = [], []
        for pivot in np.flatnonzero(labels[members] != largest_component):
            if len(pivots) == PIVOTS:
                break
            if labels[members[pivot]] != labels[largest_component]:
                pivot_distances, is_match = space.measure(members[pivot], members)
                merge_components(labels, members[is_match])
                pivots.append(pivot)
                distances.append(pivot_distances)
        else:
            continue

        _, cells = partition(np.array(distances), pivots, space.radius)
        cells[:, pivots] = False
        if (cells.sum(axis=1) ** 2).sum() > (len(members) - PIVOTS) ** 2:
            cells = cells.any(axis=0, keepdims=True)
        stack += [members[cell] for cell in cells if cell.sum() > 1]
