"""Exact Jaccard similarity self-join of sets within each region (based on Silva and Reed, 2012).

Pivots partition the sets into Voronoi cells, sets near a boundary are replicated to the adjacent cell, and the cells
are split recursively. Regions that fit in one task are batched together and split locally. A larger region is split
across the cluster, and its cells become the next iteration's regions.

A very large group of near-duplicates cannot be split that way, but does not need to be. Each task also joins the
slice it is splitting, which connects most of the group to its pivot. Two such members need no comparison, nor do two
that are only in a cell as replicas. The remaining members are flagged `open`. Once splitting stops reducing the work,
they are compared with their whole cell, in tiles of bounded size. The edges form spanning forests, never all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import top_k, union_all
from tallylight.llm.buffers import run_start_mask, lengths_to_offsets
from tallylight.llm.corpus import store, materialize_with_metrics
from tallylight.llm.voronoi import PIVOTS, JaccardSpace, join_region, partition
from tallylight.llm.workers import Batches, map_groups

# Per-row overhead: a set's weight is its shingle count plus this value.
ROW_WEIGHT = 16
# A cell is split again only if its remaining comparisons are at most this fraction of its parent region's.
SHRINKAGE = 0.7
# A set is replicated once per slice, so beyond FEW_SLICES the slices get larger rather than more numerous,
# up to SLICE_GROWTH times the normal task load.
FEW_SLICES, SLICE_GROWTH = 8, 8


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "region"), n_buckets)


def _label_components(space: JaccardSpace, nodes: np.ndarray) -> np.ndarray:
    """Label each set with the index of the first set connected to it by similarity or by equal `nodes` values."""
    _, first_indices, inverse = np.unique(nodes, return_index=True, return_inverse=True)
    labels = first_indices[inverse]
    join_region(space, labels)
    return labels


def _split_regions(members: DataFrame, percent: int, task_load: int) -> DataFrame:
    """Split each region into cells and return their members. Rows with a null region are `doc_id` to `node` edges."""
    pivots = top_k(members, ["region"], [F.xxhash64("region", "doc_id")], PIVOTS)
    n_slices = F.ceil(F.col("load") / task_load)
    sliced = members.withColumn("slice", _hash_bucket(n_slices)).unionByName(
        pivots.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1))),
        allowMissingColumns=True,
    )

    def split_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.sort_by("place")
        space = JaccardSpace(rows["shingles"], percent)
        n_pivots = len(rows) - rows["place"].null_count
        pivot_indices = list(range(n_pivots))
        nodes = rows["node"].to_numpy()
        centres, in_cell = partition(
            space.distances(pivot_indices), pivot_indices, space.radius
        )
        roots = nodes[_label_components(space, nodes)]
        is_open = np.vstack([roots != roots[centres, None], ~in_cell[:-1].any(axis=0)])

        # Each pivot is also a regular member of one slice. Its replica here only connects edges across slices.
        in_cell[:, pivot_indices] = False
        cell_ids, row_indices = np.nonzero(np.vstack([in_cell, roots != nodes]))
        is_edge = cell_ids == len(in_cell)
        columns = {
            name: rows[name].take(row_indices) for name in ("doc_id", "region", "work")
        }
        columns["node"] = roots[row_indices]
        columns["cell"] = pa.array(cell_ids, mask=is_edge)
        columns["open"] = is_open[cell_ids - is_edge, row_indices]
        columns["shingles"] = rows["shingles"].take(pa.array(row_indices, mask=is_edge))
        return pa.record_batch(columns)

    def split_slices(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        return (split_slice(batch[start:stop]) for start, stop in pairwise(bounds))

    schema = "doc_id long, region long, work double, node long, cell long, open boolean, shingles array<long>"
    cells = map_groups(
        sliced.withColumn("slice", F.xxhash64("region", "slice")),
        "slice",
        split_slices,
        schema,
    )
    region = F.when(F.col("cell").isNotNull(), F.xxhash64("region", "cell"))
    return (
        cells.withColumn("region", region)
        .withColumnRenamed("work", "parent_work")
        .drop("cell")
    )


def join_spaces(
    percent: int, task_load: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    """Yield the edges among (node, shingles) rows, which are grouped into tiles delimited by `bounds`.

    Tiles are combined into groups of about `task_load`. Within a group, sets are partitioned by pivot distance only.
    """
    nodes = batch["node"].to_numpy()
    sets = batch["shingles"]
    edges = []
    group_ids = (
        lengths_to_offsets(sets.value_lengths().to_numpy() + ROW_WEIGHT)[bounds[:-1]]
        // task_load
    )
    for start, stop in pairwise(
        [*bounds[:-1][run_start_mask(group_ids)].tolist(), len(batch)]
    ):
        group_nodes = nodes[start:stop]
        labels = _label_components(JaccardSpace(sets[start:stop], percent), group_nodes)
        min_nodes = group_nodes.copy()
        np.minimum.at(min_nodes, labels, group_nodes)
        edges.append((group_nodes, min_nodes[labels]))
    nodes, neighbours = np.concatenate(edges, axis=1)
    yield pa.record_batch({"node": nodes, "neighbour": neighbours}).filter(
        nodes != neighbours
    )


def _join_tiles(members: DataFrame, percent: int, task_load: int) -> DataFrame:
    """Return the edges within each region. Large regions are sliced, with one tile per pair of slices to compare."""
    slice_load = F.least(
        F.greatest(F.col("load") / FEW_SLICES, F.lit(task_load / 2)),
        F.lit(task_load * SLICE_GROWTH),
    )
    is_open = F.col("open")
    n_open_slices = F.ceil(F.col("open_load") / slice_load)
    n_closed_slices = F.ceil((F.col("load") - F.col("open_load")) / slice_load)
    slice_id = F.when(is_open, _hash_bucket(n_open_slices)).otherwise(
        n_open_slices + _hash_bucket(n_closed_slices)
    )
    paired_slices = F.sequence(
        F.lit(0), n_open_slices + F.when(is_open, n_closed_slices).otherwise(0) - 1
    )
    tiles = F.transform(
        paired_slices,
        lambda other: F.xxhash64(
            "region", F.least(slice_id, other), F.greatest(slice_id, other)
        ),
    )
    tiled = members.select(
        F.explode(
            F.when(F.col("load") <= task_load, F.array("region")).otherwise(tiles)
        ).alias("tile"),
        "node",
        "shingles",
    )
    return map_groups(
        tiled,
        "tile",
        partial(join_spaces, percent, task_load),
        "node long, neighbour long",
    )


def find_spanning_edges(members: DataFrame, percent: int, task_load: int) -> DataFrame:
    """Return (node, neighbour) edges with the same connected components as all similar pairs within each region.

    `members` has columns (region, doc_id, shingles). A task holds about `task_load` shingles at a time. In
    intermediate results, a member's `node` is a document already known to be in the same component.
    """
    initial_columns = {
        "node": F.col("doc_id"),
        "open": F.lit(True),
        "parent_work": F.lit(float("inf")),
    }
    weight = (F.size("shingles") + ROW_WEIGHT).alias("weight")
    members = store(members.withColumns(initial_columns).select("*", weight))
    edges = []
    leaf_members = []
    load = F.sum("weight")
    open_load = F.sum(F.when(F.col("open"), F.col("weight")))
    work = load.cast("double") * open_load
    should_split = (
        (work <= SHRINKAGE * F.max("parent_work"))
        & (open_load > task_load)
        & (F.count("*") > PIVOTS)
    )
    aggregates = {
        "size": F.count("*"),
        "load": load,
        "open_load": open_load,
        "work": work,
        "splits": should_split,
    }
    while True:
        regions = members.groupBy("region").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        regions, metrics = materialize_with_metrics(
            regions.filter("size > 1 AND open_load > 0"), splits=F.bool_or("splits")
        )
        leaf_members.append(members.join(regions.filter(~F.col("splits")), "region"))
        if not metrics["splits"]:
            return union_all(
                [*edges, _join_tiles(union_all(leaf_members), percent, task_load)]
            )

        cells = _split_regions(
            members.join(regions.filter("splits"), "region"), percent, task_load
        )
        cells = store(cells.select("*", weight))
        edges.append(
            cells.filter(F.col("region").isNull())
            .select("doc_id", "node")
            .toDF("node", "neighbour")
        )
        members = cells.filter(F.col("region").isNotNull())
