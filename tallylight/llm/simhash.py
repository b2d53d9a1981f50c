"""64-bit SimHash of word windows of any length, and multi-index Hamming distance search, as column expressions.

Features are word bigrams, independent of position in the window, and each fingerprint bit is a majority vote over
the feature hashes. The counters are bit-sliced: plane `d` holds bit `d` of all 64 counters, so a few bitwise
operations add them all. Features are summed into tiles of 2, 4, 8 and so on, each built from two tiles of the previous
level, and a window is two or three tiles. The cost per text is therefore roughly independent of window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, count, takewhile, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64

# Tiles are adjacent up to this level. Larger tiles overlap, which caps the stride between windows.
_LAST_ABUTTING_LEVEL = 3


class WindowSize(NamedTuple):
    """A window of `tiles` tiles with 2 ** `level` features each. At level 0 (the shortest), features are unigrams."""

    level: int
    tiles: int

    @property
    def words(self) -> int:
        return (self.tiles << self.level) + (self.level > 0)

    @property
    def stride(self) -> int:
        return 1 << min(self.level, _LAST_ABUTTING_LEVEL)

    @property
    def needs(self) -> int:
        """Minimum number of consecutive words guaranteed to contain such a window, regardless of alignment."""
        return self.words + self.stride - 1


def window_sizes(n_words: int) -> list[WindowSize]:
    """Return all window sizes that fit in `n_words` words, ascending. The largest covers at least half the words."""

    def iter_sizes() -> Iterator[WindowSize]:
        yield WindowSize(0, 1)
        yield from (
            WindowSize(level, n_tiles) for level in count() for n_tiles in (2, 3)
        )

    return list(takewhile(lambda size: size.needs <= n_words, iter_sizes()))


def _add_counters_sql(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Build SQL for the bit planes of the sum of two counters, least significant first."""
    planes = [f"({left[0]} ^ {right[0]})"]
    carry = f"({left[0]} & {right[0]})"
    for a, b in zip_longest(left[1:], right[1:], fillvalue="0L"):
        planes = [*planes, f"({a} ^ {b} ^ {carry})"]
        carry = f"(({a} & {b}) | ({carry} & ({a} | {b})))"
    return [*planes, carry]


def _at_least_sql(planes: Sequence[str], threshold: int) -> str:
    """Build SQL for a bitmask of the counters that are at least `threshold`."""
    mask = "-1L"
    for bit, plane in enumerate(planes):
        mask = f"({plane} {'&' if threshold >> bit & 1 else '|'} {mask})"
    return mask


def _tiles_sql(level: int) -> str:
    """Build SQL for a level's tiles, one per stride, from the previous level. Planes are most significant first."""
    prev_col = f"level{level - 1}" if level > 1 else "pairs"
    prev_stride = WindowSize(level - 1, 1).stride
    step = WindowSize(level, 1).stride // prev_stride
    gap = (1 << level - 1) // prev_stride
    starts = f"sequence(0, greatest(size({prev_col}) - {gap + 1}, 0), {step})"
    halves = [
        f"transform({starts}, at -> get({prev_col}, at + {offset}))"
        for offset in (0, gap)
    ]
    planes = [
        [f"{half}[{bit}]" for bit in reversed(range(level))] if level > 1 else [half]
        for half in "ab"
    ]
    return f"zip_with({', '.join(halves)}, (a, b) -> array({', '.join(reversed(_add_counters_sql(*planes)))})) AS level{level}"


def _with_tiles(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Replace `words` with one row per `level`, containing its `tiles` and the text's `length` in words."""
    base_cols = [*(name for name in df.columns if name != "words"), "length"]
    hashed = df.withColumn("words", F.transform("words", lambda word: F.xxhash64(word)))
    tiled = hashed.withColumn("length", F.size("words")).selectExpr(
        *base_cols,
        "transform(words, word -> array(word)) AS level0",
        "zip_with(words, slice(words, 2, length), (a, b) -> xxhash64(a, b)) AS pairs",
    )
    for level in range(1, max(levels) + 1):
        tiled = tiled.selectExpr("*", _tiles_sql(level))
    level_structs = [
        F.struct(F.lit(level).alias("level"), F.col(f"level{level}").alias("tiles"))
        for level in levels
    ]
    return tiled.select(*base_cols, F.inline_outer(F.array(*level_structs)))


def window_fingerprints(df: DataFrame, sizes: Sequence[WindowSize]) -> DataFrame:
    """Explode the `words` array into (start, size, fingerprint) rows for each window size, measured in words.

    Windows start at every multiple of their size's stride. A tied majority vote leaves the bit unset.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    max_level = max(sizes).level
    windows = _with_tiles(df, sorted({size.level for size in sizes}))
    windows = windows.selectExpr(
        "*", "explode(sequence(0, greatest(size(tiles) - 1, 0))) AS at"
    )
    base_cols = [*passthrough_cols, "length", "level", "at"]
    overlap_shift = f"greatest(level - {_LAST_ABUTTING_LEVEL}, 0)"
    tiles = [f"tile{i}" for i in range(max(size.tiles for size in sizes))]
    tile_exprs = [
        f"get(tiles, at + ({i} << {overlap_shift})) AS {tile}"
        for i, tile in enumerate(tiles)
    ]
    windows = windows.selectExpr(*base_cols, *tile_exprs)

    planes: list[str] = []
    for i, tile in enumerate(tiles, 1):
        # Lower levels have fewer planes. Zero-padding the low bits scales their counts, so all levels share a threshold.
        tile_planes = {
            f"{tile}_{bit}": f"coalesce(get({tile}, {max_level - bit}), 0L)"
            for bit in range(max_level + 1)
        }
        sums = (
            _add_counters_sql(planes, list(tile_planes))
            if planes
            else list(tile_planes)
        )
        planes = [f"sum{i}_{bit}" for bit in range((i << max_level).bit_length())]
        windows = windows.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in tile_planes.items()]
        )
        windows = windows.selectExpr("*", *map("{} AS {}".format, sums, planes))
        windows = windows.selectExpr(
            "*", f"{_at_least_sql(planes, (i << max_level) // 2 + 1)} AS majority{i}"
        )

    majorities = ", ".join(f"majority{i + 1}" for i in range(len(tiles)))
    fingerprints = windows.selectExpr(
        *base_cols, f"posexplode(array({majorities})) AS (more_tiles, fingerprint)"
    )
    is_requested_size = (F.col("level") * len(tiles) + F.col("more_tiles")).isin(
        *[size.level * len(tiles) + size.tiles - 1 for size in sizes]
    )
    start = F.expr(f"at << least(level, {_LAST_ABUTTING_LEVEL})").alias("start")
    n_words = F.expr("((more_tiles + 1) << level) + least(level, 1)").alias("size")
    complete_windows = fingerprints.filter(
        is_requested_size & (start + n_words <= F.col("length"))
    )
    return complete_windows.select(*passthrough_cols, start, n_words, "fingerprint")


def block_keys(radius: int) -> Column:
    """Explode `fingerprint` into join keys so that fingerprints of equal `size` within `radius` bits share a key.

    The fingerprint is split into `radius` + 2 blocks. Each differing bit affects at most one block, so at least two
    blocks match, and every pair of blocks forms a key (Manku, Jain and Das Sarma, 2007). At radius 2, a key has 32 bits.
    """
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, radius + 2))
        for offset in range(radius + 2)
    ]
    masks = [
        int.from_bytes((left | right).to_bytes(8), signed=True)
        for left, right in combinations(blocks, 2)
    ]
    keys = [F.xxhash64("size", F.col("fingerprint").bitwiseAND(mask)) for mask in masks]
    return F.explode(F.array(*keys)).alias("block_key")
