"""Skew-safe ordered window functions that split hot keys across tasks.

`Window.partitionBy(key)` sorts all rows of a key in a single task, which fails for hot keys such as a bot's calls
or the audience of a very large broadcast. A `Timeline` first counts the rows per key. Regular keys use a plain
window. Hot keys are range-partitioned into slices by the order column, and each slice gets a carry-in row that
aggregates the preceding or following slices, so running the same window per slice gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.columns import floor_div
from tallylight.functions.frames import group_after_join, union_all
from tallylight.session import HOT_KEY_ROWS
from tallylight.sources.scratch import materialize, materialize_counted

# Slices are sized well below task capacity to leave headroom for bursts within a hot key.
SLICES_PER_HOT_KEY_ROWS = 200
# Caps the number of summary rows per key, since those are processed in a single task.
MAX_SLICES = 1_000_000


@dataclass(frozen=True)
class _RunningAggregate:
    """A running aggregate, paired with the aggregate of (value, order) that summarizes a slice for it."""

    running: Callable[[str], Column]
    summary: Callable[[str, Column], Column]
    backwards: bool = False
    includes_row: bool = False

    def over(
        self, value: str, keys: Sequence[str], order_col: str, includes_row: bool
    ) -> Column:
        # A slice's carry-in row has a null order value, so it sorts first in either direction.
        sort_order = (
            F.desc_nulls_first(order_col)
            if self.backwards
            else F.asc_nulls_first(order_col)
        )
        window = Window.partitionBy(*keys).orderBy(sort_order)
        return self.running(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
        )


def _last_non_null(value: str) -> Column:
    return F.last(value, ignorenulls=True)


_PREVIOUS_VALUE = _RunningAggregate(_last_non_null, F.max_by)
_NEXT_VALUE = _RunningAggregate(_last_non_null, F.min_by, backwards=True)
_RUNNING_TOTAL = _RunningAggregate(
    F.sum, lambda value, _: F.sum(value), includes_row=True
)


def _apply_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggs: Mapping[str, _RunningAggregate],
) -> DataFrame:
    """Replace each column named in `aggs` with its running aggregate."""
    return rows.withColumns(
        {
            name: agg.over(name, keys, order_col, agg.includes_row)
            for name, agg in aggs.items()
        }
    )


def _apply_sliced_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggs: Mapping[str, _RunningAggregate],
) -> DataFrame:
    """Run `_apply_running_aggregates` in slices sized by the `_width` column, which is null for unsliced keys."""
    sliced_df = rows.withColumn("_slice", floor_div(order_col, F.col("_width")))
    summary_exprs = [
        agg.summary(name, F.when(F.isnotnull(name), F.col(order_col))).alias(name)
        for name, agg in aggs.items()
    ]
    carry_in_df = (
        sliced_df.filter(F.isnotnull("_slice"))
        .groupBy(*keys, "_slice")
        .agg(*summary_exprs)
        .withColumns(
            {
                name: agg.over(name, keys, "_slice", includes_row=False)
                for name, agg in aggs.items()
            }
        )
    )
    windowed_df = _apply_running_aggregates(
        union_all([sliced_df, carry_in_df]), [*keys, "_slice"], order_col, aggs
    )
    return windowed_df.filter(F.isnotnull(order_col)).drop("_slice", "_width")


def _slice_width(order_col: str, hot_key_threshold: int) -> Column:
    """Return an aggregate expression for the range of `order_col` that each slice should cover."""
    # Use quantiles instead of min and max so that outliers do not widen the slices.
    quantiles = F.percentile_approx(
        F.col(order_col).cast("double"), [0.002, 0.998], 1_000
    )
    num_slices = F.least(
        F.count("*") * SLICES_PER_HOT_KEY_ROWS / hot_key_threshold + 2,
        F.lit(MAX_SLICES),
    )
    return F.floor((quantiles[1] - quantiles[0]) / num_slices) + 1


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash `keys` into a null-safe join key for the slice width table. Colliding keys simply share a width."""
    return F.xxhash64(*keys).alias("_key")


@dataclass(frozen=True)
class Timeline:
    """A skew-safe window partitioned by `keys` and ordered by `order`, a non-null integer column.

    The ordering of rows with equal `order` values is nondeterministic.
    """

    keys: tuple[str, ...]
    order: str
    sliced_by: tuple[str, ...]
    slice_widths: DataFrame | None

    @classmethod
    def fit(cls, rows: DataFrame, keys: Sequence[str], order_col: str) -> Timeline:
        """Detect the hot keys in `rows` and choose a slice width for each.

        This only determines the partitioning, so `rows` may be a cheaper approximation of the rows to annotate,
        such as the log before validation.
        """
        threshold = HOT_KEY_ROWS.of(rows.sparkSession)
        hashed_df = rows.select(_key_hash(keys), order_col)
        hot_keys, hot_key_count = materialize_counted(
            hashed_df.groupBy("_key").count().filter(F.col("count") > threshold)
        )
        widths = None
        if hot_key_count:
            hot_key_groups = group_after_join(
                hashed_df.join(hot_keys, "_key", "left_semi"), "_key"
            )
            widths = materialize(
                hot_key_groups.agg(_slice_width(order_col, threshold).alias("_width"))
            )
        return cls(tuple(keys), order_col, tuple(keys), widths)

    def per(self, *keys: str) -> Timeline:
        """Return a timeline with the same slices and extra partition keys, e.g. each user's calls per streamer."""
        return replace(self, keys=self.keys + keys)

    def annotate(
        self,
        rows: DataFrame,
        *,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add named window columns computed per group. Each is null if its window frame has no non-null value.

        `before` gives the last non-null value from preceding rows, `after` the first non-null value
        from following rows, and `totals` the running sum including the current row.
        """
        specs = (
            (_PREVIOUS_VALUE, before or {}),
            (_RUNNING_TOTAL, totals or {}),
            (_NEXT_VALUE, after or {}),
        )
        aggs = {name: agg for agg, columns in specs for name in columns}
        input_cols = {
            name: value for _, columns in specs for name, value in columns.items()
        }
        if self.slice_widths is None:
            return _apply_running_aggregates(
                rows.withColumns(input_cols), self.keys, self.order, aggs
            )

        # Slicing reads the rows twice, so materialize them to avoid recomputing the upstream plan.
        keyed_df = materialize(rows).select("*", _key_hash(self.sliced_by))
        with_widths = keyed_df.join(self.slice_widths, "_key", "left").drop("_key")
        return _apply_sliced_running_aggregates(
            with_widths.withColumns(input_cols), self.keys, self.order, aggs
        )


def add_row_numbers(
    rows: DataFrame, order_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers ordered by the integer column `order_col`, and return (DataFrame, row count).

    No single task processes all rows. `rows` is read three times, so it should be materialized. Spark warns
    about an unpartitioned window, but that window only processes the per-slice summary rows.
    """
    width = _slice_width(order_col, HOT_KEY_ROWS.of(rows.sparkSession))
    width, row_count, non_null_count = rows.agg(
        width, F.count("*"), F.count(order_col)
    ).first()
    if non_null_count < row_count:
        raise ValueError(f"rows cannot be numbered by {order_col}, which holds nulls")
    increments_df = rows.withColumns(
        {output_col: F.lit(1), "_width": F.lit(width or 1)}
    )
    return (
        _apply_sliced_running_aggregates(
            increments_df, [], order_col, {output_col: _RUNNING_TOTAL}
        ),
        row_count,
    )
