"""Skew-safe join, union and ranking helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallylight.session import TASK_ROWS

# Id filter for lookups: a single id, a single-column DataFrame of ids, or None for all ids.
Ids = int | DataFrame | None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def reset_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Recompute the key columns without changing their values, so that Spark does not reuse their partitioning.

    Reuse saves a shuffle, but it pins each key to one task for as long as the partitioning is preserved.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed, to an `agg_df` that was grouped or joined on the same join key.

    A plain join would run in the stage that computes the aggregate, where adaptive query execution can neither
    measure the aggregate's size nor split the hot key. Forcing a separate shuffle of the aggregate
    lets Spark broadcast it if it is small, and otherwise split the hot key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(reset_partitioning(agg_df, keys), keys, how)


def group_after_join(df: DataFrame, *keys: str) -> GroupedData:
    """Group by the keys of the preceding join without blocking skew optimization of that join."""
    return reset_partitioning(df, keys).groupBy(*keys)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys_df` on all of its columns. Either side may be skewed."""
    matched_df = join_aggregate(df, keys_df.distinct(), keys_df.columns, "left_semi")
    # Recomputing one key is enough, and filters on the other keys can still be pushed down to the scan.
    return reset_partitioning(matched_df, keys_df.columns[:1]).select(*df.columns)


def filter_grouped_by_keys(grouped_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a stored table, just grouped or deduplicated by the columns of `keys_df`, to those keys.

    If `keys_df` is known to be small, Spark pushes the semi join below the aggregation, and the stored table is
    not shuffled. Otherwise the join reuses the aggregation's shuffle, before which duplicates are removed.
    """
    return grouped_df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Return the rows whose `column` is in `ids`, or all rows if `ids` is None."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return semi_join(df, ids.toDF(column))
    return df.filter(F.col(column) == F.lit(ids))


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in the `place` column.

    Spark applies the limit in every task before the shuffle, so a hot group shuffles at most `k` rows per task.
    """
    return top_k_within_partitions(reset_partitioning(df, keys), keys, order_by, k)


def top_k_within_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Compute `top_k` without a shuffle, for a DataFrame that is already partitioned by `keys`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def repartition_by_row_count(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition up to `max_rows` rows by `keys`, scaling the partition count to keep partition sizes bounded.

    An aggregation on those keys then runs entirely after this shuffle, so upstream tasks do not buffer any rows.
    """
    spark = df.sparkSession
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, max_rows // TASK_ROWS.of(spark) + 1),
        *keys,
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism before a step that multiplies the row count.

    Spark sizes partitions by input bytes, which yields too few tasks when the output dominates the cost.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())
    )
    return df.repartition(num_partitions, *keys)


def join_with_fanout(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Run a many-to-many join at full parallelism, even when its inputs are small."""
    return (
        repartition_for_fanout(left, *keys)
        .hint("merge")
        .join(repartition_for_fanout(right, *keys), list(keys))
    )


def symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return each row plus a copy with `left` and `right` swapped, in a single pass."""
    both_directions = F.array(
        F.struct(left, right),
        F.struct(F.col(right).alias(left), F.col(left).alias(right)),
    )
    return pairs.select(
        F.inline(both_directions),
        *[name for name in pairs.columns if name not in (left, right)],
    )
