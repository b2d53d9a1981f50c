"""Helpers for running vectorised code in the executors' Python workers with bounded memory."""

from __future__ import annotations

import io
import typing
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylight.llm.buffers import Texts, run_start_mask
from tallylight.sources import files
from tallylight.sources.scratch import new_application_path

# Maximum size of an Arrow batch sent to a worker, unless the session config overrides it.
BATCH_BYTES = 4 << 20
# Workers process each batch in chunks small enough for temporary arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()

Batches = Iterator[pa.RecordBatch]


def _zip_package() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, so it need not be installed there, and limit the Arrow batch size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        staging_dir = new_application_path(spark)
        files.publish(spark, staging_dir, "tallylight-workers.zip", _zip_package())
        spark.sparkContext.addPyFile(f"{staging_dir}/tallylight-workers.zip")
        _prepared_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused and would otherwise retain each allocator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply `func` with `mapInArrow`."""

    def map_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Call `func` on batches of complete groups, passing each group's start offset and the last group's end offset.

    Unlike `applyInArrow`, this processes many small groups per call. The caller must bound the group size.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*buffered, batch])
            offsets = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            buffered = [batch[offsets[-1] :]]
        for batch in buffered:
            yield from func(batch, np.array([0, len(batch)]))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), rebatch_by_group, schema
    )


def map_text_in_chunks(
    spark: SparkSession,
    func: Callable[[Texts], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return an expression that applies `func` to the `text` column, one chunk of whole texts at a time."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def map_chunks(arrays: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for array in arrays:
            yield pa.concat_arrays(
                [func(chunk) for chunk in Texts.of(array).chunks(chunk_bytes)]
            )
        release_memory()

    # Mark the UDF nondeterministic so the optimiser does not inline it into every filter and column that uses it.
    return map_chunks.asNondeterministic()(F.col("text").cast("string"))
