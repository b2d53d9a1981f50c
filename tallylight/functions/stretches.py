"""Forward fill in scan order, without a shuffle or a sort."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def forward_fill_within_partitions(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Replace `column` with its last non-null value from the preceding rows of the same run.

    A run is a sequence of consecutive rows in a partition with the same non-null `keys`, such as the lines of a
    file split. A trailer row is appended to each run, holding its keys, its last non-null value, and nulls in all
    other columns. Each task keeps only one batch in memory.
    """
    column_names = df.columns

    # These functions are nested so that they are serialized with the task and workers need not import the library.
    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = np.any(
                [
                    np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
                    for key in keys
                ],
                axis=0,
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield batch.slice(start, end - start)

    def forward_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in groupby(
            split_by_key(batches), lambda chunk: [chunk[key][0] for key in keys]
        ):
            last_value = None
            for chunk in run:
                values = pa.concat_arrays(
                    [
                        (
                            pa.nulls(1, chunk[column].type)
                            if last_value is None
                            else last_value
                        ),
                        chunk[column],
                    ]
                )
                fill_indices = np.maximum.accumulate(
                    np.arange(len(values)) * np.asarray(values.is_valid())
                )
                previous_values, last_value = values.take(
                    fill_indices[:-1]
                ), values.take(fill_indices[-1:])
                yield pa.record_batch(
                    {
                        name: previous_values if name == column else chunk[name]
                        for name in column_names
                    }
                )
            trailer_row = {
                name: chunk[name][:1] if name in keys else pa.nulls(1, chunk[name].type)
                for name in column_names
            }
            yield pa.record_batch(trailer_row | {column: last_value})

    return df.mapInArrow(forward_fill, df.schema.toNullable())
