"""Bloom filter for pruning non-matching rows before a join's shuffle, for any number of join keys."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.session import SIEVE_BYTES

# 16 bits per key and four hashes give a false positive rate of about 0.5%.
BITS_PER_KEY, MOST_HASHES = 16, 4
# Number of 64-bit words in each row of the filter table.
_WORDS_PER_ROW = 16


class BloomFilter:
    """A Bloom filter over a single-column DataFrame, built and probed using only DataFrame functions.

    It has no false negatives but some false positives, so it must be followed by an exact check. Its size grows
    with the key count up to the session limit, so it can always be broadcast. Beyond that limit, each key
    sets fewer bits and the false positive rate rises. The keys are read twice.
    """

    def __init__(self, keys: DataFrame):
        (self._key,), key_count, bits_per_row = (
            keys.schema,
            max(keys.count(), 1),
            64 * _WORDS_PER_ROW,
        )
        self._rows = math.ceil(
            min(key_count * BITS_PER_KEY, 8 * SIEVE_BYTES.of(keys.sparkSession))
            / bits_per_row
        )
        self._hashes = min(
            max(self._rows * bits_per_row // (2 * key_count), 1), MOST_HASHES
        )
        positions = keys.select(*self._place(F.col(self._key.name))).toDF(
            "row", "word", "bits"
        )
        words = [
            F.bit_or(F.when(F.col("word") == i, F.col("bits")).otherwise(0))
            for i in range(_WORDS_PER_ROW)
        ]
        self._table = positions.groupBy("row").agg(F.array(*words).alias("words"))

    def hits(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._probe(df, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of `hits`."""
        return self._probe(df, "left_anti")

    def _place(self, key: Column) -> tuple[Column, Column, Column]:
        """Return a key's row index, word index and bitmask, each derived from a separate bit range of one hash."""

        def extract_hash_bits(bit_offset: int, modulus: int) -> Column:
            return (F.shiftrightunsigned(F.xxhash64(key), bit_offset) % modulus).cast(
                "int"
            )

        one = F.lit(1).cast("long")
        masks = [
            F.call_function("shiftleft", one, extract_hash_bits(6 * i, 64))
            for i in range(self._hashes)
        ]
        return (
            extract_hash_bits(32, self._rows),
            extract_hash_bits(6 * MOST_HASHES, _WORDS_PER_ROW),
            reduce(Column.bitwiseOR, masks),
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        (row_index, word_index, mask), filter_df = self._place(
            df[self._key.name].cast(self._key.dataType)
        ), F.broadcast(self._table)
        all_bits_set = (
            F.bitwise_not(filter_df["words"][word_index]).bitwiseAND(mask) == 0
        )
        return df.join(filter_df, (row_index == filter_df["row"]) & all_bits_set, how)
