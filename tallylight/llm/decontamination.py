"""Detect benchmark contamination using SimHash over item-sized windows, without running Python on executors.

Documents are fingerprinted once per window size, using that size's stride. Each item, regardless of length, is
fingerprinted at every offset with the largest window size guaranteed to fit entirely inside a copy of it.
Multi-index hashing finds all fingerprint pairs within a Hamming radius. Each pair gives a candidate start
position in the document, and the passage there is verified by computing its exact similarity to the item.

An item that can remain similar after an internal edit, or after truncation at a document boundary, is also indexed
with a smaller window that fits the intact part at every alignment. A similar passage therefore always produces a
candidate, provided the item's shingles are distinct and equally weighted. A passage that retains only the item's
high-weight part produces a candidate if some window stays within the radius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.frames import join_aggregate, repartition_for_fanout
from tallylight.functions.sieve import BloomFilter
from tallylight.llm.corpus import (
    select_valid_docs,
    store,
    materialize_with_count,
    text_or_empty,
    join_documents,
    exclude_documents,
)
from tallylight.llm.simhash import (
    WindowSize,
    block_keys,
    window_fingerprints,
    window_sizes,
)

WORD = r"[\p{L}\p{M}\p{N}]+"
# Insertions and deletions shift a passage from its estimated start, so also try up to this many words to each side.
DRIFT_WORDS = 2
# Maximum index rows for a broadcast join. Above this, broadcast a Bloom filter of the keys and shuffle the hits.
MAX_BROADCAST_KEYS = 2_000_000

_SIZE_PARTS = ("words", "stride", "needs")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD), 0).alias("words")


def _shingles(words: str, size: int) -> Column:
    """Explode `words` into distinct shingles of `size` words. Shorter input produces a single shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, size), " ")
    )
    return F.explode(F.array_distinct(shingles)).alias("shingle")


def _min_intact_run_lengths(threshold: float, shingle_words: int) -> Column:
    """Return the minimum run of item `words` in a similar passage: with edits only at the ends, and worst case."""
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    max_mismatches = F.floor(n_shingles * (1 - threshold) / (1 + threshold))
    # The cheapest edit that breaks a run is a word insertion, which costs `shingle_words - 1` shingles.
    edit_cost = max(shingle_words - 1, 1)
    max_edits = F.floor(max_mismatches / edit_cost)
    # A passage truncated at a document boundary needs the fewest shared shingles, since only its edits add
    # non-matching ones. The epsilon prevents floating-point error from rounding up to an extra shingle.
    min_shared = F.greatest(
        F.ceil(threshold * (n_shingles + max_edits * edit_cost) - 1e-9), F.lit(1)
    )
    run_lengths = [n_shingles - max_mismatches, F.ceil(min_shared / (max_edits + 1))]
    return F.array(
        *[run_length + F.size("words") - n_shingles for run_length in run_lengths]
    ).alias("intact")


def _index(items: DataFrame, radius: int) -> tuple[DataFrame, list[WindowSize]]:
    """Return the index (block_key, item, n_words, offset, wanted) and its window sizes.

    Each item is indexed with the largest window that fits each of its `intact` runs.
    """
    # Safe to collect: there are at most 2 * sqrt(total benchmark words) distinct run lengths.
    run_lengths = items.select(F.explode("intact").alias("run")).agg(
        F.collect_set("run")
    ).first()[0] or [1]
    sizes = sorted({window_sizes(length)[-1] for length in run_lengths})
    size_lookup = F.array(
        *[
            F.struct(*[F.lit(getattr(size, name)).alias(name) for name in _SIZE_PARTS])
            for size in sizes
        ]
    )
    item_sizes = F.transform(
        "intact",
        lambda length: F.element_at(
            F.filter(size_lookup, lambda size: size["needs"] <= length), -1
        ),
    )

    # Windows start at multiples of the stride, so drop leading words to cover all the remaining offsets.
    shifts = F.explode(F.sequence(F.lit(0), F.array_max("own.stride") - 1)).alias(
        "shift"
    )
    shifted = (
        repartition_for_fanout(items)
        .withColumns({"n_words": F.size("words"), "own": item_sizes})
        .drop("intact")
        .select("*", shifts)
    )
    windows = window_fingerprints(
        shifted.withColumn("words", F.slice("words", F.col("shift") + 1, "n_words")),
        sizes,
    )
    should_index = F.exists(
        "own",
        lambda size: (size["words"] == F.col("size"))
        & (F.col("shift") < size["stride"]),
    )
    offset = (F.col("start") + F.col("shift")).alias("offset")
    indexed = windows.filter(should_index).select("*", block_keys(radius))
    return (
        indexed.select(
            "block_key", "item", "n_words", offset, F.col("fingerprint").alias("wanted")
        ),
        sizes,
    )


def _find_candidate_passages(
    texts: DataFrame,
    items: DataFrame,
    threshold: float,
    shingle_words: int,
    radius: int,
) -> DataFrame:
    """Return (doc_id, item, n_words, start) for passages with a window within `radius` of an item's window.

    `start` may be negative.
    """
    index, sizes = _index(
        items.select(
            "item", "words", _min_intact_run_lengths(threshold, shingle_words)
        ),
        radius,
    )
    index, n_keys = materialize_with_count(index)
    windows = window_fingerprints(texts.select("doc_id", _words()), sizes).select(
        "*", block_keys(radius)
    )
    if n_keys <= MAX_BROADCAST_KEYS:
        candidate_pairs = windows.join(F.broadcast(index), "block_key")
    else:
        candidate_pairs = (
            BloomFilter(index.select("block_key"))
            .hits(windows)
            .join(index.hint("merge"), "block_key")
        )
    matches = candidate_pairs.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= radius
    )
    return matches.select(
        "doc_id", "item", "n_words", (F.col("start") - F.col("offset")).alias("start")
    )


def _compute_similarities(
    passages: DataFrame, items: DataFrame, n_items: int, shingle_words: int
) -> DataFrame:
    """Compute the weighted Jaccard `similarity` between each (doc_id, item, start, passage) and its item."""

    def compute_idf(item_count: Column) -> Column:
        # Use integer weights so that sums do not depend on aggregation order.
        return F.round(1000 * F.log1p(n_items / item_count)).cast("long")

    item_shingles = items.select("item", _shingles("words", shingle_words))
    weights = item_shingles.groupBy("shingle").agg(
        compute_idf(F.count("*")).alias("weight")
    )
    item_weights = (
        join_aggregate(item_shingles, weights, "shingle")
        .groupBy("item")
        .agg(F.sum("weight").alias("of_item"))
    )

    weight = F.coalesce("weight", compute_idf(F.lit(1)))
    passage_weights = (
        join_aggregate(
            passages.select(
                "doc_id", "item", "start", _shingles("passage", shingle_words)
            ),
            weights,
            "shingle",
        )
        .join(
            item_shingles.withColumn("in_item", F.lit(True)),
            ["item", "shingle"],
            "left",
        )
        .groupBy("doc_id", "item", "start")
        .agg(
            F.sum(weight).alias("of_passage"),
            F.sum(F.when(F.col("in_item"), weight).otherwise(0)).alias("shared"),
        )
    )
    similarity = F.col("shared") / (
        F.col("of_item") + F.col("of_passage") - F.col("shared")
    )
    return join_aggregate(passage_weights, item_weights, "item").select(
        "doc_id", "item", "start", similarity.alias("similarity")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    radius: int = 2,
) -> DataFrame:
    """Return (doc_id, item_id, start_word, similarity) for each `benchmark` item (item_id, text) found in a document.

    Similarity is the weighted Jaccard index between the shingles of the item and of a passage with the same word
    count. Shingles are IDF-weighted across items, so shared instructions contribute little. The best
    passage is reported if it meets `threshold`; ties go to the earliest passage.

    Null, empty and wordless texts never match, on either side, and long texts are not truncated. Duplicate
    rows count once. Documents with a null `doc_id` are dropped, while items with a null `item_id` are still
    reported. Other columns are ignored, and the result is empty if either input is empty.
    """
    texts = select_valid_docs(docs)
    items_with_ids = (
        benchmark.select("item_id", _words())
        .filter(F.size("words") > 0)
        .withColumn("item", F.xxhash64("words"))
    )
    items, n_items = materialize_with_count(
        items_with_ids.select("item", "words").distinct()
    )

    candidates = _find_candidate_passages(
        texts, items, threshold, shingle_words, radius
    )
    candidates_by_doc = store(
        candidates.groupBy("doc_id").agg(
            F.collect_set(F.struct("item", "n_words", "start")).alias("at")
        )
    )
    clamped_start = F.greatest("start", F.lit(0))
    passage = F.slice(
        "words", clamped_start + 1, F.col("start") + F.col("n_words") - clamped_start
    )
    passages = (
        join_documents(candidates_by_doc, texts)
        .select("doc_id", "at", _words())
        .select("doc_id", "words", F.inline("at"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.col("start") - DRIFT_WORDS, F.col("start") + DRIFT_WORDS)
            ),
        )
        .filter(F.col("start") + F.col("n_words") > 0)
        .select("doc_id", "item", "start", passage.alias("passage"))
        .distinct()
    )

    matches = _compute_similarities(passages, items, n_items, shingle_words).filter(
        F.col("similarity") >= threshold
    )
    best_matches = matches.groupBy("doc_id", "item").agg(
        F.min_by(clamped_start, F.struct(-F.col("similarity"), "start")).alias(
            "start_word"
        ),
        F.max("similarity").alias("similarity"),
    )
    return best_matches.join(
        items_with_ids.select("item", "item_id").distinct(), "item"
    ).select("doc_id", "item_id", "start_word", "similarity")


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Return the rows of `docs` in which `find_leaks` finds no benchmark item, keeping all columns."""
    return exclude_documents(
        docs, store(find_leaks(docs, benchmark, threshold).select("doc_id"))
    )
