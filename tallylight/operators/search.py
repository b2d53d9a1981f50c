"""Case-insensitive search of live streams and published videos by title or tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import (
    normalize_tags,
    is_true,
    zero_if_null,
    search_case,
)
from tallylight.functions.frames import join_aggregate, repartition_for_fanout
from tallylight.functions.patterns import (
    matches_pattern,
    join_on_ngrams,
    pattern_ngrams,
    pattern_regex,
    text_ngrams,
)
from tallylight.functions.sieve import BloomFilter
from tallylight.operators.calls import MAX_ARGUMENT_CHARS
from tallylight.operators.common import is_visible
from tallylight.session import BROADCAST_ROWS
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize, materialize_counted


def search_media(site: Snapshot, words: str | DataFrame | None) -> DataFrame:
    """Return (word, id, title) for media whose title or own tags match a search word.

    `words` is a single word or a single-column DataFrame of words. Title matching supports the wildcards
    described in `functions.patterns`; a tag must equal the word. Null or overlong words match nothing.
    """
    media = site["media"].filter(is_visible()).select("id", "title", "tags")
    matches = (
        _search_many(media, words)
        if isinstance(words, DataFrame)
        else _search_one(media, words)
    )
    return matches.select("word", "id", "title")


def _prepare_search_terms(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.length("word") <= MAX_ARGUMENT_CHARS)
        .withColumn("term", search_case("word"))
        .withColumn("regex", pattern_regex(F.col("term")))
    )


def _title_matches(normalized_title: Column) -> Column:
    return is_true(matches_pattern(normalized_title, F.col("term"), F.col("regex")))


def _search_one(media: DataFrame, word: str | None) -> DataFrame:
    with_term = _prepare_search_terms(
        media.withColumn("word", F.lit(word).cast("string"))
    )
    return with_term.filter(
        _title_matches(search_case("title"))
        | F.array_contains(normalize_tags(), F.col("term"))
    )


def _search_many(media: DataFrame, words: DataFrame) -> DataFrame:
    """Match multiple search words without a cross join against the titles.

    A title can only match a word if it contains all of the word's n-grams. One n-gram per word therefore
    serves as the join key, and only the resulting candidate pairs are checked.
    """
    words, word_count = materialize_counted(
        _prepare_search_terms(words.toDF("word").distinct())
    )
    titles = repartition_for_fanout(media.select("id", "title"), "id").withColumn(
        "folded_title", search_case("title")
    )
    if word_count <= BROADCAST_ROWS.of(media.sparkSession):
        # A broadcast join does not shuffle the titles, so it is enough to avoid many words sharing one n-gram key.
        keyed_words = _with_rarest_ngram(words, _explode_ngrams(words))
        by_title = join_on_ngrams(titles, "folded_title", F.broadcast(keyed_words))
        by_tag = media.select(
            "id", "title", F.explode(normalize_tags()).alias("term")
        ).join(F.broadcast(words), "term")
    else:
        by_title = _generate_candidates(media, words).join(titles, "id")
        tagged = BloomFilter(words.select("term")).hits(
            media.select("id", F.explode(normalize_tags()).alias("term"))
        )
        by_tag = tagged.join(words.hint("merge"), "term").join(titles, "id")
    # Excluding title matches from the tag matches keeps them disjoint, avoiding a shuffle to deduplicate the union.
    by_title = by_title.filter(_title_matches(F.col("folded_title")))
    by_tag = by_tag.filter(~_title_matches(search_case("title")))
    return by_title.select("word", "id", "title").unionByName(
        by_tag.select("word", "id", "title")
    )


def _generate_candidates(media: DataFrame, words: DataFrame) -> DataFrame:
    """Pair each word with the `id` of every title that contains its rarest n-gram.

    Used when `words` is too large to broadcast. Title text is dropped and unneeded n-grams are pruned
    with a Bloom filter before the shuffle.
    """
    ngrams = media.select("id", search_case("title").alias("title"))
    ngrams = ngrams.select("id", F.explode(text_ngrams(F.col("title"))).alias("gram"))
    keyed_words = materialize(
        _with_rarest_ngram(
            words, BloomFilter(_explode_ngrams(words).select("gram")).hits(ngrams)
        )
    )
    return (
        BloomFilter(keyed_words.select("gram"))
        .hits(ngrams)
        .join(keyed_words.hint("merge"), "gram")
    )


def _explode_ngrams(words: DataFrame) -> DataFrame:
    return words.withColumn("gram", F.explode(pattern_ngrams(F.col("term"))))


def _with_rarest_ngram(words: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add a `gram` column with each word's least frequent n-gram in `occurrences`."""
    ngram_counts = join_aggregate(
        _explode_ngrams(words), occurrences.groupBy("gram").count(), "gram"
    )
    return ngram_counts.groupBy(*words.columns).agg(
        F.min_by("gram", zero_if_null("count")).alias("gram")
    )


def diff_search_results(
    before: Snapshot, after: Snapshot, words: DataFrame
) -> DataFrame:
    """Return (word, id, change) for each search result that `appeared` or `vanished` after media tags changed."""
    retagged = (
        after["media"]
        .select("id", "tags")
        .subtract(before["media"].select("id", "tags"))
    )
    retagged, words = materialize(retagged.select("id")), materialize(words.distinct())
    results = [
        search_media(
            site.replace(media=site["media"].join(retagged, "id")), words
        ).withColumn("change", F.lit(change))
        for site, change in ((before, "vanished"), (after, "appeared"))
    ]
    counts = (
        results[0]
        .union(results[1])
        .groupBy("word", "id")
        .agg(F.max("change").alias("change"), F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") == 1).drop("n")
