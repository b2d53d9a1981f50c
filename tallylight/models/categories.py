"""Suggest a broadcast's category from its title and tags.

The model is stored as a table rather than a matrix, so the vocabulary can be of any size. Each word votes for
every category whose probability given that word exceeds its prior, weighted by the difference. Words that are
common across all categories therefore carry no weight, even if one category contains most broadcasts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylight.functions.columns import normalize_tags, is_true, time_literal, total
from tallylight.operators.common import get_broadcasts, filter_by_foreign_key
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize_measured, materialize_with_join_hint

# Votes are scaled to integers so that their sum does not depend on Spark's aggregation order.
VOTE_SCALE = 1_000_000


def _compute_word_votes(train_df: DataFrame, priors_df: DataFrame) -> DataFrame:
    """Compute (word, suggested_id, vote) from training rows of (word, category_id) and each category's `prior`."""
    # Each word has one row per category here. The +1 smooths the estimate, discounting words seen only once.
    probability = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    vote = F.ceil((F.col("share") - F.col("prior")) * VOTE_SCALE)
    return (
        train_df.groupBy("word", "category_id")
        .count()
        .withColumn("share", probability)
        .join(priors_df, "category_id")
        .select("word", F.col("category_id").alias("suggested_id"), vote.alias("vote"))
        .filter(F.col("vote") > 0)
    )


def suggest_media_category(snapshot: Snapshot, holdout_start: datetime) -> DataFrame:
    """Return (media_id, category_id, held_out, suggested_id) for every media item whose category exists.

    Media with no known words fall back to the most frequent training category.
    """
    title_words = F.regexp_extract_all(
        F.lower(F.coalesce("title", F.lit(""))), F.lit(r"\S+"), 0
    )
    media_df = filter_by_foreign_key(
        get_broadcasts(snapshot), "category_id", snapshot, "categories"
    ).select(
        "media_id",
        "category_id",
        is_true(F.col("begin_at") >= time_literal(holdout_start)).alias("held_out"),
        F.array_union(title_words, normalize_tags()).alias("words"),
    )
    is_train = ~F.col("held_out")
    counts_df, metrics = materialize_measured(
        media_df.filter(is_train).groupBy("category_id").count(), media=total("count")
    )
    priors_df = counts_df.select(
        "category_id", (F.col("count") / max(metrics["media"], 1)).alias("prior")
    )
    top_category = counts_df.orderBy(F.desc("count"), "category_id").first()
    fallback = F.lit(top_category and top_category["category_id"]).cast("long")

    words_df = media_df.withColumn("word", F.explode("words")).withColumn(
        "word", F.xxhash64("word")
    )
    predictions_df = (
        words_df.join(
            materialize_with_join_hint(
                _compute_word_votes(words_df.filter(is_train), priors_df)
            ),
            "word",
        )
        .groupBy("media_id", "suggested_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("media_id")
        .agg(
            F.min_by("suggested_id", F.struct(-F.col("votes"), "suggested_id")).alias(
                "suggested_id"
            )
        )
    )
    return media_df.join(predictions_df, "media_id", "left").select(
        "media_id",
        "category_id",
        "held_out",
        F.coalesce("suggested_id", fallback).alias("suggested_id"),
    )
