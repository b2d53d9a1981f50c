"""Logistic regression model of a follower's propensity to subscribe to the streamer."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true, zero_if_null, to_seconds
from tallylight.functions.frames import join_aggregate
from tallylight.models.linear import fit_linear
from tallylight.operators.following import FOLLOW_KEY
from tallylight.operators.reports import channel_chat
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize_measured

SECONDS_PER_DAY = 86_400


def _build_follow_features(site: Snapshot) -> DataFrame:
    """Return each follow with the user's message count in that channel, both sides' follow counts, and the label."""
    follows = site.once("user_follows")
    message_counts = (
        channel_chat(site)
        .groupBy("sender_id", "streamer_id")
        .count()
        .toDF(*FOLLOW_KEY, "lines")
    )
    subscribed = (
        site["subscriptions"]
        .select(*FOLLOW_KEY, F.lit(True).alias("subscribed"))
        .distinct()
    )
    dataset = follows.join(message_counts, FOLLOW_KEY, "left").join(
        subscribed, FOLLOW_KEY, "left"
    )
    dataset = join_aggregate(
        dataset,
        follows.groupBy("follower_id").agg(F.count("*").alias("following")),
        "follower_id",
    )
    dataset = join_aggregate(
        dataset,
        follows.groupBy("streamer_id").agg(F.count("*").alias("audience")),
        "streamer_id",
    )
    return dataset.withColumns(
        {"subscribed": is_true("subscribed"), "lines": zero_if_null("lines")}
    )


def predict_subscription(site: Snapshot, held_out: Column) -> DataFrame:
    """Return (follower_id, streamer_id, subscribed, held_out, probability) for every follow.

    Labels of rows where `held_out` is true are excluded from training.
    """
    is_training = ~F.col("held_out")
    dataset, metrics = materialize_measured(
        _build_follow_features(site).withColumn("held_out", is_true(held_out)),
        rate=F.avg(F.when(is_training, F.col("subscribed").cast("double"))),
        newest=F.max(to_seconds("begin_at")),
    )
    age_days = zero_if_null(
        (F.lit(metrics["newest"]) - to_seconds("begin_at")) / SECONDS_PER_DAY
    )
    features = {
        "age_days": age_days,
        "log_age": F.log1p(age_days),
        "undated": F.col("begin_at").isNull(),
        "has_chatted": F.col("lines") > 0,
        "log_lines": F.log1p("lines"),
        "log_following": F.log("following"),
        "log_audience": F.log("audience"),
        "is_self": F.col("follower_id") == F.col("streamer_id"),
    }
    dataset = dataset.withColumns(
        {name: value.cast("double") for name, value in features.items()}
    )

    base_rate = metrics["rate"]
    if base_rate is None or base_rate in (0, 1):
        probability = F.lit(0.5 if base_rate is None else base_rate)
    else:
        estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        log_odds = fit_linear(
            estimator, dataset.filter(is_training), list(features), F.col("subscribed")
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return dataset.select(
        *FOLLOW_KEY, "subscribed", "held_out", probability.alias("probability")
    )
