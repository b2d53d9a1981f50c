"""Predict a recording's view count once published, using ridge regression on the log scale."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.functions.columns import is_true, zero_if_null, time_literal
from tallylight.functions.frames import join_aggregate
from tallylight.models.linear import fit_linear
from tallylight.operators.common import (
    duration_seconds,
    get_broadcasts,
    get_follow_pairs,
)
from tallylight.snapshot import Snapshot
from tallylight.sources.scratch import materialize_measured

# Shrink each category's correction as if it had this many extra videos with zero residual.
CATEGORY_PRIOR_VIDEOS = 20


def predict_video_views(site: Snapshot, test_from: datetime) -> DataFrame:
    """Return (media_id, data_role, predicted_views) for every recording, including hidden ones.

    A baseline regression on duration and follower count is adjusted by a per-category correction.
    The model is trained only on published videos that began before `test_from`.
    """
    data_role = (
        F.when(~is_true(F.col("published") & (F.col("views") >= 0)), "unlabelled")
        .when(F.col("begin_at") < time_literal(test_from), "train")
        .otherwise("test")
    )
    follower_counts = (
        get_follow_pairs(site)
        .groupBy("streamer_id")
        .agg(F.count("*").alias("audience"))
    )
    recordings = join_aggregate(
        get_broadcasts(site).filter(F.col("end_at") > F.col("begin_at")),
        follower_counts,
        "streamer_id",
    )
    recordings, label_bounds = materialize_measured(
        recordings.select(
            "media_id",
            "category_id",
            data_role.alias("data_role"),
            F.when(data_role == "train", F.log1p("views")).alias("log_views"),
            F.log1p(duration_seconds()).alias("log_length"),
            F.log1p(zero_if_null("audience")).alias("log_audience"),
            F.col("audience").isNull().cast("double").alias("unfollowed"),
        ),
        lowest=F.min("log_views"),
        highest=F.max("log_views"),
    )

    log_prediction = F.lit(label_bounds["lowest"] or 0.0)
    if label_bounds["lowest"] != label_bounds["highest"]:
        training = recordings.filter(F.col("data_role") == "train")
        estimator = LinearRegression(regParam=1e-3, solver="normal")
        baseline = fit_linear(
            estimator,
            training,
            ["log_length", "log_audience", "unfollowed"],
            F.col("log_views"),
        )
        correction = F.sum(F.col("log_views") - baseline) / (
            F.count("*") + CATEGORY_PRIOR_VIDEOS
        )
        corrections = training.groupBy("category_id").agg(
            correction.alias("correction")
        )
        recordings = join_aggregate(recordings, corrections, "category_id")
        log_prediction = F.least(
            F.greatest(baseline + zero_if_null("correction"), log_prediction),
            F.lit(label_bounds["highest"]),
        )
    return recordings.select(
        "media_id", "data_role", F.expm1(log_prediction).alias("predicted_views")
    )
