"""Test that models beat simple baselines on held-out data, avoid data leakage and handle edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylight import read_exports
from tallylight.functions.columns import time_literal
from tallylight.models import (
    categories,
    recommendations,
    segments,
    subscriptions,
    views,
)
from tallylight.plans import models
from tallylight.plans.models import HELD_OUT_FROM
from tests.support.compare import assert_rows, collect_as_dict, fetch_sql_rows
from tests.support.rows import account, at, follow, media, snapshot


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def split_follows(data_dir: str) -> tuple[dict[int, set[int]], set[tuple[int, int]]]:
    training, held_out = defaultdict(set), set()
    for user, streamer, begin_at in fetch_sql_rows(
        data_dir, "SELECT * FROM user_follows"
    ):
        if begin_at and begin_at >= HELD_OUT_FROM:
            held_out.add((user, streamer))
        else:
            training[user].add(streamer)
    return training, held_out


def test_recommendations_beat_popularity_baseline(spark, folder):
    training, held_out = split_follows(folder)
    follower_counts = Counter(
        streamer for followed in training.values() for streamer in followed
    )
    ranking = sorted(
        follower_counts, key=lambda streamer: (-follower_counts[streamer], streamer)
    )
    baseline = {
        (user, streamer)
        for user, followed in training.items()
        for streamer in [
            candidate
            for candidate in ranking[: len(followed) + 11]
            if candidate not in {user, *followed}
        ][:10]
    }

    recommended = {
        (row.user_id, row.streamer_id)
        for row in models.recommend_streamers(spark, folder).collect()
    }

    assert len(recommended & held_out) > 1.5 * len(baseline & held_out)


def test_recommends_up_to_ten_eligible_streamers_per_user(spark, messy_dir):
    training, _ = split_follows(messy_dir)
    streamers = set().union(*training.values())
    rows_by_user = defaultdict(list)
    for row in sorted(models.recommend_streamers(spark, messy_dir).collect()):
        rows_by_user[row.user_id].append(row)

    assert rows_by_user.keys() <= training.keys()
    for user, followed in training.items():
        eligible, rows = streamers - followed - {user}, rows_by_user[user]
        assert [row.place for row in rows] == list(range(1, min(10, len(eligible)) + 1))
        assert len({row.streamer_id for row in rows} & eligible) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_use_all_follows_of_high_degree_user(spark):
    high_degree_follows = [follow(1, streamer) for streamer in range(10, 5_000)]
    other_follows = [follow(2, streamer) for streamer in range(4_998, 5_003)]

    rows = recommendations.recommend_streamers(
        snapshot(spark, {"user_follows": high_degree_follows + other_follows})
    ).collect()

    assert {row.streamer_id for row in rows if row.user_id == 1} == {
        5_000,
        5_001,
        5_002,
    }
    assert sum(row.user_id == 2 for row in rows) == 10


def test_category_scores_include_weaker_token_associations(spark):
    # Each token is slightly more associated with three categories of its own than with the shared category 9.
    examples = [
        (token, category)
        for token, first_id in (("red", 1), ("fox", 4))
        for category in (first_id, first_id + 1, first_id + 2) * 4
    ]
    examples += [("red", 9), ("fox", 9)] * 3 + [("other", 8)] * 200
    rows = [
        media(id, title=title, category_id=category)
        for id, (title, category) in enumerate(examples, 1)
    ]
    rows.append(media(0, title="red fox", begin_at=at(0)))
    site = snapshot(
        spark, {"media": rows, "categories": [{"id": id} for id in range(10)]}
    )

    assert (
        categories.suggest_media_category(site, at(0))
        .where("held_out")
        .first()
        .suggested_id
        == 9
    )


def test_held_out_follows_do_not_change_recommendations(spark, messy_dir):
    site = read_exports(spark, messy_dir)
    train_df = site["user_follows"].where(
        F.isnull("begin_at") | (F.col("begin_at") < time_literal(HELD_OUT_FROM))
    )
    assert_rows(
        recommendations.recommend_streamers(site, HELD_OUT_FROM),
        recommendations.recommend_streamers(site.replace(user_follows=train_df)),
    )


def test_subscription_model_meets_held_out_auc_threshold(spark, folder):
    predictions = models.predict_subscription(spark, folder).toPandas()
    held_out = predictions[predictions.held_out]
    positives = held_out.subscribed.sum()
    negatives = (~held_out.subscribed).sum()
    rank_sum = held_out.probability.rank()[held_out.subscribed].sum()

    assert predictions.probability.between(0, 1).all()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.62


def test_held_out_subscriptions_do_not_change_probabilities(spark, messy_dir):
    site = read_exports(spark, messy_dir)
    is_held_out = F.col("follower_id") % 5 == 0
    masked_site = site.replace(subscriptions=site["subscriptions"].where(~is_held_out))

    original_rows, masked_rows = (
        sorted(subscriptions.predict_subscription(variant, is_held_out).collect())
        for variant in (site, masked_site)
    )

    assert [row.probability for row in original_rows] == pytest.approx(
        [row.probability for row in masked_rows], abs=1e-6
    )
    labels_sql = """
        SELECT DISTINCT f.follower_id, f.streamer_id, s.follower_id IS NOT NULL, f.follower_id % 5 = 0
        FROM user_follows f LEFT JOIN subscriptions s USING (follower_id, streamer_id)
    """
    assert_rows(
        [row[:4] for row in original_rows], fetch_sql_rows(messy_dir, labels_sql)
    )


def test_category_accuracy_is_at_least_twice_majority_baseline(spark, folder):
    predictions = models.suggest_media_category(spark, folder).toPandas()
    held_out = predictions[predictions.held_out]
    majority_class = predictions[~predictions.held_out].category_id.mode().min()
    assert (held_out.suggested_id == held_out.category_id).sum() >= 2 * (
        held_out.category_id == majority_class
    ).sum()


def test_categories_are_learned_from_training_tokens_only(spark):
    train_ts, test_ts = at(-1), at(1)
    media_rows = [
        media(1, title="rook endings", category_id=1, begin_at=train_ts),
        media(2, title="sourdough", category_id=2, begin_at=None, tags=["Oven"]),
        media(3, title=None, category_id=2, begin_at=train_ts),
        media(4, title="ROOK", category_id=3, begin_at=test_ts),
        media(5, title=None, category_id=3, begin_at=test_ts, tags=[None, "oven"]),
        media(6, title="unheard of", category_id=3, begin_at=test_ts),
        media(7, title="rook", category_id=99, begin_at=train_ts),
    ]
    site = snapshot(
        spark, {"media": media_rows, "categories": [{"id": id} for id in (1, 2, 3)]}
    )

    suggestions = collect_as_dict(
        categories.suggest_media_category(site, at(0)), "media_id", "suggested_id"
    )

    assert suggestions == {1: 1, 2: 2, 3: 2, 4: 1, 5: 2, 6: 2}


def test_common_tokens_do_not_favour_majority_class(spark):
    common_tokens = "live now come watch"
    majority_rows = [
        media(id, title=common_tokens, category_id=1, begin_at=at(-1))
        for id in range(10, 30)
    ]
    minority_rows = [
        media(id, title=f"{common_tokens} rook", category_id=2, begin_at=at(id))
        for id in (-2, -1, 1)
    ]
    site = snapshot(
        spark,
        {"media": majority_rows + minority_rows, "categories": [{"id": 1}, {"id": 2}]},
    )

    assert (
        collect_as_dict(
            categories.suggest_media_category(site, at(0)), "media_id", "suggested_id"
        )[1]
        == 2
    )


def test_predicted_views_beat_training_mean_baseline(spark, folder):
    predictions = models.predict_video_views(spark, folder).toPandas()
    assert (
        np.isfinite(predictions.predicted_views).all()
        and (predictions.predicted_views >= 0).all()
    )

    actual = dict(
        fetch_sql_rows(folder, "SELECT id, ln(1 + views) FROM media WHERE views >= 0")
    )
    predictions["actual"] = predictions.media_id.map(actual)
    train = predictions[predictions.data_role == "train"]
    test = predictions[predictions.data_role == "test"]

    def compute_rmse(predicted) -> float:
        return np.sqrt(((predicted - test.actual) ** 2).mean())

    assert compute_rmse(np.log1p(test.predicted_views)) <= 0.95 * compute_rmse(
        train.actual.mean()
    )


def test_only_training_views_change_predictions(spark, sample_dir):
    site = read_exports(spark, sample_dir)
    is_train = F.col("published") & (F.col("begin_at") < time_literal(HELD_OUT_FROM))
    altered_site = site.replace(
        media=site["media"].withColumn(
            "views", F.when(is_train, F.col("views")).otherwise(10**9)
        )
    )

    original_predictions, altered_predictions = (
        collect_as_dict(
            views.predict_video_views(variant, HELD_OUT_FROM),
            "media_id",
            "predicted_views",
        )
        for variant in (site, altered_site)
    )

    assert original_predictions == pytest.approx(altered_predictions)


def test_segments_explain_most_variance(spark, folder):
    viewers = models.segment_viewers(spark, folder).toPandas()
    features = np.log1p(viewers[list(segments.ACTIVITY_SOURCES)])
    within_cluster_sse = (
        ((features - features.groupby(viewers.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )

    assert set(viewers.segment) <= set(range(6))
    assert viewers.groupby(list(segments.ACTIVITY_SOURCES)).segment.nunique().max() == 1
    assert (
        within_cluster_sse
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_activity_counts_ignore_duplicates(spark, messy_dir):
    sql = """
        SELECT a.id,
               (SELECT count(DISTINCT streamer_id) FROM user_follows WHERE follower_id = a.id),
               (SELECT count(DISTINCT streamer_id) FROM subscriptions WHERE follower_id = a.id),
               (SELECT count(DISTINCT m.id) FROM messages m WHERE sender_id = a.id),
               (SELECT count(*) FROM clips WHERE creator_id = a.id)
        FROM accounts a
    """
    assert_rows(
        models.segment_viewers(spark, messy_dir).drop("segment"),
        fetch_sql_rows(messy_dir, sql),
    )


def test_models_handle_empty_or_degenerate_training_data(spark):
    tables = {
        "accounts": [account(1), account(2)],
        "categories": [{"id": 1}],
        "media": [media(1, end_at=at(0), published=True, views=9)],
        "user_follows": [follow(5, 1, None)],
    }
    site = snapshot(spark, tables)

    assert (
        subscriptions.predict_subscription(site, F.lit(True)).first().probability == 0.5
    )
    assert (
        subscriptions.predict_subscription(site, F.lit(False)).first().probability == 0
    )
    assert (
        categories.suggest_media_category(site, HELD_OUT_FROM).first().suggested_id
        is None
    )
    assert views.predict_video_views(site, HELD_OUT_FROM).first().predicted_views == 0
    assert views.predict_video_views(
        site, at(0)
    ).first().predicted_views == pytest.approx(9)
    assert collect_as_dict(segments.segment_viewers(site), "user_id", "segment") == {
        1: 0,
        2: 0,
    }
