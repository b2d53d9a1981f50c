"""Tests that approximate results match the exact results within their error bounds."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date

import pytest

from tallylight import Snapshot, TableStore
from tallylight.operators import sketches
from tallylight.plans import estimates
from tests.support.compare import collect_as_dict, fetch_sql_rows

VISITS_SQL = """
SELECT m.category_id, ts::DATE::VARCHAR AS day, user_id
FROM call_log JOIN media m ON m.id = media_id
WHERE op = 'watch' AND user_id IS NOT NULL
"""
WATCH_DURATIONS_SQL = """
SELECT category_id, list(greatest(seconds, 0) ORDER BY seconds)
FROM (
    SELECT media_id, date_diff('second', ts, lead(ts) OVER (PARTITION BY user_id ORDER BY seq)) AS seconds
    FROM (SELECT DISTINCT * FROM call_log WHERE op = 'watch' AND user_id IS NOT NULL)
) JOIN media ON id = media_id
WHERE seconds IS NOT NULL
GROUP BY category_id
"""


@pytest.fixture(params=["large", "messy"])
def folder(request, data_root, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_root / "sf0.1")


def assert_close_counts(estimates_df, data_dir: str, day_predicate: str) -> None:
    sql = f"SELECT category_id, unnest([day, 'all']) AS period, user_id FROM ({VISITS_SQL}) WHERE {day_predicate}"
    exact = fetch_sql_rows(
        data_dir,
        f"SELECT category_id, period, count(DISTINCT user_id) FROM ({sql}) GROUP BY ALL",
    )
    estimated = {
        (category, period): count for category, period, count in estimates_df.collect()
    }
    assert estimated == pytest.approx(
        {(category, period): count for category, period, count in exact},
        rel=0.05,
        abs=2,
    )


def test_unique_viewers_from_stored_sketches(spark, folder, tmp_path):
    estimates.approx_unique_viewers(spark, folder, tmp_path)
    assert_close_counts(
        estimates.approx_unique_viewers(spark, folder, tmp_path), folder, "true"
    )

    sketches_df = TableStore(spark, tmp_path).read(estimates.DAILY_VIEWER_SKETCHES)
    assert_close_counts(
        sketches.estimate_unique_viewers(sketches_df, first_day=date(2024, 6, 2)),
        folder,
        "day >= '2024-06-02'",
    )


def test_watch_time_quantiles(spark, folder):
    durations = dict(fetch_sql_rows(folder, WATCH_DURATIONS_SQL))
    results = estimates.approx_watch_time_quantiles(spark, folder).collect()

    assert {row.category_id: row.stays for row in results} == {
        category: len(values) for category, values in durations.items()
    }
    for row in results:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * row.stays)
            max_rank = math.ceil((quantile + 0.005) * row.stays)
            assert (
                estimate in durations[row.category_id][max(min_rank - 1, 0) : max_rank]
            )


def test_frequent_words(spark, folder):
    messages = fetch_sql_rows(
        folder, "SELECT DISTINCT id, text FROM messages WHERE text IS NOT NULL"
    )
    exact_counts = Counter(
        word
        for _, text in messages
        for word in re.findall(r"[^ \t\r\n]+", text.lower())
    )

    approx_counts = collect_as_dict(
        estimates.approx_frequent_chat_words(spark, folder), "word", "uses"
    )

    assert approx_counts.keys() >= {
        word
        for word, count in exact_counts.items()
        if count >= 0.001 * exact_counts.total()
    }
    assert all(
        exact_counts[word] >= 0.0008 * exact_counts.total() for word in approx_counts
    )
    assert all(
        abs(count - exact_counts[word]) <= 0.0002 * exact_counts.total()
        for word, count in approx_counts.items()
    )


def test_finds_word_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 1000 = 0 THEN 'often' WHEN id % 1300 = 1 THEN 'seldom' ELSE string(id) END AS text"
    site = Snapshot({"messages": spark.range(1_000_000).selectExpr("id", text_expr)})
    assert collect_as_dict(sketches.find_frequent_chat_words(site), "word", "uses") == {
        "often": pytest.approx(1_000, abs=200)
    }
