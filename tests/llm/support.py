"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_rows

SYLLABLES = "ka lo mi ren tus va zen pol dri sha ub ök né".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id data count words word bits digest start end kind kept region term item content node score spans".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, with extra columns to expose name collisions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def read_texts(folder: str, table: str = "documents") -> dict[int, str]:
    arrow_table = pq.read_table(Path(folder) / f"{table}.parquet")
    return {
        key: text or ""
        for key, text in zip(
            arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()
        )
    }


def assert_matches_sql(actual: DataFrame, folder: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
