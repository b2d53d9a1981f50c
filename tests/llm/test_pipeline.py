import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylight.llm import bpe, queries
from tallylight.llm.corpus import read_table, store
from tallylight.llm.vocabulary import load_vocabulary, tokenizer_file
from tallylight.sources import scratch
from tallylight.sources.store import TableStore
from tests.llm.support import (
    corpus,
    replace_random_words,
    get_executed_plan,
    random_text,
)
from tests.support.compare import assert_rows, collect_as_dict

ITEM = random_text(-1, 30)
ARTICLE = random_text(1_000, 300)
LONG = random_text(1_001, 50_000)
CLEAN_ROWS = [(doc_id, random_text(doc_id + 2, 60)) for doc_id in range(300)]
# "grobbish" and "snarkle" are made-up insults.
TOXIC_ROWS = [
    (doc_id, f"grobbish {random_text(doc_id + 2, 50)} snarkle")
    for doc_id in range(300, 340)
]
INJECTED_ROWS = [
    (400, ARTICLE.replace("k", "K")),
    (401, ARTICLE),
    (402, replace_random_words(ARTICLE, 1, 2)),
    (403, f"{random_text(1_002, 80)} {ITEM}"),
    (404, None),
    (405, ""),
    (406, LONG),
    (406, LONG),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    corpus(spark, CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(0, 340, 2)] + [
        (1, None),
        (None, 1),
        (0, 0),
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_the_expected_rows(spark, folder):
    docs = read_table(spark, folder, "documents")
    remaining_ids = [row[0] for row in CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(300, 340), [400, 404, 406, None], [402], [403])
    ):
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_dtypes
        assert_rows(docs.select("doc_id"), zip(remaining_ids))


def test_output_decodes_to_retained_texts_and_intermediate_tables_are_deleted(
    spark, folder
):
    def list_scratch_tables() -> set[Path]:
        return {
            part.parent
            for part in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")
        }

    tables_before = list_scratch_tables()
    decoded = bpe.decode(
        corpus_pipeline.run(spark, folder),
        load_vocabulary(tokenizer_file(queries.RANK_FILE)),
    )
    texts = collect_as_dict(
        decoded.withColumn("text", F.col("decoded").cast("string")), "doc_id", "text"
    )
    assert texts == {**dict(CLEAN_ROWS), 401: ARTICLE, 405: "", 406: LONG}
    assert len(list_scratch_tables() - tables_before) == 1


def test_resumes_at_interrupted_stage_and_restarts_on_new_input_files(
    spark, folder, tmp_path, monkeypatch
):
    data_dir = str(shutil.copytree(folder, tmp_path / "data"))
    out_dir = str(tmp_path / "out")
    started_stages = []

    def instrument_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]

        def wrapper(*args):
            started_stages.append(name)
            if len(started_stages) == 2:
                raise InterruptedError
            return stage(*args)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage("exact_dedup"), instrument_stage("bpe_encoding")],
    )
    deduplicated_ids = [*range(340), 401, 402, 403, 405, 406]
    with pytest.raises(InterruptedError):
        corpus_pipeline.resume(spark, data_dir, out_dir)
    assert_rows(
        corpus_pipeline.resume(spark, data_dir, out_dir).select("doc_id"),
        zip(deduplicated_ids),
    )
    assert_rows(
        TableStore(spark, out_dir).read("exact_dedup").select("doc_id"),
        zip(deduplicated_ids),
    )
    assert started_stages == ["exact_dedup", "bpe_encoding", "bpe_encoding"]

    corpus(spark, [(500, random_text(2_000, 20))]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert_rows(
        corpus_pipeline.resume(spark, data_dir, out_dir).select("doc_id"),
        zip([*deduplicated_ids, 500]),
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(spark, folder, stage):
    assert stage(spark, corpus(spark, []), folder).collect() == []


@pytest.mark.parametrize(
    ("emptied", "kept"), [(["documents"], 0), (["labels", "benchmark"], 344)]
)
def test_end_to_end_with_empty_inputs(spark, folder, tmp_path, emptied, kept):
    for name in corpus_pipeline.INPUTS:
        read_table(spark, folder, name).where(F.lit(name not in emptied)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept


@pytest.mark.parametrize("query", [queries.personal_data, queries.benchmark_leaks])
def test_native_operators_run_no_python_on_executors(spark, folder, monkeypatch, query):
    plans, materialize = [], scratch.materialize

    def materialize_spy(df, *args):
        plans.append(get_executed_plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    monkeypatch.setattr("tallylight.llm.corpus.materialize", materialize_spy)
    store(query(spark, folder))
    assert len(plans) > 2 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )
