"""Test byte-pair encoding and token counts against the reference libraries, tiktoken and tokenizers."""

import base64
import copy
import hashlib
import json
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallylight.llm import bpe, queries
from tallylight.llm.buffers import Texts
from tallylight.llm.token_counts import TokenCounter, count_tokens
from tallylight.llm.vocabulary import load_vocabulary, tokenizer_file
from tests.llm.support import corpus, get_executed_plan, random_text, read_texts
from tests.support.compare import assert_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "S",
    " ",
    " ",
    "\n",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "\0",
    "é",
    "½",
    "7",
    "!",
    "😀",
]
edge_case_texts = st.lists(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|endof", "text|>"])
        | st.text(max_size=3)
    ).map("".join),
    min_size=1,
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "It's  fine, we'll<|endoftext|> see\n\n"),
    (3, "It's  fine, we'll<|endoftext|> see\n\n"),
    (None, "no id"),
    (4, random_text(1, 200_000)),
    (5, random_text(2, 3_000).replace(" ", "")),
    (6, "=" * 20_001),
]


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return load_vocabulary(tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def encoding():
    return load_tiktoken_encoding(queries.RANK_FILE)


@pytest.fixture(scope="module")
def merges():
    return load_vocabulary(tokenizer_file(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter(merges):
    return TokenCounter(merges, Texts.of(pa.array(["".join(EDGE_CASE_FRAGMENTS)])))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(edge_case_texts)
@settings(deadline=None, database=None, max_examples=150)
def test_token_ids_match_tiktoken(ranks, encoding, texts):
    assert bpe.encode_texts(Texts.of(pa.array(texts)), ranks).to_pylist() == list(
        map(encoding.encode_ordinary, texts)
    )


@given(edge_case_texts)
@settings(deadline=None, database=None, max_examples=150)
def test_token_counts_match_reference_with_cold_and_warm_cache(
    counter, library_count, texts
):
    for _ in range(2):
        assert counter.count(Texts.of(pa.array(texts))).tolist() == list(
            map(library_count, texts)
        )


def test_all_bucket_widths_match_tiktoken_with_alternate_vocabulary():
    name = "byte_bpe_multi_50k.tiktoken"
    letters = random_text(3, 200).replace(" ", "")
    texts = [
        run[:length]
        for run in (letters, "a" * 600, "語" * 600)
        for length in range(1, 600, 3)
    ]
    actual = bpe.encode_texts(
        Texts.of(pa.array(texts)), load_vocabulary(tokenizer_file(name))
    )
    assert actual.to_pylist() == list(
        map(load_tiktoken_encoding(name).encode_ordinary, texts)
    )


def test_encode_verified_raises_on_round_trip_mismatch(ranks, encoding):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    chunks = Texts.of(pa.array(texts)).chunks(64)
    actual = [
        ids for chunk in chunks for ids in bpe.encode_verified(chunk, ranks).to_pylist()
    ]
    assert actual == list(map(encoding.encode_ordinary, texts))

    # Corrupt the vocabulary so its merges map to the wrong tokens. The made-up word forces merges to be applied.
    corrupted = copy.copy(ranks)
    corrupted.tokens = ranks.tokens[::-1]
    with pytest.raises(ValueError, match="does not decode"):
        bpe.encode_verified(Texts.of(pa.array(["some zenpoldri words"])), corrupted)


def test_edge_case_rows_round_trip_without_a_shuffle(spark, ranks, encoding):
    docs = corpus(spark, EDGE_CASE_ROWS).withColumnsRenamed(
        {"data": "token_ids", "kept": "decoded"}
    )
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    assert decoded.columns == docs.columns
    assert get_executed_plan(decoded).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(decoded.select("doc_id", "token_ids", "decoded"), expected)


def test_decoding_null_lists_and_unknown_ids(spark, ranks):
    assert (
        bpe.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), ranks)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(spark.sql("SELECT array(999999) AS token_ids"), ranks).collect()


def test_counts_tokens_in_edge_case_rows_without_a_shuffle(
    spark, merges, library_count
):
    docs = corpus(spark, EDGE_CASE_ROWS).withColumnRenamed("count", "n_tokens")
    counts = count_tokens(docs, merges)
    assert get_executed_plan(counts).count("Exchange") == get_executed_plan(docs).count(
        "Exchange"
    )
    assert_rows(
        counts.select("doc_id", "n_tokens"),
        [(doc_id, library_count(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_rejects_tokenizer_with_normalizer(tmp_path):
    config = json.loads(Path(tokenizer_file(queries.TOKENIZER_FILE)).read_text())
    (tmp_path / "lowering.json").write_text(
        json.dumps({**config, "normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(str(tmp_path / "lowering.json"))


def test_sample_queries_match_reference(spark, sample_dir, encoding, library_count):
    texts = read_texts(sample_dir)
    expected_round_trips = []
    expected_counts = []
    for doc_id, text in texts.items():
        ids, n_tokens = encoding.encode_ordinary(text), library_count(text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        expected_round_trips.append((doc_id, len(ids), *digests))
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected_round_trips)
    assert_rows(queries.token_counts(spark, sample_dir), expected_counts)


def test_empty_table(spark, ranks, merges):
    assert bpe.decode(bpe.encode(corpus(spark, []), ranks), ranks).collect() == []
    assert count_tokens(corpus(spark, []), merges).collect() == []
