"""Byte-level BPE encoding and decoding, vectorised with padded matrices.

The distinct pre-tokens of a batch are bucketed by length, and each bucket becomes a matrix with one
pre-token per row. Each iteration merges the leftmost lowest-rank pair in every row, shifts the remaining ids
left, and removes rows with no merges left. There is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylight.llm.buffers import Texts, lengths_to_offsets
from tallylight.llm.pretokens import split_pretokens
from tallylight.llm.vocabulary import NO_MERGE, Vocabulary
from tallylight.llm.workers import map_text_in_chunks, prepare_workers

PAD = -1
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
MATRIX_CELLS = 1 << 17
# Pre-tokens are deduplicated within chunks of this size, so each is encoded once per chunk.
CHUNK_BYTES = 4 << 20


def _merge_matrix(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all merges to each row of byte ids. Rows must end in `PAD`, and are padded back to their input width."""
    result = np.full_like(ids, PAD)
    ranks = vocabulary.pair_ranks.of(ids, np.roll(ids, -1, axis=1))
    source_rows = np.arange(len(ids))
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ids)), merge_pos]
        can_merge = min_ranks != NO_MERGE
        if not can_merge.all():
            result[source_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
            ids, ranks, source_rows, merge_pos, min_ranks = (
                arr.compress(can_merge, 0)
                for arr in (ids, ranks, source_rows, merge_pos, min_ranks)
            )

        shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
        ids, ranks = np.where(shift_mask, ids[:, 1:], ids[:, :-1]), np.where(
            shift_mask, ranks[:, 1:], ranks[:, :-1]
        )
        rows = np.arange(len(ids))
        merged = vocabulary.merged_ids[min_ranks]
        ids[rows, merge_pos] = merged
        ranks[rows, merge_pos] = vocabulary.pair_ranks.of(
            merged, ids[rows, merge_pos + 1]
        )
        ranks[rows, merge_pos - 1] = vocabulary.pair_ranks.of(
            ids[rows, merge_pos - 1], merged
        )
    return result


def _merge_long(byte_ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Apply all merges to a pre-token wider than any bucket, using a heap to avoid quadratic time."""
    rank_cache: dict[tuple[int, int], int] = {}
    ids = [*byte_ids.tolist(), PAD]
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids)))

    def get_pair_rank(pos: int) -> int:
        pair = ids[pos], ids[next_pos[pos]]
        if pair not in rank_cache:
            rank_cache[pair] = vocabulary.pair_ranks.of(*np.array(pair)[:, None]).item()
        return rank_cache[pair]

    heap = [(get_pair_rank(pos), pos) for pos in range(len(byte_ids))]
    heapq.heapify(heap)
    while heap[0][0] != NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if ids[pos] != PAD and rank == get_pair_rank(pos):
            ids[pos], ids[next_pos[pos]] = int(vocabulary.merged_ids[rank]), PAD
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos) if pos else (pos,):
                heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
    return ids[:-1]


def encode_pretokens(pretokens: Texts, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each pre-token."""
    ids = vocabulary.byte_ids.take(pretokens.data)
    starts = pretokens.starts
    lengths = pretokens.lengths
    buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
    if vocabulary.whole_tokens:
        vocab_ids = (
            pc.index_in(pretokens.to_arrow(), vocabulary.tokens)
            .fill_null(PAD)
            .to_numpy()
        )
        in_vocab = vocab_ids != PAD
        ids[np.repeat(in_vocab, lengths)] = PAD
        ids[starts[in_vocab]], buckets[in_vocab] = vocab_ids[in_vocab], -1

    for bucket, width in enumerate(BUCKET_WIDTHS):
        bucket_rows = np.flatnonzero(buckets == bucket)
        columns = np.arange(width + 1)
        batch_size = MATRIX_CELLS // width
        for batch_start in range(0, len(bucket_rows), batch_size):
            rows = bucket_rows[batch_start : batch_start + batch_size, None]
            data_mask = columns < lengths[rows]
            positions = (starts[rows] + columns)[data_mask]
            matrix = np.full(data_mask.shape, PAD, np.int32)
            matrix[data_mask] = ids[positions]
            ids[positions] = _merge_matrix(matrix, vocabulary)[data_mask]
    for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        positions = slice(starts[row], starts[row] + lengths[row])
        ids[positions] = _merge_long(ids[positions], vocabulary)

    is_token = ids != PAD
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_token)[pretokens.offsets], ids[is_token]
    )


def encode_texts(texts: Texts, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text."""
    pretokens, text_offsets = split_pretokens(texts)
    unique_pretokens, inverse_indices = pretokens.distinct()
    encoded = encode_pretokens(unique_pretokens, vocabulary).take(inverse_indices)
    return pa.ListArray.from_arrays(encoded.offsets.take(text_offsets), encoded.values)


def decode_lists(token_ids: pa.ListArray, tokens: pa.Array) -> Texts:
    """Decode each list of token ids to bytes."""
    token_bytes = tokens.take(token_ids.flatten())
    if token_bytes.null_count:
        raise ValueError("token_ids holds an id that is not in the vocabulary")
    parts = Texts.of(token_bytes)
    return Texts(
        parts.data,
        parts.offsets[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ],
    )


def encode_verified(texts: Texts, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text, after verifying that they decode back to it."""
    token_ids = encode_texts(texts, vocabulary)
    if (
        not decode_lists(token_ids, vocabulary.tokens)
        .to_arrow()
        .equals(texts.to_arrow())
    ):
        raise ValueError("the vocabulary does not decode its own ids to the text")
    return token_ids


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Add `token_ids` by encoding each text without truncation. Special tokens are treated as ordinary text.

    With `verify`, each worker decodes its output, and the job fails if it does not match the input text.

    Null or empty text produces an empty list. All rows, including duplicates, and all other columns are
    preserved; an existing `token_ids` column is replaced. Empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encode_fn = encode_verified if verify else encode_texts
    token_ids = map_text_in_chunks(
        docs.sparkSession,
        lambda texts: encode_fn(texts, broadcast_vocab.value),
        "array<int>",
        CHUNK_BYTES,
    )
    return docs.withColumn("token_ids", token_ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded` by decoding `token_ids` to bytes, which are not guaranteed to be valid UTF-8.

    A null or empty list produces empty bytes. A null or out-of-vocabulary id raises an error. All rows, including
    duplicates, and all other columns are preserved; an existing `decoded` column is replaced. Empty input produces
    empty output.
    """
    prepare_workers(encoded.sparkSession)
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return (
            decode_lists(token_ids, broadcast_tokens.value).to_arrow().cast(pa.binary())
        )

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def add_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `round_trip` struct (n_tokens, ids_sha256, decoded_sha256) by encoding and then decoding each text.

    Ids are hashed as little-endian unsigned 32-bit integers. Both steps run in the same worker, so neither the ids
    nor the decoded bytes are transferred. Edge cases are handled as in `encode`.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_digests(values: Texts) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(value).hexdigest()
                for value in values.to_arrow().to_pylist()
            ]
        )

    def summarise(texts: Texts) -> pa.Array:
        token_ids = encode_texts(texts, broadcast_vocab.value)
        packed = Texts(
            token_ids.values.to_numpy().astype("<u4").view(np.uint8),
            4 * np.array(token_ids.offsets, np.int64),
        )
        columns = [
            packed.lengths // 4,
            compute_digests(packed),
            compute_digests(decode_lists(token_ids, broadcast_vocab.value.tokens)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    schema = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    return docs.withColumn(
        "round_trip",
        map_text_in_chunks(docs.sparkSession, summarise, schema, CHUNK_BYTES),
    )
