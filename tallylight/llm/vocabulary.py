"""Array-backed byte-level BPE vocabularies, with a hash table from token id pairs to merge ranks."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallylight.llm.buffers import GOLDEN_RATIO

NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.int64).min


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PairRanks:
    """An open-addressing hash table for vectorised lookup of merge ranks by token id pair."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self._ranks = np.full(1 << self._bits, NO_MERGE, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_MERGE`. Negative ids never merge."""
        keys, slots = self._locate(left, right)
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
        return self._ranks[slots].reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary built from token ids and merges given as (left id, right id, rank, merged id).

    With `whole_tokens`, a pre-token that is already in the vocabulary skips merging. `specials` are the
    special tokens: strings that count as a single token wherever they occur in a text.
    """

    def __init__(
        self,
        token_to_id: dict[bytes, int],
        merges: Sequence[tuple[int, int, int, int]],
        whole_tokens: bool,
        specials: Sequence[bytes] = (),
    ):
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self.tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.large_binary()
        )
        self.byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        left, right, ranks, merged = np.array(merges, np.int32).reshape(-1, 4).T
        self.pair_ranks = PairRanks(left, right, ranks)
        self.merged_ids = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self.merged_ids[ranks] = merged
        self.whole_tokens = whole_tokens
        self.specials = tuple(specials)


def _parse_rank_file(content: bytes) -> Vocabulary:
    """Parse a rank file of base64-encoded tokens. Two tokens merge if their concatenation is also a token."""
    ids = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }
    merges = [
        (ids[token[:split_at]], ids[token[split_at:]], rank, rank)
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    ]
    return Vocabulary(ids, merges, whole_tokens=True)


def _parse_tokenizer_json(content: bytes) -> Vocabulary:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")

    # The file stores visible Latin-1 bytes as is, and maps the rest, in order, to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in ids.items()
        },
        [
            (ids[left], ids[right], rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        ],
        whole_tokens=model.get("ignore_merges", False),
        specials=[token["content"].encode() for token in added_tokens],
    )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a `.tiktoken` rank file or a byte-level `.json` tokenizer. Only the driver needs access to the file."""
    return (_parse_tokenizer_json if path.endswith(".json") else _parse_rank_file)(
        Path(path).read_bytes()
    )
