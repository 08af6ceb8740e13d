"""Byte-level BPE vocabulary with vectorized encoding and decoding.

Token ids are packed into one binary value per word or text, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallario.llm.batches import lengths_to_offsets, pack_bytes, unpack_bytes
from tallario.llm.pretokens import PreTokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
LONG_WORD_BYTES = 64
NO_MERGE = np.iinfo(np.uint32).max
BOUNDARY_SENTINEL = np.iinfo(np.int32).max

# BPE model settings that change the output and are unset in plain byte-level tokenizer files.
UNSUPPORTED_SETTINGS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass
class Vocabulary:
    """BPE vocabulary. ``tokens`` maps ids to bytes; merge ``r`` replaces the id pair ``pairs[r]`` with ``merged[r]``."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    reserved: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a Hugging Face ``tokenizers`` JSON file. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        added_tokens = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        to_bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}
        tokens = {
            token_id: token.translate(to_bytes).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: content for content, token_id in added_tokens.items()}
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array([vocab[char] for char in byte_chars], np.int32),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int32),
            reserved=added_tokens,
        )

    @cached_property
    def splitter(self) -> PreTokenizer:
        """The pre-tokenizer that splits texts into words for this vocabulary."""
        return PreTokenizer(self.reserved)

    def encode(
        self, texts: pa.Array, lookup: Callable[[pa.Array], pa.Array] | None = None
    ) -> pa.LargeBinaryArray:
        """Encode each text as packed ids. The optional ``lookup`` returns precomputed ids per word, null on a miss."""
        words, offsets = self.splitter.split(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary
        ids = (
            lookup(unique_words)
            if lookup
            else pa.nulls(len(unique_words), pa.large_binary())
        )
        for content, token_id in self.reserved.items():
            ids = pc.if_else(
                pc.equal(unique_words, content),
                np.array(token_id, TOKEN_ID_DTYPE).tobytes(),
                ids,
            )
        is_missing = ids.is_null()
        ids = pc.replace_with_mask(
            ids, is_missing, self.merge(unique_words.filter(is_missing))
        )
        data, word_offsets = unpack_bytes(ids.take(words.indices))
        return pack_bytes(data, word_offsets[offsets])

    def decode(self, packed_ids: pa.Array) -> pa.LargeStringArray:
        """Decode each row of packed ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, offsets = unpack_bytes(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("packed ids take four bytes each")
        ids = data.view(TOKEN_ID_DTYPE)
        data, token_offsets = unpack_bytes(
            self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        )
        texts = pack_bytes(data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.large_string(),
            )

    def merge(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Apply all BPE merges to each word, lowest rank first and leftmost on ties, and return the packed ids."""
        data, offsets = unpack_bytes(words)
        lengths = np.diff(offsets)
        results = self._merge_short(data, offsets[:-1], lengths)
        for i in np.flatnonzero(lengths > LONG_WORD_BYTES):
            results.append(
                (
                    [i],
                    self._merge_long(self.byte_ids[data[offsets[i] : offsets[i + 1]]])[
                        None
                    ],
                )
            )
        token_counts = np.zeros(len(lengths), np.int64)
        for word_indices, symbols in results:
            token_counts[word_indices] = symbols.shape[1]
        token_offsets = lengths_to_offsets(token_counts)
        ids = np.empty(token_offsets[-1], TOKEN_ID_DTYPE)
        for word_indices, symbols in results:
            ids[token_offsets[word_indices, None] + np.arange(symbols.shape[1])] = (
                symbols
            )
        return pack_bytes(ids, token_offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(self.byte_ids[:, None], self.byte_ids[None, :])

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple]:
        """Merge short words, batched into one matrix per symbol count. A merge moves a word to the next narrower one."""
        max_width = int(lengths.max(initial=0, where=lengths <= LONG_WORD_BYTES))
        results, word_indices = [], np.zeros(0, np.int64)
        # A sentinel at each end avoids bounds checks. ranks[:, j] is the merge rank of symbols j and j + 1.
        symbols = np.zeros((0, max_width + 2), np.int32)
        ranks = np.zeros((0, max_width + 2), np.uint32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            num_active = len(word_indices)
            word_bytes = data[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            symbols = np.concatenate(
                [
                    symbols,
                    np.full((len(new_indices), width + 2), BOUNDARY_SENTINEL, np.int32),
                ]
            )
            ranks = np.concatenate(
                [ranks, np.full((len(new_indices), width + 2), NO_MERGE, np.uint32)]
            )
            symbols[num_active:, 1:-1] = self.byte_ids[word_bytes]
            ranks[num_active:, 1:-2] = self._byte_pair_ranks[
                word_bytes[:, :-1], word_bytes[:, 1:]
            ]

            pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(pos)), pos]
            can_merge = best_rank != NO_MERGE
            results.append((word_indices[~can_merge], symbols[~can_merge, 1:-1]))
            keep_mask = can_merge[:, None] & (np.arange(width + 2) != pos[:, None] + 1)
            word_indices = word_indices[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            pos = pos[can_merge] + np.arange(len(word_indices)) * (width + 1)
            symbols[pos] = self.merged[best_rank[can_merge]]
            affected_pos = np.concatenate([pos - 1, pos])
            ranks[affected_pos] = self._ranks(
                symbols[affected_pos], symbols[affected_pos + 1]
            )
            symbols = symbols.reshape(-1, width + 1)
            ranks = ranks.reshape(-1, width + 1)
        return results

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        """Merge one word of any length, using a linked list of symbols and a min-heap of pairs by rank and position."""
        size, pair_ranks = len(word), self._rank_of_pair
        symbols = [*word.tolist(), BOUNDARY_SENTINEL]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        ranks = self._ranks(word[:-1], word[1:]).astype(np.int64)
        heap = np.sort((ranks * size + np.arange(size - 1))[ranks != NO_MERGE]).tolist()
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if pair_ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]]) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = (
                int(self.merged[rank]),
                BOUNDARY_SENTINEL,
            )
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    rank := pair_ranks.get(symbols[left] << 32 | symbols[right])
                ) is not None:
                    heapq.heappush(heap, rank * size + left)
        return np.array([symbol for symbol in symbols if symbol != BOUNDARY_SENTINEL])


def _bytes_to_unicode() -> list[str]:
    """Return the byte-to-character table: printable Latin-1 (except space) maps to itself, the rest to U+0100 onward."""
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_codes)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and not any(model.get(setting) for setting in UNSUPPORTED_SETTINGS)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            added["single_word"] or added["lstrip"] or added["rstrip"]
            for added in config["added_tokens"]
        )
    )
