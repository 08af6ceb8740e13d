"""Vectorised pre-tokenization for byte-level BPE, which only merges within a pre-token.

Splits follow the standard byte-level regex. A pre-token is a run of letters, digits, other symbols or whitespace.
The last whitespace character before a non-whitespace run is its own pre-token, unless it is a plain space, which
prefixes that run. An apostrophe at the start of a pre-token is joined with a following English contraction suffix.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallario.llm.batches import pack_bytes, concat_ranges, unpack_bytes

LETTER, DIGIT, MARK, SPACE = range(4)
# The contractions that the byte-level pattern keeps together with their apostrophe.
CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits texts into pre-tokens. Each ``reserved`` string is matched anywhere and emitted as a single pre-token."""

    def __init__(self, reserved: Iterable[bytes] = ()):
        longest_first = sorted(reserved, key=len, reverse=True)
        self._reserved = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._known: dict[int, int] = {}
        self._ascii_classes = bytes(
            self._class_of(code_point) for code_point in range(128)
        ).ljust(256, b"\0")

    def split(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as one flat array, in order, and each text's offsets into it."""
        data, offsets = unpack_bytes(texts)
        raw = data.tobytes()
        reserved_spans = self._find_reserved(raw, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[reserved_spans.ravel()] = True

        classes = self._classes(raw, data)
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        _split_off_last_space(is_start, is_boundary, data, classes == SPACE)
        _join_contractions(is_start, is_boundary, data)
        is_start[
            concat_ranges(
                reserved_spans[:, 0] + 1,
                reserved_spans[:, 1] - reserved_spans[:, 0] - 1,
            )
        ] = False

        token_offsets = np.flatnonzero(is_start)
        return pack_bytes(data, token_offsets), np.searchsorted(token_offsets, offsets)

    def _find_reserved(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._reserved and self._reserved.search(raw):
            text_ranges = pairwise(offsets.tolist())
            spans = [
                match.span()
                for start, end in text_ranges
                for match in self._reserved.finditer(raw, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _classes(self, raw: bytes, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(raw.translate(self._ascii_classes), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        encoded = pa.array(codes).dictionary_encode()
        lookup = np.array(
            [
                self._class_of(code_point)
                for code_point in encoded.dictionary.to_pylist()
            ],
            np.uint8,
        )
        classes[non_ascii] = np.repeat(
            lookup[encoded.indices.to_numpy()],
            2 + (codes >= 0x800) + (codes >= 0x10000),
        )
        return classes

    def _class_of(self, code_point: int) -> int:
        """Classify a code point with ``tokenizers`` (cached), since Unicode versions differ on what a letter is."""
        if code_point not in self._known:
            splitter = ByteLevel(add_prefix_space=False)
            class_matches = [
                len(splitter.pre_tokenize_str(sample + chr(code_point))) == 1
                for sample in "a1!"
            ]
            self._known[code_point] = (
                class_matches.index(True) if any(class_matches) else SPACE
            )
        return self._known[code_point]


def _split_off_last_space(
    is_start: np.ndarray,
    is_boundary: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_space & (data[:-1] < 0x80)
    is_start[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    multibyte_positions = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    while (is_continuation := data[multibyte_positions] < 0xC0).any():
        multibyte_positions -= is_continuation
    is_start[multibyte_positions] = True


def _join_contractions(
    is_start: np.ndarray, is_boundary: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
