"""Test that sequence packing is lossless and that the cutting-stock linear program reaches known optima."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallario.llm import queries
from tallario.llm.cutting_stock import solve_cutting_stock, solve_relaxation
from tallario.llm.packing import assemble_sequences, pack_documents
from tallario.workspace import literal_table
from tests.llm.support import read_shared_rows, with_clashing_columns
from tests.support import shared_delivery_path


def make_encoded_df(spark, rows):
    encoded_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return with_clashing_columns(
        literal_table(spark, encoded_rows, "doc_id long, ids binary")
    )


def check_contiguous_pieces(pieces, group_col, offset_col):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def count_sequences(pieces, capacity):
    end_offsets = check_contiguous_pieces(pieces, "sequence_id", "offset")
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return len(end_offsets)


def test_relaxation_reaches_optimum_on_textbook_instance():
    demand = np.zeros(101, np.int64)
    demand[[45, 36, 31, 14]] = [97, 610, 395, 211]
    patterns, pattern_counts = solve_relaxation(demand, gap=0)
    assert pattern_counts.sum() == pytest.approx(452.25, abs=1e-3)
    assert pattern_counts @ patterns == pytest.approx(demand, abs=1e-3)


def test_cutting_stock_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for these pieces.
    assert (
        sum(
            solve_cutting_stock(
                {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100
            ).values()
        )
        == 9_000
    )


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 5), st.integers(1, 10**11))
    )
)
def test_patterns_cover_length_histogram_exactly(histogram):
    length_counts = Counter()
    for pattern, count in solve_cutting_stock(histogram, 40).items():
        assert sum(pattern) <= 40
        for length in pattern:
            length_counts[length] += count
    assert length_counts == histogram


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(1)
    sizes = [
        0,
        31,
        32,
        63,
        64 * 32 - 1,
        64 * 32,
        9_000,
        *[6] * 700,
        *(rng.randrange(100) for _ in range(300)),
    ]
    tokens_by_doc = {
        n: [rng.randrange(1, 2**32) for _ in range(size)]
        for n, size in enumerate(sizes)
    }
    packed_df = pack_documents(
        make_encoded_df(spark, tokens_by_doc.items()), capacity=32
    )
    pieces = packed_df.collect()
    assert (
        count_sequences(pieces, 32) <= 1.005 * sum(size + 1 for size in sizes) / 32 + 1
    )
    assert check_contiguous_pieces(pieces, "doc_id", "start") == {
        n: len(ids) + 1 for n, ids in tokens_by_doc.items()
    }
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 32).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {32}
    for piece in pieces:
        piece_tokens = sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
        assert (
            piece_tokens
            == [*tokens_by_doc[piece.doc_id], 0][
                piece.start : piece.start + piece.length
            ]
        )


def test_splits_poorly_fitting_pieces_only_when_padding_is_limited(spark):
    encoded_df = make_encoded_df(spark, [(n, [7] * 16) for n in range(40)])
    assert (
        count_sequences(pack_documents(encoded_df, 32, max_padding=1).collect(), 32)
        == 40
    )
    assert count_sequences(pack_documents(encoded_df, 32).collect(), 32) == math.ceil(
        40 * 17 / 32
    )


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    pieces = pack_documents(
        make_encoded_df(spark, [(1, [5] * 9), (1, [5] * 9), (None, [6]), (2, None)]), 8
    ).collect()
    token_counts = Counter(
        piece.doc_id for piece in pieces for _ in range(piece.length)
    )
    assert token_counts == {1: 20, None: 2, 2: 1} and count_sequences(pieces, 8) == 3
    assert pack_documents(make_encoded_df(spark, [])).collect() == []


def test_query_checksums(spark, tokenizer):
    rows = read_shared_rows("sf0.001", "documents")
    tokens_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        for row in rows
    }
    pieces = queries.packed_sequences(spark, shared_delivery_path("sf0.001")).collect()
    assert check_contiguous_pieces(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    assert (
        count_sequences(pieces, 1024)
        <= 1.005 * sum(map(len, tokens_by_doc.values())) / 1024 + 1
    )
    for piece in pieces:
        ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
