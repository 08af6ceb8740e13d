"""Test tiled top-k inner product search against a brute-force reference using arbitrary-precision integers."""

from __future__ import annotations

import math
import random

from tallario.llm.top_k import MAX_SCORE, quantise, top_inner_products
from tallario.workspace import literal_table
from tests.llm.support import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, k):
    expected = []
    for query_id, query in rows:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_matches = sorted(
            (-max(-MAX_SCORE, min(score, MAX_SCORE)), vec_id)
            for score, vec_id in scores
        )[:k]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(expected)


def test_handles_multiple_tiles_ties_and_duplicate_rows(spark):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-2, 2) for _ in range(3)] if n % 3 else [1, 1, 1])
        for n in range(-20, 130)
    ]
    vectors_df = with_clashing_columns(
        literal_table(
            spark, [*rows, *rows[:9], (None, [9, 9, 9]), (999, None)], VECTOR_SCHEMA
        )
    )
    actual = top_inner_products(
        vectors_df, vectors_df, k=5, block_queries=60, shard_rows=16, fan_in=3
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(rows, 5)


def test_handles_large_values_mixed_dimensions_and_fewer_rows_than_k(spark):
    rows = list(
        enumerate(
            [
                [2**30 + 1, 1],
                [2**30 + 3, 2],
                [2**30 + 3, 1],
                [2**62, 2**62],
                [-(2**62)],
                [],
                [0, 0, 5],
            ]
        )
    )
    vectors_df = literal_table(spark, rows, VECTOR_SCHEMA)
    assert sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df).collect())
    ) == brute_force_top_k(rows, 10)


def test_quantise_floors_values_and_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, []),
        (None, [1.0]),
    ]
    embeddings_df = with_clashing_columns(
        literal_table(spark, rows, "vec_id long, embedding array<float>")
    )
    assert sorted(map(tuple, quantise(embeddings_df).collect())) == [
        (1, [512, -1]),
        (6, []),
    ]


def test_empty_and_single_row_inputs(spark):
    empty_df = literal_table(spark, [], VECTOR_SCHEMA)
    single_row_df = literal_table(spark, [(0, [1])], VECTOR_SCHEMA)
    for queries_df, vectors_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, vectors_df).collect() == []
    assert top_inner_products(
        single_row_df, single_row_df, skip_own_id=False
    ).collect() == [(0, 1, 0, 1)]
