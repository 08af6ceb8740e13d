"""Test the nearest-neighbour join used for oversampling against a brute-force search."""

import numpy as np
import pytest
from tallario.operators import neighbours
from tallario.operators.neighbours import nearest_neighbours
from tallario.workspace import literal_table
from tests.support import physical_plan, collect_sorted_rows


def make_vectors_df(spark, id_col, matrix):
    return literal_table(
        spark,
        enumerate(np.asarray(matrix, float).tolist()),
        f"{id_col} int, features array<double>",
    )


def search(spark, queries, points, k=5, **options):
    return nearest_neighbours(
        make_vectors_df(spark, "query", queries),
        make_vectors_df(spark, "id", points),
        k,
        **options,
    )


def brute_force_neighbours(queries, points, k=5):
    pairs = []
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(points - query, axis=1)
        cutoff = np.sort(distances)[:k][-1]
        candidates = [
            *np.flatnonzero(distances < cutoff - 1e-9),
            *np.flatnonzero(np.abs(distances - cutoff) <= 1e-9),
        ]
        pairs += [(query_id, point_id) for point_id in sorted(candidates[:k])]
    return pairs


def make_features_with_ties(rng, num_rows):
    """Generate rounded and one-hot features so that many distances tie. Every third row is identical."""
    matrix = np.column_stack(
        [
            rng.normal(size=(num_rows, 2)).round(1),
            np.eye(4)[rng.integers(0, 4, num_rows)][:, :3],
        ]
    )
    matrix[::3] = [0.1, 0.2, 1, 0, 0]
    return matrix


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"points_per_cell": 30},
        {"points_per_cell": 150, "rows_per_block": 40},
        {"points_per_cell": 20, "rows_per_block": 70, "cells_per_tree": 4},
    ],
)
def test_neighbours_match_brute_force_for_any_index_layout(spark, layout):
    rng = np.random.default_rng(1)
    points = make_features_with_ties(rng, 1500)
    queries = make_features_with_ties(rng, 300)
    points[7, 0], queries[1, 1] = 1e4, -1e3
    neighbours_df = search(spark, queries, points, **layout)
    assert "Cartesian" not in physical_plan(
        neighbours_df
    ) and "NestedLoop" not in physical_plan(neighbours_df)
    rows = collect_sorted_rows(neighbours_df, "query", "point.id", "distance")
    assert [row[:2] for row in rows] == brute_force_neighbours(queries, points)
    assert all(
        distance == pytest.approx(np.linalg.norm(queries[q] - points[p]))
        for q, p, distance in rows
    )


def test_approximate_search_meets_target_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 3))
    queries = rng.normal(size=(200, 3))
    pairs = collect_sorted_rows(
        search(spark, queries, points, recall=0.9, points_per_cell=100),
        "query",
        "point.id",
    )
    assert len(set(pairs)) == 5 * len(queries)
    assert (
        0.9 * len(pairs)
        < len(set(pairs) & set(brute_force_neighbours(queries, points)))
        < len(pairs)
    )


def test_comparisons_per_query_stay_bounded_and_decrease_with_lower_recall(
    spark, monkeypatch
):
    comparisons, rng = [], np.random.default_rng(5)
    queries = rng.random((400, 3))
    original_candidates = neighbours._candidates

    def count_comparisons(probes_df, index, k):
        comparisons.append(
            probes_df.join(index.points.rows, "cell").count() / len(queries)
        )
        return original_candidates(probes_df, index, k)

    monkeypatch.setattr(neighbours, "_candidates", count_comparisons)
    small_dataset = rng.random((3_000, 3))
    large_dataset = rng.random((48_000, 3))
    for points, recall in (
        (small_dataset, 1.0),
        (large_dataset, 1.0),
        (large_dataset, 0.9),
    ):
        search(
            spark,
            queries,
            points,
            recall=recall,
            points_per_cell=100,
            cells_per_tree=32,
        )
    assert comparisons[1] < 2 * comparisons[0] and comparisons[2] < 0.9 * comparisons[1]


@pytest.mark.parametrize("points", [[], [[0.0]], [[1.0]] * 3])
def test_search_returns_all_points_when_fewer_than_k(spark, points):
    assert search(spark, [[0.0], [5.0]], points).count() == 2 * len(points)


def make_examples_df(spark, matrix, num_positives):
    rows = [
        (row_id, int(row_id < num_positives), vector)
        for row_id, vector in enumerate(matrix.tolist())
    ]
    return literal_table(spark, rows, "id int, label int, features array<double>")
