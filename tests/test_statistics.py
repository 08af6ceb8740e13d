"""Test statistics and classification metrics against NumPy, pandas and hand-computed results."""

import math

import numpy as np
import pandas as pd
import pytest

from tallario.operators import profiling, statistics
from tallario.workspace import literal_table
from tests.support import collect_sorted_rows


def collect_by_key(df, key):
    return {row[key]: row for row in df.collect()}


def test_weighted_box_stats_match_numpy_on_repeated_values(spark):
    rng = np.random.default_rng(1)
    values = rng.standard_t(3, 200).round(1)
    weights = rng.integers(1, 5, 200)
    rows = [("many", *row) for row in zip(values.tolist(), weights.tolist())] + [
        ("one", 2.0, 1),
        ("none", None, 3),
    ]
    counts_df = statistics.frequencies(
        literal_table(spark, rows, "g string, v double, w int"), ["g"], "v", "w"
    )
    stats_by_group = collect_by_key(statistics.compute_box_stats(counts_df, ["g"]), "g")

    repeated = np.repeat(values, weights)
    q1, median, q3 = np.quantile(repeated, [0.25, 0.5, 0.75])
    inliers = repeated[np.abs(repeated - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9]
    stats = stats_by_group["many"]
    assert (stats.n, stats.mean, stats.std) == pytest.approx(
        (len(repeated), repeated.mean(), repeated.std(ddof=1))
    )
    assert (stats.q1, stats.median, stats.q3) == pytest.approx((q1, median, q3))
    assert (stats.whisker_low, stats.whisker_high) == (inliers.min(), inliers.max())
    assert stats.n_below + stats.n_above == len(repeated) - len(inliers) > 0
    assert (stats_by_group["one"].median, stats_by_group["one"].std) == (2.0, None)
    assert (
        stats_by_group["none"].n,
        stats_by_group["none"].mean,
        stats_by_group["none"].n_below,
    ) == (0, None, 0)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = literal_table(
        spark,
        [("g", value) for value in (-0.2, 0.1, 0.2, 0.3, 0.6)],
        "g string, v double",
    )
    stats = statistics.compute_box_stats(
        statistics.frequencies(df, ["g"], "v"), ["g"]
    ).first()
    assert (stats.whisker_low, stats.whisker_high, stats.n_below, stats.n_above) == (
        -0.2,
        0.6,
        0,
        0,
    )


def test_histogram_keeps_empty_bins_includes_max_and_widens_constant_range(spark):
    df = literal_table(
        spark, [(0.0, 5.0), (0.3, 5.0), (0.4, None)], "spread double, constant double"
    )
    assert collect_sorted_rows(
        statistics.histogram(df, {"spread": 4, "constant": 2})
    ) == [
        ("constant", 0, 4.5, 5.0, 0),
        ("constant", 1, 5.0, 5.5, 2),
        ("spread", 0, 0.0, 0.1, 1),
        ("spread", 1, 0.1, 0.2, 0),
        ("spread", 2, 0.2, 0.3, 0),
        ("spread", 3, 0.3, 0.4, 2),
    ]


def test_kernel_density_requires_two_distinct_values(spark):
    counts_df = literal_table(
        spark, [(1.0, 9), (None, 4)], "value double, n_rows bigint"
    )
    assert statistics.kernel_density(counts_df, points=200, histogram_bins=50).isEmpty()


def test_correlations_are_pairwise_weighted_and_numerically_stable(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": rng.normal(size=80), "constant": 0.1, "w": rng.integers(1, 4, 80)}
    )
    pdf["far"] = (pdf.a + rng.normal(size=80) + 1e8).mask(pdf.index % 7 == 0)
    df = spark.createDataFrame(pdf).replace(math.nan, None)
    actual = {
        (row.x, row.y): row
        for row in statistics.correlations(df, ["a", "far", "constant"], "w").collect()
    }

    repeated = pdf.loc[pdf.index.repeat(pdf.w)]
    assert (
        actual["a", "far"].r
        == actual["far", "a"].r
        == pytest.approx(repeated.a.corr(repeated.far), rel=1e-6)
    )
    assert (actual["a", "far"].n, actual["a", "a"].n) == (
        repeated.far.count(),
        len(repeated),
    )
    assert actual["a", "a"].r == pytest.approx(1)
    assert actual["a", "constant"].r is actual["constant", "constant"].r is None


def test_trend_lines_are_null_for_a_constant_predictor(spark):
    df = literal_table(
        spark,
        [(1.0, 0.0, 0.1), (3.0, 1.0, 0.1), (5.0, 2.0, 0.1)],
        "y double, x double, flat double",
    )
    trend_lines = collect_by_key(
        statistics.fit_trend_lines(df, "y", ["x", "flat"]), "predictor"
    )
    assert trend_lines["x"][1:] == pytest.approx((3, 2, 1, 1))
    assert trend_lines["flat"][1:] == (3, None, None, None)


def test_audit_key_reports_conflict_when_only_null_position_differs(spark):
    rows = [
        ("k", "a", None),
        ("k", None, "a"),
        ("same", None, "b"),
        ("same", None, "b"),
        (None, "c", "c"),
    ]
    audit = profiling.audit_key(
        literal_table(spark, rows, "key string, x string, y string"), ["key"]
    ).first()
    assert (audit.n_rows, audit.null_key_rows, audit.distinct_keys) == (5, 1, 2)
    assert (audit.surplus_rows, audit.conflicting_keys) == (2, 1)


def make_predictions_df(spark, **models):
    rows = [
        (name, label, int(score > 0.5), score)
        for name, cases in models.items()
        for label, score in cases
    ]
    return literal_table(
        spark, rows, "model_name string, y_true int, y_pred int, score double"
    )
