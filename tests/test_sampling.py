"""Test that samples, splits and folds are exactly sized, uniform and independent of partitioning."""

import math
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallario.operators import sampling
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows


@pytest.fixture
def labelled(spark):
    return spark.range(30_001, numPartitions=3).selectExpr(
        "id", "int(id % 9 = 0) AS label"
    )


@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_class_quotas_sum_to_target_size_and_round_positives_to_nearest(
    negatives, positives
):
    quotas = sampling.allocate_class_quotas(
        {0: negatives, 1: positives}, Fraction(1, 5)
    )
    target_size = -(-(negatives + positives) // 5)
    assert sum(quotas.values()) == target_size
    assert quotas[1] == math.floor(
        Fraction(target_size * positives, negatives + positives) + Fraction(1, 2)
    )


def test_quota_rounding_ties_favour_positive_class():
    assert sampling.allocate_class_quotas({0: 15, 1: 5}, Fraction(1, 10)) == {
        0: 1,
        1: 1,
    }


def test_stratified_split_is_exact_and_uniform(labelled):
    test_df = sampling.stratified_split(labelled, "label", ["id"]).where(
        "split = 'test'"
    )
    assert collect_sorted_rows(test_df.groupBy("label").count()) == [
        (0, 5334),
        (1, 667),
    ]
    assert all(
        1850 < count < 2150
        for _, count in test_df.groupBy(F.expr("id div 10001")).count().collect()
    )


def test_stratified_split_is_independent_of_partitioning_and_search_depth(labelled):
    baseline_df = sampling.stratified_split(labelled, "label", ["id"])
    assert_same_rows(
        sampling.stratified_split(
            labelled.repartition(7), "label", ["id"], rows_at_cut=0
        ),
        baseline_df,
    )
    assert "Exchange" not in physical_plan(baseline_df)


def test_different_seeds_produce_different_splits(labelled):
    first_df, second_df = (
        sampling.stratified_split(labelled, "label", ["id"], seed=seed)
        for seed in (1, 2)
    )
    assert 1000 < first_df.intersect(second_df).where("split = 'test'").count() < 1400


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_stratified_split_handles_empty_and_tiny_inputs(spark, rows):
    split_df = sampling.stratified_split(
        spark.range(rows).selectExpr("id", "int(id) AS label"), "label", ["id"]
    )
    assert split_df.where("split = 'test'").count() == min(rows, 1)


def test_folds_match_ntile_for_every_class_size(spark):
    df = spark.range(1, 9).selectExpr("id AS label", "explode(sequence(1, id)) AS key")
    expected_df = df.withColumn(
        "fold", F.ntile(3).over(Window.partitionBy("label").orderBy("key"))
    )
    assert_same_rows(sampling.stratified_folds(df, "label", ["key"], 3), expected_df)


def test_sample_has_exact_size_no_duplicates_and_no_order_bias(labelled):
    sample_pdf = sampling.sample_rows(labelled, ["id"], 1000).toPandas()
    assert sorted(sample_pdf.sample_no) == list(range(1, 1001))
    assert sample_pdf.id.is_unique and 14_000 < sample_pdf.id.mean() < 16_000
    assert sampling.sample_rows(labelled.where("id < 7"), ["id"], 1000).count() == 7


def test_class_weights_with_one_class_absent(spark):
    assert collect_sorted_rows(
        sampling.class_balance(spark.range(4).selectExpr("1 AS y"), "y")
    ) == [(1, 4, 1.0, 1.0, 0.0)]
