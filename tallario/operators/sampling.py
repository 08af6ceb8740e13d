"""Exact samples, splits and folds. Results depend only on row keys and a seed, not on partitioning."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallario.functions.arithmetic import random_bits
from tallario.operators.ranking import with_group_rank
from tallario.study import SEED

TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(1, 5)

RANDOM_KEY_BITS = 60
BITS_PER_PASS = 12
MAX_CUTOFF_BUCKET_ROWS = 10_000


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, numbered by ``sample_no``.

    Each task retains at most ``size`` rows.
    """
    order_cols = [random_bits(seed, "sample", *key_cols), *key_cols]
    return (
        df.orderBy(*order_cols)
        .limit(size)
        .withColumn("sample_no", F.row_number().over(Window.orderBy(*order_cols)))
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count, share of rows, balanced class weight and weight relative to class 0."""
    window, n = Window.partitionBy(), F.col("n")
    total_count = F.sum(n).over(window)
    negative_count = F.sum(F.when(F.col("label") == 0, n).otherwise(0)).over(window)
    return (
        df.groupBy(F.col(label_col).alias("label"))
        .agg(F.count("*").alias("n"))
        .dropna()
        .withColumns(
            {
                "share": n / total_count,
                "balanced_weight": total_count / (F.count(n).over(window) * n),
                "ratio_weight": negative_count / n,
            }
        )
    )


def allocate_class_quotas(
    class_sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, across classes using the largest remainder method.

    Ties go to the higher label.
    """
    total_rows = sum(class_sizes.values())
    target_rows = math.ceil(total_rows * fraction)
    exact_quotas = {
        label: Fraction(target_rows * size, total_rows)
        for label, size in class_sizes.items()
    }
    unallocated = target_rows - sum(map(math.floor, exact_quotas.values()))
    rounded_up = sorted(
        exact_quotas, key=lambda label: (exact_quotas[label] % 1, label), reverse=True
    )[:unallocated]
    return {
        label: math.floor(quota) + (label in rounded_up)
        for label, quota in exact_quotas.items()
    }


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    rows_at_cut: int = MAX_CUTOFF_BUCKET_ROWS,
) -> DataFrame:
    """Add a ``split`` column, 'train' or 'test', giving each class exactly its quota of test rows.

    Each row gets a seeded random key, and the rows with the lowest keys in each class form the test set. The
    cutoff is found by counting keys in progressively finer buckets, which avoids a full sort or shuffle of the
    rows. ``df`` is scanned several times.
    """
    random_key = F.shiftrightunsigned(
        random_bits(seed, "split", *key_cols), 64 - RANDOM_KEY_BITS
    )
    sort_key = F.struct(random_key.alias("draw"), *key_cols)
    keyed_df = df.select(F.col(label_col).alias("_class"), sort_key.alias("ticket"))
    counts = _count_rows_per_bucket(keyed_df.dropna(), RANDOM_KEY_BITS - BITS_PER_PASS)
    quotas = allocate_class_quotas(
        {label: sum(buckets.values()) for label, buckets in counts.items()},
        test_fraction,
    )

    is_test = F.lit(False)
    for label, quota in quotas.items():
        if quota:
            cutoff_key = _find_nth_sort_key(
                keyed_df.filter(F.col("_class") == label),
                counts[label],
                quota,
                rows_at_cut,
            )
            cutoff = F.struct(
                *(
                    F.lit(value).alias(name)
                    for name, value in cutoff_key.asDict().items()
                )
            )
            is_test |= (F.col(label_col) == label) & (sort_key <= cutoff)
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def _count_rows_per_bucket(
    keyed_df: DataFrame, shift: int
) -> dict[int, dict[int, int]]:
    counts = defaultdict(dict)
    for label, bucket, row_count in (
        keyed_df.groupBy("_class", F.shiftright("ticket.draw", shift)).count().collect()
    ):
        counts[label][bucket] = row_count
    return counts


def _find_nth_sort_key(
    keyed_df: DataFrame, buckets: Mapping[int, int], rank: int, rows_at_cut: int
) -> Row:
    """Return the sort key at the 1-based ``rank`` within one class, given the row counts of its coarsest buckets."""
    for shift in range(RANDOM_KEY_BITS - BITS_PER_PASS, -1, -BITS_PER_PASS):
        for bucket in sorted(buckets):
            if rank <= buckets[bucket]:
                break
            rank -= buckets[bucket]
        keyed_df = keyed_df.filter(F.shiftright("ticket.draw", shift) == bucket)
        if buckets[bucket] <= rows_at_cut or shift == 0:
            break
        (buckets,) = _count_rows_per_bucket(keyed_df, shift - BITS_PER_PASS).values()
    return keyed_df.orderBy("ticket").limit(rank).collect()[-1].ticket


def stratified_folds(
    df: DataFrame, label_col: str, order_cols: Sequence[str], num_folds: int
) -> DataFrame:
    """Add a 1-based ``fold`` column by splitting each class, sorted by ``order_cols``, into contiguous folds.

    Fold sizes within a class differ by at most one row, with the larger folds first.
    """
    index = F.col("rank") - 1
    size = F.expr(f"group_size div {num_folds}")
    remainder = F.col("group_size") % num_folds
    fold = F.when(
        index < remainder * (size + 1), F.floor(index / (size + 1))
    ).otherwise(F.floor((index - remainder) / size))
    return (
        with_group_rank(df, [label_col], order_cols)
        .withColumn("fold", fold.cast("int") + 1)
        .drop("rank", "group_size")
    )
