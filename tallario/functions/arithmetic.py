"""Arithmetic that is safe for empty groups, and deterministic per-row random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(count_col: Column | str, where: Column | None = None) -> Column:
    """Sum ``count_col`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    count_col = F.col(count_col) if isinstance(count_col, str) else count_col
    return F.coalesce(
        F.sum(count_col if where is None else F.when(where, count_col)), F.lit(0)
    )


def logistic(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def random_bits(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Hash the row's keys to 64 pseudorandom bits that are stable across task retries and repartitioning.

    Values from different namespaces are independent.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_cols)


def random_fraction(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Scale ``random_bits`` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, namespace, *key_cols), 11) / float(
        1 << 53
    )
