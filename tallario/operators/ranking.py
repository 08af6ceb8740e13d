"""Top-N selection, deduplication, ranks and running totals that stay distributed on heavily skewed groups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallario.operators.joins import broadcast_if_small
from tallario.study import ROW_ORDER
from tallario.workspace import MAX_TASKS, materialize

ROWS_PER_WINDOW = 100_000

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order: Order,
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1. Null is treated as a group value.

    Spark plans this as a window group limit before and after the shuffle. Each input partition sends at most
    ``limit`` rows per group, so even a heavily skewed key shuffles only a few rows.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"{rank} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Order = (ROW_ORDER,)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row. Its nulls are not filled from later rows."""
    return top_n_per_group(df, keys, order, 1, rank="_place").drop("_place")


def deduplicate_per_level(
    df: DataFrame,
    level_col: str,
    keys: Mapping[str, Sequence[str]],
    order: Order = (ROW_ORDER,),
) -> DataFrame:
    """Deduplicate a mixed-grain table in one shuffle, using the ``keys`` listed for each value of ``level_col``.

    Rows of an unlisted level, and tables without the level column, are deduplicated on all key columns.
    """
    all_keys = list(
        dict.fromkeys(name for level_keys in keys.values() for name in level_keys)
    )
    if level_col not in df.columns:
        return first_per_key(df, all_keys, order)
    masked_levels = {
        name: [level for level, level_keys in keys.items() if name not in level_keys]
        for name in all_keys
    }
    masked_keys = [
        F.when(F.col(level_col).isin(levels), None).otherwise(F.col(name))
        for name, levels in masked_levels.items()
    ]
    return first_per_key(df, [level_col, *masked_keys], order)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    sum_cols: Sequence[str],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add an inclusive ``running_<name>`` and the group's ``total_<name>`` for each of ``sum_cols``.

    ``order`` must have no ties within a group. Tables with more than ``rows_per_window`` rows are range-partitioned
    evenly, regardless of group boundaries, and running totals are offset by the group's sum in earlier partitions.
    """
    rows = materialize(df)
    num_partitions = min(math.ceil(rows.count() / rows_per_window), MAX_TASKS)
    if num_partitions <= 1:
        return rows.withColumns(
            {
                **_running_total_exprs(by, order, sum_cols),
                **_group_total_exprs(by, sum_cols),
            }
        )

    # Range bounds are sampled, so materialize to ensure both branches of the plan see the same partitions.
    rows = materialize(
        rows.repartitionByRange(num_partitions, *by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    rows = rows.withColumn("_piece", F.struct("_range", *by))
    subtotals = rows.groupBy("_piece", "_range", *by).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = subtotals.withColumns(
        {
            **_running_total_exprs(by, ["_range"], sum_cols),
            **_group_total_exprs(by, sum_cols),
        }
    ).select(
        "_piece",
        *(
            (F.col(f"running_{name}") - F.col(name)).alias(f"_before_{name}")
            for name in sum_cols
        ),
        *(f"total_{name}" for name in sum_cols),
    )
    return (
        rows.withColumns(_running_total_exprs(["_piece"], order, sum_cols))
        .join(broadcast_if_small(offsets), "_piece")
        .withColumns(
            {
                f"running_{name}": F.col(f"running_{name}") + F.col(f"_before_{name}")
                for name in sum_cols
            }
        )
        .drop("_piece", "_range", *(f"_before_{name}" for name in sum_cols))
    )


def _running_total_exprs(
    by: Sequence[str], order: Order, sum_cols: Sequence[str]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {f"running_{name}": F.sum(name).over(window) for name in sum_cols}


def _group_total_exprs(by: Sequence[str], sum_cols: Sequence[str]) -> dict[str, Column]:
    return {
        f"total_{name}": F.sum(name).over(Window.partitionBy(*by)) for name in sum_cols
    }


def with_group_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    sum_cols: Sequence[str] = (),
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add the 1-based ``rank`` within each group, the ``group_size`` and ``total_<name>`` for each of ``sum_cols``."""
    cumulative = with_running_totals(
        df.withColumn("_row", F.lit(1)), by, order, ["_row", *sum_cols], rows_per_window
    )
    renamed = cumulative.withColumnsRenamed(
        {"running__row": "rank", "total__row": "group_size"}
    )
    return renamed.drop("_row", *(f"running_{name}" for name in sum_cols))
