"""Column and key profiling. Each profile uses a single pre-aggregated pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType

from tallario.functions import cells
from tallario.functions.arithmetic import total
from tallario.functions.sqltext import literal, quoted
from tallario.operators.cleaning import (
    KEEP_MISSING_CODES,
    clean_text,
    complete_cases,
    is_complete,
    parse_numeric_columns,
)
from tallario.operators.joins import union_all
from tallario.operators.statistics import frequencies

TYPE_CATEGORIES = {StringType: "text", IntegralType: "integer", FractionalType: "float"}

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and ``value``, including nulls."""
    unpivoted = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "value"
    )
    return frequencies(unpivoted, ["column_name"], "value")


def count_numeric_values(counts: DataFrame) -> DataFrame:
    """Regroup ``count_values`` output by numeric value. Parsing runs once per distinct string, not once per row."""
    parsed = parse_numeric_columns(
        clean_text(counts, ["value"]), ["value"], KEEP_MISSING_CODES
    )
    return frequencies(parsed, ["column_name"], "value", weight="n_rows")


def describe_text(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mode and its non-null, blank, padded and distinct counts from ``count_values`` output.

    Uses a global aggregation, which streams the distinct values. A grouped string minimum would force a sort.
    """
    value = F.col("value")
    trimmed_value = F.col("core")
    column_stats = []
    for name in columns:
        in_column = F.col("column_name") == name
        has_value = in_column & value.isNotNull()
        mode = F.min(
            F.when(has_value, F.struct((-F.col("n_rows")).alias("rarity"), value))
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                total("n_rows", in_column).alias("n_rows"),
                total("n_rows", has_value).alias("n_values"),
                total("n_rows", in_column & (trimmed_value == "")).alias("n_blank"),
                total(
                    "n_rows",
                    in_column & (trimmed_value != "") & (trimmed_value != value),
                ).alias("n_padded"),
                F.count_if(has_value).alias("n_distinct"),
                mode["value"].alias("top_value"),
                F.coalesce(-mode["rarity"], F.lit(0)).alias("top_count"),
            )
        )
    stripped = counts.withColumn("core", cells.strip_whitespace("value"))
    return stripped.agg(F.array(*column_stats).alias("figures")).select(
        F.inline("figures")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type category and its null and non-null counts."""
    column_structs = []
    for field in df.schema:
        category = next(
            (
                name
                for base, name in TYPE_CATEGORIES.items()
                if isinstance(field.dataType, base)
            ),
            None,
        )
        column_structs.append(
            f"struct({literal(field.name)}, {literal(category or field.dataType.typeName())})"
        )
    counts = ", ".join(f"count({quoted(name)})" for name in df.columns)
    return (
        df.selectExpr("count(*) AS n_rows", f"array({counts}) AS filled")
        .selectExpr(
            "*", f"posexplode(array({', '.join(column_structs)})) AS (place, described)"
        )
        .selectExpr(
            "described.col1 AS column_name",
            "described.col2 AS kind",
            "n_rows",
            "filled[place] AS n_values",
            "n_rows - filled[place] AS n_null",
        )
    )


def audit_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null, duplicate and conflicting keys. Only keys and row hashes are shuffled."""
    non_key_columns = [quoted(name) for name in df.columns if name not in keys]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.expr(
        f"xxhash64({', '.join(['0', *(f'{name} IS NULL, {name}' for name in non_key_columns)])})"
    )
    per_key = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
    )
    has_key = is_complete(per_key, keys)
    return per_key.agg(
        total("n").alias("n_rows"),
        total("n", ~has_key).alias("null_key_rows"),
        F.count_if(has_key).alias("distinct_keys"),
        total(F.col("n") - 1, has_key).alias("surplus_rows"),
        F.count_if(has_key & F.col("conflicting")).alias("conflicting_keys"),
    )


def _concat_non_null_keys(keys: DataFrame) -> DataFrame:
    # Cleaned keys contain no tabs, so a tab is an unambiguous delimiter.
    return complete_cases(keys).select(F.concat_ws("\t", *keys.columns).alias("key"))


def estimate_distinct_keys(keys: DataFrame) -> DataFrame:
    """Count rows with a fully non-null key and estimate distinct keys with HyperLogLog, without shuffling keys."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("key", SKETCH_BITS))
    return _concat_non_null_keys(keys).agg(
        F.count("*").alias("n_keyed_rows"), estimate.alias("approx_keys")
    )


def count_key_overlap(
    left: DataFrame, right_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count distinct matched and unmatched keys between ``left`` and each of ``right_tables`` in a single shuffle."""
    tables = enumerate([left, *right_tables.values()])
    tagged = union_all(
        [
            _concat_non_null_keys(keys).withColumn("seen", F.expr(f"{1 << bit}L"))
            for bit, keys in tables
        ]
    )
    overlaps = []
    for bit, name in enumerate(right_tables, 1):
        in_left = F.expr("bit_get(seen, 0) = 1")
        in_right = F.expr(f"bit_get(seen, {bit}) = 1")
        overlaps.append(
            F.struct(
                F.lit(name).alias("right_module"),
                F.count_if(in_left & in_right).alias("n_both"),
                F.count_if(in_left & ~in_right).alias("n_left_only"),
                F.count_if(~in_left & in_right).alias("n_right_only"),
            )
        )
    per_key = tagged.groupBy("key").agg(F.bit_or("seen").alias("seen"))
    return per_key.agg(F.array(*overlaps).alias("overlaps")).select(
        F.inline("overlaps")
    )


def check_ranges(
    counts: DataFrame, rules: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count null, non-numeric, in-range and out-of-range values in ``count_values`` output per column in ``rules``."""
    parsed = clean_text(counts, ["value"]).withColumn("number", cells.number("value"))
    value, number = F.col("value"), F.col("number")
    in_range = F.exists(
        "ranges", lambda bounds: number.between(bounds["low"], bounds["high"])
    )
    zero_counts = rules.select(*join_keys, F.lit(0).alias("n_rows"))
    return (
        parsed.unionByName(zero_counts, allowMissingColumns=True)
        .join(rules, list(join_keys))
        .groupBy(*join_keys)
        .agg(
            total("n_rows", value.isNull()).alias("n_null"),
            total("n_rows", value.isNotNull() & number.isNull()).alias("n_junk"),
            total("n_rows", in_range).alias("n_allowed"),
            total("n_rows", ~in_range).alias("n_outside"),
        )
    )


def with_attrition(steps: DataFrame) -> DataFrame:
    """Add the number and percentage of rows lost between ``rows_before`` and ``rows_after``."""
    rows_lost = F.col("rows_before") - F.col("rows_after")
    return steps.withColumns(
        {
            "rows_lost": rows_lost,
            "pct_lost": 100.0 * rows_lost / F.greatest("rows_before", F.lit(1)),
        }
    )
