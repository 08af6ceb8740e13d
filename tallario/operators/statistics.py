"""Exact descriptive statistics.

Most functions start from a frequency table of ``(groups, value, n_rows)``, built in a single pass with partial
aggregation before the shuffle. Fixed-precision measures reduce to a few thousand rows, but low cardinality is
not required: quantiles are computed from distributed running totals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallario.functions.arithmetic import total
from tallario.functions.sqltext import literal, quoted
from tallario.operators.joins import broadcast_if_small
from tallario.operators.ranking import with_running_totals
from tallario.workspace import literal_table, materialize

# Values this close to an IQR fence or bin edge are treated as equal to it, to absorb floating-point error.
TOLERANCE = 1e-9
IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot non-null ``dimensions`` into ``(dimension, category)`` rows so all breakdowns aggregate in one pass."""
    return df.unpivot(
        list(keep_cols), list(dimensions), "dimension", "category"
    ).filter("category IS NOT NULL")


def reindex_categories(
    df: DataFrame, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Reindex each dimension to exactly the listed categories and add ``ordinal``. Missing categories get nulls."""
    rows = [
        (name, label, ordinal)
        for name, labels in categories.items()
        for ordinal, label in enumerate(labels, 1)
    ]
    categories_df = literal_table(
        df.sparkSession, rows, "dimension string, category string, ordinal int"
    )
    return categories_df.join(df, ["dimension", "category"], "left")


def frequencies(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Count rows (``n_rows``) per group and ``value``, including nulls, optionally weighted by ``weight``."""
    row_count = F.sum(weight) if weight else F.count("*")
    return df.groupBy(*by, F.col(value_col).alias("value")).agg(
        row_count.alias("n_rows")
    )


def _cumulative_frequencies(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    weighted = counts.selectExpr(
        "*", "if(value IS NULL, 0, n_rows) AS n", "value * n_rows AS mass"
    )
    return with_running_totals(weighted, by, ["value"], ["n", "mass"])


def _quantile_sql(probability: float) -> str:
    position = f"{literal(probability)} * (total_n - 1)"
    lower = f"min(value) FILTER (WHERE running_n > floor({position}))"
    upper = f"min(value) FILTER (WHERE running_n > ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"


def _describe(
    cumulative: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return cumulative.groupBy(*by).agg(
        F.expr("sum(n) AS n"),
        F.expr("try_divide(sum(mass), sum(n)) AS mean"),
        F.expr(
            "sqrt(try_divide(sum(n * pow(value - try_divide(total_mass, total_n), 2)), sum(n) - 1)) AS std"
        ),
        F.expr("min(value) AS min_value"),
        *(
            F.expr(f"{_quantile_sql(probability)} AS {name}")
            for name, probability in QUARTILES.items()
        ),
        F.expr("max(value) AS max_value"),
        *extra_aggs,
    )


def describe(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per group of a frequency table."""
    return _describe(_cumulative_frequencies(counts, by), by)


def with_iqr_fences(stats: DataFrame) -> DataFrame:
    """Add the interquartile range and the lower and upper outlier fences."""
    iqr = F.col("q3") - F.col("q1")
    margin = IQR_MULTIPLIER * iqr
    return stats.withColumns(
        {
            "iqr": iqr,
            "fence_low": F.col("q1") - margin,
            "fence_high": F.col("q3") + margin,
        }
    )


def is_low_outlier(value_col: str) -> Column:
    """Return whether ``value_col`` is below the lower IQR fence."""
    return F.col(value_col) < F.col("fence_low") - TOLERANCE


def is_high_outlier(value_col: str) -> Column:
    """Return whether ``value_col`` is above the upper IQR fence."""
    return F.col(value_col) > F.col("fence_high") + TOLERANCE


def compute_box_stats(
    counts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Extend ``describe`` with fences, whiskers, outlier counts and ``extra_aggs`` per group of a frequency table."""
    cumulative = _cumulative_frequencies(counts, by)
    stats = with_iqr_fences(_describe(cumulative, by, *extra_aggs))
    is_below = is_low_outlier("value")
    is_above = is_high_outlier("value")
    inlier_value = F.when(~is_below & ~is_above, F.col("value"))
    return (
        cumulative.select(*by, "value", "n_rows")
        .join(broadcast_if_small(stats), list(by))
        .groupBy(*stats.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            total("n_rows", is_below).alias("n_below"),
            total("n_rows", is_above).alias("n_above"),
        )
    )


def histogram(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count values in equal-width bins from each column's min to max. Empty bins are kept; the last bin is closed."""
    keys = ["column_name"]
    counts = materialize(
        frequencies(
            df.unpivot([], list(bins), "column_name", "value").dropna(), keys, "value"
        )
    )
    bin_specs = (
        counts.groupBy(keys)
        .agg(F.min("value").alias("least"), F.max("value").alias("most"))
        .join(
            literal_table(
                df.sparkSession, bins.items(), "column_name string, bins int"
            ),
            keys,
        )
        .selectExpr(
            "column_name",
            "bins",
            "if(least = most, least - 0.5D, least) AS low",
            "if(least = most, 1D, most - least) / bins AS width",
        )
    )
    bin_no = F.expr(
        f"int(least(floor((value - low + {literal(TOLERANCE)}) / width), bins - 1)) AS bin_no"
    )
    # Safe to broadcast: ``bin_specs`` has at most one row per entry in ``bins``, regardless of data size.
    bin_counts = (
        counts.join(F.broadcast(bin_specs), keys)
        .groupBy(*keys, bin_no)
        .agg(F.sum("n_rows").alias("n"))
    )
    return (
        bin_specs.withColumn("bin_no", F.expr("explode(sequence(0, bins - 1))"))
        .join(bin_counts, [*keys, "bin_no"], "left")
        .selectExpr(
            "column_name",
            "bin_no",
            "round(low + bin_no * width, 6) AS bin_low",
            "round(low + (bin_no + 1) * width, 6) AS bin_high",
            "coalesce(n, 0) AS n",
        )
    )


def kernel_density(counts: DataFrame, points: int, histogram_bins: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate using Scott's rule, plus scaled counts for a histogram overlay."""
    counts = materialize(counts.dropna())
    n, mean, min_value, max_value = counts.selectExpr(
        "sum(n_rows)", "sum(value * n_rows) / sum(n_rows)", "min(value)", "max(value)"
    ).first()
    if min_value == max_value:
        return literal_table(
            counts.sparkSession,
            [],
            "point_no int, x double, density double, scaled_count double",
        )

    (sum_squares,) = counts.select(
        F.sum(F.col("n_rows") * (F.col("value") - mean) ** 2)
    ).first()
    bandwidth = math.sqrt(sum_squares / (n - 1)) * n**-0.2
    x = min_value + F.col("point_no") * ((max_value - min_value) / (points - 1))
    weighted_kernel = F.col("n_rows") * F.exp(
        -0.5 * ((x - F.col("value")) / bandwidth) ** 2
    )
    density = F.sum(weighted_kernel) / (n * bandwidth * math.sqrt(math.tau))
    return (
        counts.withColumn("point_no", F.expr(f"explode(sequence(0, {points - 1}))"))
        .groupBy("point_no")
        .agg(
            x.alias("x"),
            density.alias("density"),
            (density * (n * (max_value - min_value) / histogram_bins)).alias(
                "scaled_count"
            ),
        )
    )


def correlations(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of ``columns`` over the ``n`` rows where both are non-null.

    Moments are computed per ``weight`` stratum with Spark's numerically stable aggregates and then pooled,
    so weighted rows never need to be exploded into duplicates.
    """
    pairs = list(combinations_with_replacement(sorted(columns), 2))
    stack_args = ", ".join(
        f"{pair_id}, double({quoted(x)}), double({quoted(y)})"
        for pair_id, (x, y) in enumerate(pairs)
    )
    strata = (
        df.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)",
            f"{quoted(weight) if weight else 1} AS weight",
        )
        .dropna()
        .groupBy("pair", "weight")
        .agg(
            F.expr("count(*) * weight AS n"),
            F.expr("covar_pop(a, b) AS covariance"),
            *(
                F.expr(f"{stat}({v}) AS {stat}_{v}")
                for v in "ab"
                for stat in ("avg", "var_pop", "min", "max")
            ),
        )
    )
    window, n = Window.partitionBy("pair"), F.col("n")
    mean_offsets = {
        f"shift_{v}": F.col(f"avg_{v}")
        - F.sum(n * F.col(f"avg_{v}")).over(window) / F.sum(n).over(window)
        for v in "ab"
    }
    sum_squares_a, sum_squares_b = (
        F.expr(f"sum(n * (var_pop_{v} + shift_{v} * shift_{v}))") for v in "ab"
    )
    r = F.try_divide(
        F.expr("sum(n * (covariance + shift_a * shift_b))"),
        F.sqrt(sum_squares_a * sum_squares_b),
    )
    both_vary = F.expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    pooled = (
        strata.withColumns(mean_offsets)
        .groupBy("pair")
        .agg(
            F.sum(n).alias("n"),
            F.when(both_vary, F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)).alias(
                "r"
            ),
        )
    )
    matrix_entries = [
        (x, y, pairs.index((min(x, y), max(x, y))))
        for x, y in product(columns, repeat=2)
    ]
    matrix = literal_table(
        df.sparkSession, matrix_entries, "x string, y string, pair int"
    )
    return matrix.join(pooled, "pair", "left").selectExpr(
        "x", "y", "coalesce(n, 0) AS n", "r"
    )


def fit_trend_lines(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit a separate least-squares regression of ``outcome`` on each predictor in a single pass."""
    y = F.col(outcome)
    regressions = []
    for name in predictors:
        x = F.col(name)
        paired_x = F.when(y.isNotNull(), x)
        paired_y = F.when(x.isNotNull(), y)
        x_varies = F.min(paired_x) < F.max(paired_x)
        y_varies = F.min(paired_y) < F.max(paired_y)
        regressions.append(
            F.struct(
                F.lit(name).alias("predictor"),
                F.regr_count(y, x).alias("n"),
                F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
                F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
                F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r2"),
            )
        )
    return df.agg(F.array(*regressions).alias("lines")).select(F.inline("lines"))
