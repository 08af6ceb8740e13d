"""Exploratory analysis of the z-score's distribution and correlations, before incomplete rows are dropped."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.functions import cells
from tallario.functions.arithmetic import percent, total
from tallario.functions.records import is_stunted
from tallario.operators import statistics
from tallario.operators.joins import union_all
from tallario.plans.assembly import (
    ASSEMBLED_COLUMNS,
    ASSEMBLED_NUMBERS,
    REPEATS,
    assembled_counts,
    rows_after_joins,
)
from tallario.sources.csv_tables import read_output_csv, write_summary
from tallario.sources.delivery import Delivery, open_delivery
from tallario.workspace import run_concurrently, materialize, new_scratch_path

log = logging.getLogger(__name__)

TOTAL_DIMENSION = "total"
GROUP_KEYS = ["dimension", "category"]
ORDERED_DIMENSIONS = {
    "riqueza": list(study.WEALTH.values()),
    "educacion_madre": list(study.EDUCATION.values()),
}
GROUP_STATS = ("n", "mean", "median", "std", "q1", "q3", "iqr", "outliers")

# Maps each row label in the published z-score summary to its statistic column.
SUMMARY_METRICS = {
    "Media": "mean",
    "Mediana": "median",
    "Desv. Estándar": "std",
    "Mínimo": "min_value",
    "Máximo": "max_value",
    "Q1 (25%)": "q1",
    "Q3 (75%)": "q3",
    "IQR": "iqr",
    "Outliers detectados": "outliers",
    "Por debajo de -2 SD": "pct_stunted",
}

# Display labels for the coded variables in the correlation table.
CODE_DISPLAY_LABELS = {
    "v106": "V106 (Educacion Madre)",
    "hv270": "HV270 (Riqueza)",
    "hv025": "HV025 (Zona)",
}

CORRELATION = "correlation"
# Numeric columns of each published study table.
REPORTS = {
    "haz": ("Valor",),
    CORRELATION: ASSEMBLED_NUMBERS,
    **dict.fromkeys(ORDERED_DIMENSIONS, GROUP_STATS),
}

Z_SCORE_BINS = 50
DENSITY_POINTS = 200


def count_z_scores(children_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count z-score frequencies per category of ``dimensions``. The 'total' dimension includes all rows."""
    weight_col = REPEATS if REPEATS in children_df.columns else None
    children_df = children_df.withColumn(TOTAL_DIMENSION, F.lit(TOTAL_DIMENSION))
    long_df = statistics.unpivot_dimensions(
        children_df, dimensions, ["haz_score", *([weight_col] if weight_col else [])]
    )
    return statistics.frequencies(long_df, GROUP_KEYS, "haz_score", weight_col)


def _compute_z_score_stats(
    children_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    # Children with a null z-score stay in the denominator, so this percentage slightly understates prevalence.
    pct_stunted = percent(total("n_rows", is_stunted("value")), F.sum("n_rows")).alias(
        "pct_stunted"
    )
    stats_df = statistics.compute_box_stats(
        count_z_scores(children_df, dimensions), GROUP_KEYS, pct_stunted
    )
    return stats_df.withColumn("outliers", F.expr("n_below + n_above"))


def _build_overall_summary(stats_df: DataFrame) -> DataFrame:
    overall_df = stats_df.filter(F.col("dimension") == TOTAL_DIMENSION)
    summary_df = overall_df.selectExpr(
        *(f"double(max({name})) AS {name}" for name in SUMMARY_METRICS.values())
    )
    metric_cols = [F.col(name).alias(label) for label, name in SUMMARY_METRICS.items()]
    return summary_df.fillna({"outliers": 0}).unpivot(
        [], metric_cols, "metric", "value"
    )


def _build_grouped_summary(stats_df: DataFrame) -> DataFrame:
    reindexed_df = statistics.reindex_categories(
        stats_df.select(*GROUP_KEYS, *GROUP_STATS), ORDERED_DIMENSIONS
    )
    return reindexed_df.fillna({"outliers": 0})


def with_display_labels(corr_df: DataFrame) -> DataFrame:
    """Add display labels for both variables of a correlation."""
    return corr_df.withColumns(
        {
            f"{axis}_label": F.coalesce(
                cells.lookup_value(axis, CODE_DISPLAY_LABELS), axis
            )
            for axis in "xy"
        }
    )


def distribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten height-for-age z-score statistics, including the outlier count and stunting percentage."""
    return _build_overall_summary(
        _compute_z_score_stats(
            assembled_counts(open_delivery(spark, folder)), [TOTAL_DIMENSION]
        )
    )


def grouped_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize z-scores by ordered wealth and maternal education categories, detecting outliers per group."""
    return _build_grouped_summary(
        _compute_z_score_stats(
            assembled_counts(open_delivery(spark, folder)), list(ORDERED_DIMENSIONS)
        )
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the z-score, three measurements, and education, wealth and zone codes."""
    corr_df = statistics.correlations(
        assembled_counts(open_delivery(spark, folder)), ASSEMBLED_NUMBERS, REPEATS
    )
    return with_display_labels(corr_df).select("x", "y", "x_label", "y_label", "n", "r")


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the z-score's kernel density estimate, scaled to overlay its histogram."""
    counts_df = statistics.frequencies(
        assembled_counts(open_delivery(spark, folder)), [], "haz_score", REPEATS
    )
    return statistics.kernel_density(counts_df, DENSITY_POINTS, Z_SCORE_BINS)


def _log_assembly(delivery: Delivery, children_df: DataFrame) -> None:
    for join_name, row_count in rows_after_joins(delivery).collect():
        log.info("%d rows after joining %s", row_count, join_name)
    null_counts = children_df.agg(
        *(total(REPEATS, F.isnull(name)).alias(name) for name in ASSEMBLED_COLUMNS)
    ).first()
    log.info("nulls per column: %s", null_counts.asDict())


def report_path(output_dir: str, report: str) -> str:
    """Return the CSV path of a study table in ``output_dir``."""
    return f"{output_dir}/study_{report}.csv"


def publish_study(delivery: Delivery, output_dir: str) -> None:
    """Write the z-score summary, the 7x7 correlation matrix, and the summaries by wealth and education as CSV."""
    children_df = materialize(assembled_counts(delivery))
    _log_assembly(delivery, children_df)

    stats_df = materialize(
        _compute_z_score_stats(children_df, [TOTAL_DIMENSION, *ORDERED_DIMENSIONS])
    )
    corr_df = statistics.correlations(children_df, ASSEMBLED_NUMBERS, REPEATS)
    matrix_df = (
        corr_df.groupBy(F.col("x").alias("variable"))
        .pivot("y", list(ASSEMBLED_NUMBERS))
        .max("r")
    )
    tables = {
        "haz": _build_overall_summary(stats_df).toDF("Métrica", "Valor"),
        CORRELATION: matrix_df.orderBy(
            F.array_position(F.lit(list(ASSEMBLED_NUMBERS)), F.col("variable"))
        ),
    }
    for dimension in ORDERED_DIMENSIONS:
        summary_df = (
            _build_grouped_summary(stats_df)
            .filter(F.col("dimension") == dimension)
            .orderBy("ordinal")
        )
        tables[dimension] = summary_df.select(
            F.col("category").alias(dimension), *GROUP_STATS
        )
    run_concurrently(
        delivery.spark,
        lambda report: write_summary(tables[report], report_path(output_dir, report)),
        tables,
    )


def read_study_table(spark: SparkSession, output_dir: str, report: str) -> DataFrame:
    """Read a published study table and unpivot it to ``(row_label, column_label, value)`` rows."""
    value_cols = REPORTS[report]
    raw_df = read_output_csv(
        spark,
        report_path(output_dir, report),
        {name.lower(): "double" for name in value_cols},
    )
    renamed_df = raw_df.drop(study.ROW_ORDER).toDF("row_label", *value_cols)
    return renamed_df.unpivot("row_label", None, "column_label", "value")


def preparation_report(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four study tables, read them back, and return their union in long format."""
    output_dir = output_dir or new_scratch_path(spark, "study")
    publish_study(open_delivery(spark, folder), output_dir)

    def read_report(report: str) -> DataFrame:
        return read_study_table(spark, output_dir, report).select(
            F.lit(report).alias("report"), "*"
        )

    return union_all(run_concurrently(spark, read_report, REPORTS))
