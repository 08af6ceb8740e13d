"""Analytics dashboard data: headline metrics, histograms, prevalence, box plots and trend lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.functions.arithmetic import percent
from tallario.functions.records import is_stunted, stunting_flag
from tallario.operators import statistics
from tallario.operators.cleaning import clean_text, complete_cases, is_complete
from tallario.operators.joins import broadcast_if_small, union_all
from tallario.operators.sampling import sample_rows
from tallario.plans import exploration
from tallario.plans.analytic import build_analytic_rows, published_analytic
from tallario.plans.assembly import assembled_counts
from tallario.plans.exploration import TOTAL_DIMENSION, GROUP_KEYS, count_z_scores
from tallario.plans.master import build_records
from tallario.plans.publishing import publish_for_one_run, published_master
from tallario.sources import files
from tallario.sources.csv_tables import GZIP, PLAIN, write_reports
from tallario.sources.delivery import open_delivery
from tallario.workspace import (
    run_concurrently,
    literal_table,
    materialize,
    new_scratch_path,
)

SOURCES = {"master": published_master, "analytic": published_analytic}
PREVALENCE_DIMENSIONS = ("zona", "educacion_madre", "riqueza")
HISTOGRAM_BINS = {"haz_score": exploration.Z_SCORE_BINS, "edad_meses": 60}
TREND_PREDICTORS = ("peso_nacer_kg", "talla_madre_cm")
BOX_COLUMNS = (
    *GROUP_KEYS,
    "n",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "n_below",
    "n_above",
)
SCATTER_POINTS = 1_000
PREVALENCE_COUNTS_SCHEMA = (
    "dimension string, category string, n_children bigint, n_stunted bigint"
)


def build_stunting_counts(
    children: DataFrame,
    dimensions: Sequence[str] = PREVALENCE_DIMENSIONS,
    weight: Column | int = 1,
) -> DataFrame:
    """Return each child's weighted ``n_children`` and ``n_stunted``, one row per dimension plus one for the total."""
    counts = children.withColumns(
        {
            TOTAL_DIMENSION: F.lit(TOTAL_DIMENSION),
            "n_children": F.lit(weight),
            "n_stunted": weight * stunting_flag(unmeasured=0),
        }
    )
    return statistics.unpivot_dimensions(
        counts, [TOTAL_DIMENSION, *dimensions], ["n_children", "n_stunted"]
    )


def aggregate_prevalence(counts: DataFrame) -> DataFrame:
    """Aggregate ``build_stunting_counts`` into stunting prevalence. The total row is included even for empty input."""
    return (
        counts.unionByName(
            literal_table(
                counts.sparkSession,
                [(TOTAL_DIMENSION, TOTAL_DIMENSION, 0, 0)],
                PREVALENCE_COUNTS_SCHEMA,
            )
        )
        .groupBy(GROUP_KEYS)
        .agg(
            F.sum("n_children").alias("n_children"),
            F.sum("n_stunted").alias("n_stunted"),
        )
        .filter((F.col("n_children") > 0) | (F.col("dimension") == TOTAL_DIMENSION))
        .withColumn("pct_stunted", percent("n_stunted", "n_children"))
    )


@dataclass(frozen=True)
class Dashboard:
    """Analytics dashboard for one published table. Panels are limited to the columns the table has."""

    output: str
    rows: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, output: str, source: str) -> Dashboard:
        """Read the study columns of the 'master' or 'analytic' table published in ``output``."""

        def select_study_columns(df: DataFrame) -> DataFrame:
            available_columns = [
                name for name in study.STUDY_COLUMNS if name in df.columns
            ]
            return clean_text(df.select(study.ROW_ORDER, *available_columns))

        return cls(
            output, SOURCES[source](spark, output).load(select_study_columns).rows
        )

    def headline(self) -> DataFrame:
        """Return source and usable row counts, and the mean z-score, prevalence and age statistics of usable rows."""
        is_usable = is_complete(self.rows)
        measures = {
            name: (
                F.when(is_usable, F.col(name))
                if name in self.rows.columns
                else F.lit(None).cast("double")
            )
            for name in ("haz_score", "edad_meses")
        }
        return self.rows.withColumns({"usable": is_usable, **measures}).agg(
            F.count("*").alias("source_rows"),
            F.count_if("usable").alias("usable_rows"),
            F.avg("haz_score").alias("mean_haz"),
            percent(F.count_if(is_stunted()), F.count("haz_score")).alias(
                "pct_stunted"
            ),
            F.avg("edad_meses").alias("mean_age"),
            F.min("edad_meses").alias("min_age"),
            F.max("edad_meses").alias("max_age"),
        )

    def panels(self) -> dict[str, DataFrame]:
        """Return the data for each chart, keyed by panel name."""
        children = complete_cases(self.rows)

        def filter_available(names: Sequence[str]) -> list[str]:
            return [name for name in names if name in children.columns]

        panels = {"headline": self.headline()}
        if histogram_columns := filter_available(list(HISTOGRAM_BINS)):
            panels["histograms"] = statistics.histogram(
                children, {name: HISTOGRAM_BINS[name] for name in histogram_columns}
            )
        if filter_available(["haz_score"]):
            panels["prevalence"] = aggregate_prevalence(
                build_stunting_counts(children, filter_available(PREVALENCE_DIMENSIONS))
            )
            if filter_available(["zona"]):
                panels["boxes"] = statistics.compute_box_stats(
                    count_z_scores(children, ["zona"]), GROUP_KEYS
                ).select(*BOX_COLUMNS)
            if predictors := filter_available(TREND_PREDICTORS):
                panels["trends"] = statistics.fit_trend_lines(
                    children, "haz_score", predictors
                )
                points = sample_rows(children, [study.ROW_ORDER], SCATTER_POINTS)
                panels["scatter"] = points.select("sample_no", "haz_score", *predictors)
        if files.exists(
            children.sparkSession,
            exploration.report_path(self.output, exploration.CORRELATION),
        ):
            correlations_df = exploration.read_study_table(
                children.sparkSession, self.output, exploration.CORRELATION
            )
            panels["correlations"] = exploration.with_display_labels(
                correlations_df.toDF("x", "y", "r")
            )
        return panels


def load_dashboards(spark: SparkSession, output: str) -> dict[str, Dashboard]:
    """Load a dashboard for each table published in ``output``. Raise ``FileNotFoundError`` if there are none."""
    sources = [
        source
        for source, get_table in SOURCES.items()
        if get_table(spark, output).finished_copies()
    ]
    if not sources:
        raise FileNotFoundError(
            f"neither the master nor the modelling table is published in {output}"
        )
    return dict(
        zip(
            sources,
            run_concurrently(
                spark, lambda source: Dashboard.load(spark, output, source), sources
            ),
        )
    )


def publish_dashboards(spark: SparkSession, output: str) -> DataFrame:
    """Write the panels for each table published in ``output``, and return their headline metrics by ``source``."""
    dashboards = load_dashboards(spark, output)
    run_concurrently(
        spark,
        lambda source: write_reports(
            dashboards[source].panels(), f"{output}/dashboard/{source}"
        ),
        dashboards,
    )
    return union_all(
        dashboard.headline().select(F.lit(source).alias("source"), "*")
        for source, dashboard in dashboards.items()
    )


def analytics_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the master and modelling tables with their dashboards, and return the headline metrics.

    The tables are independent, so they are written concurrently.
    """
    delivery = open_delivery(spark, folder)
    output = new_scratch_path(spark, "published")
    children = build_analytic_rows(delivery)
    steps = [
        lambda: publish_for_one_run(delivery, GZIP, output),
        lambda: published_analytic(spark, output).write(children, [PLAIN]),
    ]
    run_concurrently(spark, lambda step: step(), steps)
    return publish_dashboards(spark, output)


def prevalence_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stunting prevalence overall and by zone, mother's education and wealth."""
    return aggregate_prevalence(
        build_stunting_counts(build_analytic_rows(open_delivery(spark, folder)))
    )


def programme_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stunting prevalence by social programme, wealth group and enrolment status."""
    records = build_records(
        open_delivery(spark, folder),
        (*study.BASE_MODULES, study.RECH23),
        with_flags=True,
    )
    children = complete_cases(records, ["llave_ninio", "haz_score", "riqueza"])
    flags = [F.col(flag).alias(roster) for roster, flag in study.ROSTER_FLAGS.items()]
    return (
        children.unpivot(["riqueza", "haz_score"], flags, "roster", "enrolled")
        .groupBy("roster", "riqueza", "enrolled")
        .agg(
            F.count("*").alias("n_measured"),
            F.count_if(is_stunted()).alias("n_stunted"),
        )
        .withColumn("pct_stunted", percent("n_stunted", "n_measured"))
    )


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count children per equal-width bin of z-score and of age."""
    return statistics.histogram(
        build_analytic_rows(open_delivery(spark, folder)), HISTOGRAM_BINS
    )


def box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-score box plot statistics by zone (modelling table) and by wealth and education (wider study)."""
    delivery = open_delivery(spark, folder)
    zone_counts = count_z_scores(build_analytic_rows(delivery), ["zona"])
    socioeconomic_counts = count_z_scores(
        assembled_counts(delivery), list(exploration.ORDERED_DIMENSIONS)
    )
    return (
        statistics.compute_box_stats(
            zone_counts.unionByName(socioeconomic_counts), GROUP_KEYS
        )
        .filter("n > 0")
        .select(*BOX_COLUMNS)
    )


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the children whose z-score falls outside their zone's IQR fences."""
    children = materialize(
        build_analytic_rows(open_delivery(spark, folder)).select(
            *study.CHILD_ID, "zona", "haz_score"
        )
    )
    stats_df = statistics.describe(
        statistics.frequencies(children, ["zona"], "haz_score"), ["zona"]
    )
    fences = statistics.with_iqr_fences(stats_df).select(
        "zona", "fence_low", "fence_high"
    )
    is_below = statistics.is_low_outlier("haz_score")
    is_above = statistics.is_high_outlier("haz_score")
    return (
        children.join(broadcast_if_small(fences), "zona")
        .filter(is_below | is_above)
        .select(
            *children.columns,
            F.when(is_below, "below").otherwise("above").alias("side"),
            F.when(is_below, F.col("fence_low"))
            .otherwise(F.col("fence_high"))
            .alias("fence"),
        )
    )


def ols_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit separate OLS regressions of the z-score on birth weight and on mother's height, using all children."""
    return statistics.fit_trend_lines(
        build_analytic_rows(open_delivery(spark, folder)), "haz_score", TREND_PREDICTORS
    )


def sample_children(
    spark: SparkSession, folder: str, size: int = SCATTER_POINTS
) -> DataFrame:
    """Return a uniform sample of children, small enough for a scatter plot."""
    sample_df = sample_rows(
        build_analytic_rows(open_delivery(spark, folder)), study.CHILD_ID, size
    )
    return sample_df.select(
        "sample_no", *study.CHILD_ID, "haz_score", *TREND_PREDICTORS
    )
