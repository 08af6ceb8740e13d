"""Command-line interface. Exits with 1 if an input is missing or unreadable, and 2 if it lacks required columns."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallario import study
from tallario.errors import MissingColumnsError
from tallario.operators.geography import ANY_ZONE
from tallario.plans import (
    analytic,
    audit,
    dashboard,
    evaluation,
    exploration,
    extended,
    maps,
    publishing,
    requests,
    rosters,
    training,
)
from tallario.session import open_session
from tallario.sources.csv_tables import write_reports
from tallario.sources.delivery import open_delivery
from tallario.streaming import deliveries, submissions

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], None]

ABSENT_INPUT, MISSING_COLUMNS = 1, 2

AUDIT_QUERIES = (
    audit.head_rows,
    audit.raw_module_profile,
    audit.value_counts,
    audit.top_values,
    audit.describe_numeric,
    audit.suspect_value_counts,
    audit.parse_measures,
    audit.duplicate_key_count,
    audit.key_coverage,
    audit.codebook_summary,
    audit.codebook_range_check,
)
EVALUATION_QUERIES = (
    evaluation.leaderboard,
    evaluation.classification_report,
    evaluation.confusion_matrix,
    evaluation.best_f1_threshold,
    evaluation.risk_tiers,
    evaluation.roc_curve,
    evaluation.pr_curve,
)
STREAMS = {
    "measurements": deliveries.stream_module_ingest,
    "rosters": deliveries.stream_programme_flags,
    "prevalence": deliveries.stream_prevalence,
    "daily-requests": submissions.stream_daily_requests,
}


def _write_query_reports(
    spark: SparkSession, options: Namespace, queries: Sequence[Callable]
) -> None:
    write_reports(
        {query.__name__: query(spark, options.delivery) for query in queries},
        options.output,
    )


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Write data quality reports on a delivery's raw values, missing-value codes, keys and codebook ranges."""
    _write_query_reports(spark, options, AUDIT_QUERIES)


def _rosters(spark: SparkSession, options: Namespace) -> None:
    """Load each programme roster's files into one table with an inferred schema."""
    rosters.csv_scan_inferred(spark, options.delivery, options.output)


def _master(spark: SparkSession, options: Namespace) -> None:
    """Publish the master table and its manifest, unless a complete copy already exists."""
    publishing.refresh_master(spark, options.delivery, options.output, options.mode)


def _analytic(spark: SparkSession, options: Namespace) -> None:
    """Build the modelling table from the published master table."""
    analytic.publish_analytic_from_master(spark, options.output)


def _analytic_direct(spark: SparkSession, options: Namespace) -> None:
    """Publish the modelling table directly from six survey modules."""
    analytic.analytic_direct(spark, options.delivery, options.output)


def _extended(spark: SparkSession, options: Namespace) -> None:
    """Publish the modelling table with eight additional predictors, and compare models with and without them."""
    extended.predictor_set_comparison(spark, options.delivery, options.output)


def _study(spark: SparkSession, options: Namespace) -> None:
    """Publish the z-score summary, the correlations and the summaries by wealth and education."""
    exploration.publish_study(open_delivery(spark, options.delivery), options.output)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the analytics dashboard data for each published table."""
    dashboard.publish_dashboards(spark, options.output)


def _areas(spark: SparkSession, options: Namespace) -> None:
    """Rank departments, provinces and districts in the published master table and write the geographic page data."""
    page_df = maps.geographic_page(
        spark, options.output, options.departments, options.zone, options.top
    )
    write_reports({"geographic_page": page_df}, options.output)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Compare the classifiers, tune boosting, choose a threshold and save the model."""
    training.model_training_run(spark, options.delivery, options.output)


def _train_published(spark: SparkSession, options: Namespace) -> None:
    """Train a model, choose a threshold and save the model, using only the published modelling table."""
    training.train_on_published(spark, options.output, options.search)


def _evaluate(spark: SparkSession, options: Namespace) -> None:
    """Evaluate candidate models on their holdout predictions."""
    _write_query_reports(spark, options, EVALUATION_QUERIES)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score form submissions with a saved model, adding a probability, a label and a risk tier."""
    if options.only_new:
        submissions.stream_request_scoring(
            spark, options.delivery, options.output, options.model
        )
    else:
        requests.score_submissions(
            spark, options.delivery, options.model, options.output
        )


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Merge the files that have arrived since the last run into a stored table."""
    STREAMS[options.table](spark, options.delivery, options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallario", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job, reads_delivery: bool = True) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if reads_delivery:
            subparser.add_argument(
                "delivery", help="the folder with the delivered tables"
            )
        subparser.add_argument(
            "output", help="the folder of published tables and reports"
        )
        return subparser

    add_command("audit", _audit)
    add_command("rosters", _rosters)
    add_command("master", _master).add_argument(
        "--mode", choices=publishing.REFRESH_MODES, default=publishing.AUTO
    )
    add_command("analytic", _analytic, reads_delivery=False)
    add_command("analytic-direct", _analytic_direct)
    add_command("extended", _extended)
    add_command("study", _study)
    add_command("dashboard", _dashboard, reads_delivery=False)
    areas_parser = add_command("areas", _areas, reads_delivery=False)
    areas_parser.add_argument("--departments", nargs="*", help="by default, all")
    areas_parser.add_argument(
        "--zone", choices=[ANY_ZONE, *study.ZONES.values()], default=ANY_ZONE
    )
    areas_parser.add_argument(
        "--top",
        type=int,
        choices=maps.VALID_RANKING_LENGTHS,
        default=maps.DEFAULT_RANKING_LENGTH,
        metavar="5..50",
    )
    add_command("train", _train)
    train_published_parser = add_command(
        "train-published", _train_published, reads_delivery=False
    )
    train_published_parser.add_argument(
        "--search",
        action="store_true",
        help="compare the classifiers and tune boosting first",
    )
    add_command("evaluate", _evaluate)
    score_parser = add_command("score", _score)
    score_parser.add_argument(
        "--model", required=True, help="the folder of a saved model"
    )
    score_parser.add_argument(
        "--only-new",
        action="store_true",
        help="append the submissions that arrived since the last run",
    )
    add_command("catch-up", _catch_up).add_argument(
        "--table", required=True, choices=STREAMS
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallario").setLevel(logging.INFO)
    try:
        options.job(open_session(), options)
    except (OSError, MissingColumnsError) as error:
        log.error("%s", error)
        return (
            MISSING_COLUMNS if isinstance(error, MissingColumnsError) else ABSENT_INPUT
        )
    return 0
