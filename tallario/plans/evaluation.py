"""Evaluate externally trained candidate models using their holdout predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallario.operators import metrics
from tallario.sources.delivery import open_delivery

HOLDOUT_CASES = "holdout_cases"


def score_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's distinct labelled cases, scored by probability, falling back to margin, then prediction."""
    cases = (
        open_delivery(spark, folder)
        .table(HOLDOUT_CASES)
        .filter("y_true IN (0, 1) AND y_pred IN (0, 1)")
    )
    scored_df = metrics.choose_scores(cases)
    return scored_df.selectExpr(
        metrics.MODEL, "case_id", "y_true", "y_pred", "score", "score_source"
    ).distinct()


def _operating_points(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.operating_points(score_fallback(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's cases by actual and predicted class."""
    return metrics.confusion_matrix(score_fallback(spark, folder))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1, with stunted as the positive class."""
    return metrics.binary_metrics(score_fallback(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(score_fallback(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ROC curve, with a point at every distinct score."""
    return metrics.roc_curve(_operating_points(spark, folder))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every distinct score, with prevalence as the baseline."""
    return metrics.pr_curve(_operating_points(spark, folder))


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's ROC AUC and average precision."""
    return metrics.ranking_metrics(_operating_points(spark, folder))


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1."""
    return metrics.best_f1_threshold(_operating_points(spark, folder))


def risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and stunted cases in each model's high, moderate and low risk tiers."""
    return metrics.risk_tiers(_operating_points(spark, folder))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the models by F1, report six metrics for each, and flag the top four as finalists."""
    scored_df = score_fallback(spark, folder)
    metric_columns = [
        "f1",
        "recall",
        "precision",
        "accuracy",
        "roc_auc",
        "average_precision",
    ]
    leaderboard_df = metrics.leaderboard(scored_df, metrics.operating_points(scored_df))
    return leaderboard_df.select(
        metrics.MODEL, "rank", "finalist", "n_cases", *metric_columns
    )
