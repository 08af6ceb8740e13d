"""Model selection: classifier comparison on a train/test split, and cross-validated random search for boosting."""

from __future__ import annotations

import logging
import random
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallario.models.base import Learner, Model
from tallario.models.boosting import Boosting
from tallario.models.encoding import Encoding
from tallario.models.forest import Forest
from tallario.models.linear import Discriminant, GaussianBayes, Logistic
from tallario.models.network import Network
from tallario.models.oversampling import oversampled
from tallario.models.svm import RadialSvm
from tallario.models.training_set import TrainingSet
from tallario.models.vote import KnnClassifier
from tallario.operators import metrics
from tallario.operators.joins import union_all
from tallario.operators.metrics import MODEL
from tallario.operators.sampling import stratified_folds
from tallario.study import SEED
from tallario.workspace import run_concurrently, literal_table, materialize

log = logging.getLogger(__name__)

# MLlib does not penalize low-weight leaves, so a minimum leaf size and coarser bins keep deep trees from
# overfitting single rows.
DEEP_BOOSTING = Boosting(max_depth=6, min_leaf_rows=20, bins=32)

CLASSIFIERS: dict[str, Learner] = {
    "clf_logistic": Logistic(),
    "clf_discriminant": Discriminant(),
    "clf_svm": RadialSvm(),
    "clf_knn": KnnClassifier(),
    "clf_gaussian_nb": GaussianBayes(),
    "clf_tree": Forest(trees=1, max_rows=50_000_000),
    "clf_forest": Forest(),
    "clf_boosting": Boosting(),
    "clf_boosting_pos_weight": replace(
        DEEP_BOOSTING, learning_rate=0.3, weighting="ratio"
    ),
    "clf_boosting_balanced": replace(DEEP_BOOSTING, max_depth=5, weighting="balanced"),
    "clf_boosting_long": replace(
        DEEP_BOOSTING, trees=1_000, learning_rate=0.03, weighting="balanced"
    ),
    "clf_mlp": Network(),
}

SEARCH_DRAWS = 25
SEARCH_FOLDS = 3


def to_metrics_input(predictions_df: DataFrame, model_name: str) -> DataFrame:
    """Convert labelled predictions to the schema that ``operators.metrics`` expects."""
    rename_map = {"label": "y_true", "prediction": "y_pred", "probability": "score"}
    return predictions_df.select(
        F.lit(model_name).alias(MODEL), "id", *rename_map
    ).withColumnsRenamed(rename_map)


@dataclass(frozen=True)
class Evaluation:
    """Held-out predictions and operating points for one or more models."""

    cases: DataFrame
    points: DataFrame

    @classmethod
    def of(cls, predictions_df: DataFrame) -> Evaluation:
        """Build an evaluation from ``predictions_df``, which should be cheap to scan repeatedly."""
        return cls(predictions_df, metrics.operating_points(predictions_df))

    def reports(self) -> dict[str, DataFrame]:
        """Return the predictions, classification reports, confusion matrices and curves, keyed by report name."""
        return {
            "predictions": self.cases.select(
                MODEL, "id.*", "y_true", "y_pred", "score"
            ),
            "classification_report": metrics.classification_report(self.cases),
            "confusion_matrix": metrics.confusion_matrix(self.cases),
            "roc_curve": metrics.roc_curve(self.points),
            "pr_curve": metrics.pr_curve(self.points),
        }


@dataclass(frozen=True)
class ModelComparison:
    """Models fitted on the same training set and evaluated on the same test set."""

    models: Mapping[str, Model]
    evaluation: Evaluation
    leaderboard: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        """Return the leaderboard and evaluation reports, with confusion matrices for the finalists only."""
        reports = {"leaderboard": self.leaderboard, **self.evaluation.reports()}
        finalists_df = self.leaderboard.filter("finalist")
        return {
            **reports,
            "confusion_matrix": reports["confusion_matrix"].join(
                finalists_df, MODEL, "left_semi"
            ),
        }


def compare_learners(
    train_set: TrainingSet,
    test_df: DataFrame,
    learners: Mapping[str, Learner] = CLASSIFIERS,
) -> ModelComparison:
    """Fit all ``learners`` concurrently and rank them by F1 score on the encoded ``test_df``.

    ``seconds`` is each model's wall-clock time to fit and predict, including time spent waiting for free cores.
    """
    spark = test_df.sparkSession

    def fit_and_predict(name: str) -> tuple[Model, DataFrame, float]:
        start_time = time.monotonic()
        model = learners[name].fit(train_set)
        predictions_df = materialize(to_metrics_input(model.predict(test_df), name))
        seconds = time.monotonic() - start_time
        log.info("%s was fitted and applied in %.1f s", name, seconds)
        return model, predictions_df, seconds

    models, prediction_dfs, durations = zip(
        *run_concurrently(spark, fit_and_predict, learners)
    )
    evaluation = Evaluation.of(materialize(union_all(prediction_dfs).hint("rebalance")))
    runs = [
        (name, sum(train_set.sizes), elapsed)
        for name, elapsed in zip(learners, durations)
    ]
    ranked_df = metrics.leaderboard(evaluation.cases, evaluation.points)
    leaderboard_df = ranked_df.join(
        literal_table(spark, runs, f"{MODEL} string, n_fit bigint, seconds double"),
        MODEL,
    )
    return ModelComparison(dict(zip(learners, models)), evaluation, leaderboard_df)


def sample_hyperparameters(
    num_candidates: int = SEARCH_DRAWS, seed: int = SEED
) -> list[Boosting]:
    """Sample boosting hyperparameters independently and uniformly from the study's search space."""
    rng = random.Random(seed)
    return [
        Boosting(
            trees=rng.randint(100, 799),
            max_depth=rng.randint(3, 9),
            learning_rate=rng.uniform(0.01, 0.21),
            subsample=rng.uniform(0.7, 1.0),
            seed=seed,
        )
        for _ in range(num_candidates)
    ]


@dataclass(frozen=True)
class Trial:
    """One hyperparameter candidate and its F1 score on each validation fold."""

    settings: Boosting
    fold_f1: tuple[float, ...]

    @property
    def mean_f1(self) -> float:
        """The mean F1 score across folds."""
        return fmean(self.fold_f1)


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1 score, choosing the first on ties."""
    return max(trials, key=lambda trial: trial.mean_f1)


def cross_validate(
    df: DataFrame, candidates: Sequence[Boosting], num_folds: int = SEARCH_FOLDS
) -> list[Trial]:
    """Evaluate boosting candidates with oversampling, using stratified cross-validation on the unencoded ``df``.

    Encoding and oversampling are refitted within each fold to prevent leakage from validation rows, and synthetic
    rows are never evaluated. Each fold is prepared once, and the fits for all folds and candidates run concurrently.
    """
    spark = df.sparkSession
    folds_df = materialize(stratified_folds(df, "label", ["id"], num_folds))

    def prepare_fold(fold: int) -> tuple[TrainingSet, DataFrame]:
        train_df = folds_df.filter(F.col("fold") != fold)
        val_df = folds_df.filter(F.col("fold") == fold)
        encoding = Encoding.fit(train_df)
        return oversampled(encoding.transform(train_df)), encoding.transform(val_df)

    def fit_and_score(trial: tuple[Boosting, tuple[TrainingSet, DataFrame]]) -> float:
        learner, (train_set, val_df) = trial
        result = metrics.binary_metrics(
            to_metrics_input(learner.fit(train_set).predict(val_df), "candidate")
        ).first()
        return result.f1 if result else 0.0

    scores = run_concurrently(
        spark,
        fit_and_score,
        product(
            candidates, run_concurrently(spark, prepare_fold, range(1, num_folds + 1))
        ),
    )
    return [
        Trial(learner, fold_f1)
        for learner, fold_f1 in zip(candidates, batched(scores, num_folds))
    ]
