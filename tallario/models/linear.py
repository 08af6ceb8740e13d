"""Classifiers with closed-form log odds, which allows them to be scored in the JVM."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallario.errors import TrainingDataError
from tallario.functions.arithmetic import logistic
from tallario.functions.sqltext import literal
from tallario.functions.vectors import FEATURES, linear_predictor
from tallario.models.base import Model, log_loss, sigmoid
from tallario.models.training_set import Shard, TrainingSet

# Eigenvalues below this fraction of the largest are treated as numerical noise in a singular covariance matrix.
RANK_TOLERANCE = 1e-10
# Posterior probabilities below this threshold are reported as 0.
NEGLIGIBLE_PROBABILITY = 1e-12


@dataclass(frozen=True)
class LinearModel(Model):
    """A model with log odds linear in the features. ``objective`` is the final objective value of an iterative fit."""

    coefficients: np.ndarray
    intercept: float
    objective: float = math.nan

    def score(self, df: DataFrame) -> DataFrame:
        log_odds_df = df.withColumn(
            "log_odds", linear_predictor(self.coefficients, self.intercept)
        )
        return log_odds_df.withColumn("probability", logistic(F.col("log_odds")))


def _add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


@dataclass(frozen=True)
class Logistic:
    """Class-balanced logistic regression with an L2 penalty (half the sum of squared coefficients).

    Fitted with Newton's method in about seven passes over the data. One-hot encoding without a dropped category
    leaves collinear directions that only the penalty constrains. First-order solvers need a hundred passes and still
    do not converge along them, which shifts the score of any row with an unseen category.
    """

    penalty: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-9

    def fit(self, train_set: TrainingSet) -> LinearModel:
        parameters = np.zeros(train_set.width + 1)
        objective, step = self._newton_step(train_set, parameters)
        for _ in range(self.max_iterations):
            if np.abs(step).max() < self.tolerance:
                break
            next_objective, next_step = self._newton_step(train_set, parameters + step)
            if next_objective <= objective or math.isclose(
                next_objective, objective, rel_tol=1e-12
            ):
                parameters = parameters + step
                objective = next_objective
                step = next_step
            else:
                step = step / 2
        return LinearModel(parameters[:-1], float(parameters[-1]), objective)

    def _newton_step(
        self, train_set: TrainingSet, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        class_weights = np.array(train_set.sizes.balanced_weights)
        dim = len(parameters)

        def compute_loss_and_derivatives(shard: Shard) -> np.ndarray:
            x = _add_intercept(shard.x)
            weight = class_weights[shard.y]
            log_odds = x @ parameters
            p = sigmoid(log_odds)
            shard_hessian = (x.T * (weight * p * (1 - p))) @ x
            return np.r_[
                weight @ log_loss(log_odds, shard.y),
                x.T @ (weight * (p - shard.y)),
                shard_hessian.ravel(),
            ]

        loss, gradient, hessian = np.split(
            train_set.total(compute_loss_and_derivatives), [1, 1 + dim]
        )
        ridge = np.r_[np.full(dim - 1, self.penalty), 0.0]
        step = np.linalg.solve(
            hessian.reshape(dim, dim) + np.diag(ridge), -(gradient + ridge * parameters)
        )
        return float(loss[0] + ridge @ parameters**2 / 2), step


@dataclass(frozen=True)
class Discriminant:
    """Linear discriminant analysis, fitted in a single pass that aggregates per-class moments."""

    def fit(self, train_set: TrainingSet) -> LinearModel:
        num_rows = sum(train_set.sizes)
        dim = train_set.width + 1
        if num_rows <= 2:
            raise TrainingDataError("a pooled covariance needs more than two rows")

        def compute_class_moments(shard: Shard) -> np.ndarray:
            x_by_class = (_add_intercept(shard.x[shard.y == label]) for label in (0, 1))
            return np.array([x.T @ x for x in x_by_class])

        moments = train_set.total(compute_class_moments).reshape(2, dim, dim)
        sums = moments[:, -1, :-1]
        means = sums / np.array(train_set.sizes)[:, None]
        covariance = (moments[:, :-1, :-1].sum(axis=0) - sums.T @ means) / (
            num_rows - 2
        )
        coefficients = np.linalg.pinv(covariance, RANK_TOLERANCE, hermitian=True) @ (
            means[1] - means[0]
        )
        prior_log_odds = math.log(train_set.sizes.positives / train_set.sizes.negatives)
        return LinearModel(
            coefficients, float(prior_log_odds - means.mean(axis=0) @ coefficients)
        )


@dataclass(frozen=True)
class GaussianBayesModel(Model):
    """A fitted Gaussian naive Bayes model. ``means`` and ``variances`` have one row per class."""

    means: np.ndarray
    variances: np.ndarray
    prior_log_odds: float

    def score(self, df: DataFrame) -> DataFrame:
        def build_distance_sql(label: int, feature_index: int) -> str:
            mean = self.means[label, feature_index]
            variance = self.variances[label, feature_index]
            return f"pow({FEATURES}[{feature_index}] - {literal(mean)}, 2) / {literal(2 * variance)}"

        # A rare one-hot feature can have a huge distance to both classes. Subtract per feature to preserve precision.
        terms = [
            f"({build_distance_sql(0, i)} - {build_distance_sql(1, i)})"
            for i in range(self.means.shape[1])
        ]
        constant = (
            self.prior_log_odds
            + np.log(self.variances[0] / self.variances[1]).sum() / 2
        )
        posterior = logistic(F.col("log_odds"))
        return df.withColumn(
            "log_odds", F.expr(" + ".join([literal(constant), *terms]))
        ).withColumn(
            "probability",
            F.when(posterior < NEGLIGIBLE_PROBABILITY, 0.0).otherwise(posterior),
        )


@dataclass(frozen=True)
class GaussianBayes:
    """Gaussian naive Bayes over all features, including one-hot encoded ones."""

    def fit(self, train_set: TrainingSet) -> GaussianBayesModel:
        model = NaiveBayes(modelType="gaussian").fit(train_set.for_mllib())
        means = model.theta.toArray()
        variances = model.sigma.toArray()
        if (
            np.allclose(means[0], means[1], rtol=0, atol=1e-12)
            and variances.max() < 1e-12
        ):
            raise TrainingDataError(
                "naive Bayes needs at least one feature that varies"
            )
        return GaussianBayesModel(means, variances, float(model.pi[1] - model.pi[0]))
