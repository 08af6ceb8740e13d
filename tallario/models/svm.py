"""An RBF-kernel support vector classifier whose training cost is linear in the number of rows.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, MLlib fits a linear SVM on those
features, and Platt scaling (Platt, 1999) converts the margin to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.functions.arithmetic import logistic
from tallario.functions.vectors import FEATURES, map_matrix
from tallario.models.base import Model
from tallario.models.training_set import TrainingSet
from tallario.study import SEED


def fourier_features(x: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Map ``x`` to features whose dot products approximate the RBF kernel that ``frequencies`` were sampled for."""
    angles = x @ frequencies
    return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(frequencies.shape[1])


def _kernel_score(frequencies: np.ndarray, coefficients: np.ndarray) -> Column:
    return map_matrix(
        lambda x: fourier_features(x, frequencies) @ coefficients, "double"
    )


def _with_features(training: TrainingSet, features: Column) -> TrainingSet:
    return replace(training, rows=training.rows.withColumn(FEATURES, features))


@dataclass(frozen=True)
class KernelModel(Model):
    """A fitted SVM whose calibrated log odds are linear in the Fourier features."""

    frequencies: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(self, df: DataFrame) -> DataFrame:
        log_odds = _kernel_score(self.frequencies, self.coefficients) + self.intercept
        return df.withColumn("probability", logistic(log_odds))


@dataclass(frozen=True)
class RadialSvm:
    """A class-balanced RBF SVM, with gamma derived from the feature count and the variance of all feature values."""

    cost: float = 1.0
    frequencies: int = 128
    tolerance: float = 1e-3
    seed: int = SEED

    def fit(self, training: TrainingSet) -> KernelModel:
        num_rows = sum(training.sizes)
        mean, mean_square = training.total(
            lambda shard: [shard.x.sum(), (shard.x**2).sum()]
        ) / (num_rows * training.width)
        gamma = 1 / (training.width * ((mean_square - mean**2) or 1.0))
        frequencies = np.random.default_rng(self.seed).normal(
            0, np.sqrt(2 * gamma), (training.width, self.frequencies)
        )

        transformed = _with_features(
            training,
            map_matrix(lambda x: fourier_features(x, frequencies), "array<double>"),
        )
        svm_model = LinearSVC(
            regParam=1 / (self.cost * num_rows),
            tol=self.tolerance,
            standardization=False,
            weightCol="weight",
        ).fit(transformed.for_mllib(training.sizes.balanced_weights))
        coefficients = svm_model.coefficients.toArray()

        margins = _with_features(
            training, F.array(_kernel_score(frequencies, coefficients))
        )
        calibrator = LogisticRegression(regParam=1 / num_rows).fit(margins.for_mllib())
        return KernelModel(
            frequencies, calibrator.coefficients[0] * coefficients, calibrator.intercept
        )
