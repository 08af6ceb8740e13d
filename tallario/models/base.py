"""Common classifier interfaces: a ``Learner`` holds hyperparameters, and fitting it returns a ``Model``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.models.training_set import TrainingSet
from tallario.sources import files

PARAMETERS_FILE = "parameters.npz"


class Model(ABC):
    """A fitted classifier. The default ``save`` and ``load`` assume that all attributes are numbers or arrays."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` to a DataFrame with a ``features`` column."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Score ``df`` and add a ``prediction`` column that is 1 where the probability exceeds 0.5."""
        return self.score(df).withColumn("prediction", F.expr("int(probability > 0.5)"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new ``folder``."""
        files.write_arrays(spark, f"{folder}/{PARAMETERS_FILE}", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        """Load a model written by ``save``."""
        return cls(**files.read_arrays(spark, f"{folder}/{PARAMETERS_FILE}"))


class Learner(Protocol):
    """An estimator that holds a classifier's hyperparameters."""

    def fit(self, train_set: TrainingSet) -> Model:
        """Fit a model on all rows of ``train_set``."""


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 1.0 / (1.0 + np.exp(np.minimum(-log_odds, 700.0)))


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the per-row log loss (natural logarithm) without overflow."""
    return (
        np.log1p(np.exp(-np.abs(log_odds)))
        + np.maximum(log_odds, 0.0)
        - labels * log_odds
    )
