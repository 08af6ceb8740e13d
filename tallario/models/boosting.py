"""Gradient-boosted trees with log loss, trained and scored by MLlib. Every split is chosen on all training rows."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.functions.vectors import FEATURES
from tallario.models.base import Model
from tallario.models.training_set import UNWEIGHTED, ClassWeights, TrainingSet
from tallario.study import SEED

# Limit the shards per task, because MLlib caches each task's rows as a single block.
SHARDS_PER_TASK = 6


@dataclass(frozen=True)
class BoostedTrees(Model):
    """A fitted gradient-boosted trees model, scored in the JVM."""

    trees: GBTClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        model = self.trees
        param_map = {
            model.featuresCol: "_vector",
            model.predictionCol: "",
            model.rawPredictionCol: "",
        }
        scored_df = model.transform(
            df.withColumn("_vector", array_to_vector(F.col(FEATURES))), param_map
        )
        return scored_df.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        ).drop("_vector")

    def save(self, spark: SparkSession, folder: str) -> None:
        self.trees.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        return cls(GBTClassificationModel.load(folder))


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. A fit runs one Spark job per level of every tree, so run fits concurrently.

    ``weighting`` is 'balanced' to balance the current class counts, or 'ratio' to weight positives by the class
    ratio before oversampling. ``subsample`` is the fraction of rows used to train each tree, and split candidates
    come from ``bins`` quantiles of each feature.

    At every level, each task has a fixed overhead for loading the latest trees and for a shuffle. Shards are
    therefore coalesced into as few waves of ``tasks_per_wave`` tasks as memory allows. Set it to roughly the number
    of cluster cores. It is an explicit parameter because MLlib samples its bins per task.
    """

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    min_leaf_rows: int = 1
    bins: int = 64
    weighting: Literal["balanced", "ratio"] | None = None
    seed: int = SEED
    tasks_per_wave: int = 12

    def class_weights(self, train_set: TrainingSet) -> ClassWeights:
        """Return the weights of the negative and positive classes."""
        ratio_weights = train_set.real_sizes.ratio_weights
        return {
            None: UNWEIGHTED,
            "balanced": train_set.sizes.balanced_weights,
            "ratio": ratio_weights,
        }[self.weighting]

    def fit(self, train_set: TrainingSet) -> BoostedTrees:
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            weightCol="weight",
            seed=self.seed,
        )
        num_waves = math.ceil(
            train_set.shards / (self.tasks_per_wave * SHARDS_PER_TASK)
        )
        coalesced_set = train_set.in_fewer_tasks(
            math.ceil(train_set.tasks / (self.tasks_per_wave * num_waves))
        )
        return BoostedTrees(
            estimator.fit(coalesced_set.for_mllib(self.class_weights(train_set)))
        )

    def loss_curve(self, model: BoostedTrees, train_set: TrainingSet) -> list[float]:
        """Return the weighted mean log loss on ``train_set`` after each iteration. MLlib reports twice this value."""
        train_df = train_set.for_mllib(self.class_weights(train_set))
        return [loss / 2 for loss in model.trees.evaluateEachIteration(train_df)]
