"""Class-balanced, unpruned decision trees and random forests, trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.functions.vectors import FEATURES, map_matrix
from tallario.models.base import PARAMETERS_FILE, Model
from tallario.models.training_set import TrainingSet
from tallario.sources import files
from tallario.study import SEED
from tallario.workspace import run_concurrently, new_scratch_path

# The maximum tree depth that MLlib supports.
UNPRUNED_DEPTH = 30

# MLlib sends all trees of a forest to every task at every level. Training several subforests concurrently,
# each with fewer tasks, produces an equivalent model in less than half the time.
NUM_SUBFORESTS = 4

# MLlib keeps several objects per node in one process, and an unpruned tree's node count is proportional to its rows.
# To bound memory use, each subforest is sized so that trees * rows stays below this limit.
ROWS_PER_GROVE = 2_500_000

# Multiples of this step sum exactly in any order, so ties between equally good splits break deterministically.
WEIGHT_STEP = 2.0**-30


def _get_tree_importances(grove: RandomForestClassificationModel) -> np.ndarray:
    return np.array([tree.featureImportances.toArray() for tree in grove.trees])


@dataclass(frozen=True)
class PackedSubforest:
    """Fitted trees stored as flat node arrays, using 20 bytes per node.

    A row goes to the right child in ``children`` if its feature at index ``slot`` exceeds the threshold ``value``.
    For a leaf, ``slot`` is -1 and ``value`` is the weighted fraction of positives.
    """

    roots: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    children: np.ndarray
    gain_shares: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, grove: RandomForestClassificationModel
    ) -> PackedSubforest:
        """Pack an MLlib forest by saving it and reading its nodes back from Parquet."""
        grove.save(folder := new_scratch_path(spark, "grove"))
        probability_sql = "impurityStats[1] / (impurityStats[0] + impurityStats[1])"
        value_sql = f"if(leftChild < 0, {probability_sql}, split.leftCategoriesOrThreshold[0]) AS value"
        node_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
        nodes = node_df.selectExpr(
            "treeID", "id", "split.featureIndex", value_sql, "leftChild", "rightChild"
        ).toArrow()
        sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        tree_ids, node_ids, features, values, left, right = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        roots = np.flatnonzero(node_ids == 0).astype(np.int32)
        return cls(
            roots,
            features,
            values,
            np.column_stack([left, right]) + roots[tree_ids, None],
            _get_tree_importances(grove),
        )

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Return each row's positive-class leaf probability, summed over all trees."""
        votes = np.zeros(len(x))
        for root in self.roots:
            rows, node = np.arange(len(x)), np.full(len(x), root)
            while rows.size:
                feature, value = self.slot.take(node), self.value.take(node)
                if (is_leaf := feature < 0).any():
                    votes[rows[is_leaf]] += value[is_leaf]
                    active = np.flatnonzero(~is_leaf)
                    rows, node, feature, value = (
                        column.take(active) for column in (rows, node, feature, value)
                    )
                node = self.children.take(
                    2 * node + ~(x.take(rows * x.shape[1] + feature) <= value)
                )
        return votes


@dataclass(frozen=True)
class ForestModel(Model):
    """A fitted forest. A row's score is the weighted fraction of positives in its leaf, averaged over all trees.

    Small forests are kept as MLlib models in ``groves``. Those too large to hold and distribute that way are ``packed``.
    """

    groves: Sequence[RandomForestClassificationModel] = ()
    packed: Sequence[PackedSubforest] = ()

    def score(self, rows: DataFrame) -> DataFrame:
        broadcasts = [
            rows.sparkSession.sparkContext.broadcast(forest) for forest in self.packed
        ]
        votes = (
            map_matrix(lambda x: sum(bc.value.votes(x) for bc in broadcasts), "double")
            if broadcasts
            else F.lit(0.0)
        )
        scored_df = rows.withColumns(
            {"_vector": array_to_vector(F.col(FEATURES)), "_votes": votes}
        )
        for forest in self.groves:
            disabled_cols = dict.fromkeys(
                [forest.probabilityCol, forest.predictionCol], ""
            )
            raw_df = forest.transform(
                scored_df,
                {
                    forest.featuresCol: "_vector",
                    forest.rawPredictionCol: "_own",
                    **disabled_cols,
                },
            )
            scored_df = raw_df.withColumn(
                "_votes", F.col("_votes") + vector_to_array(F.col("_own"))[1]
            ).drop("_own")
        num_trees = sum(forest.getNumTrees for forest in self.groves) + sum(
            len(forest.roots) for forest in self.packed
        )
        return scored_df.withColumn("probability", F.col("_votes") / num_trees).drop(
            "_vector", "_votes"
        )

    def importances(self) -> np.ndarray:
        """Return each feature's normalized decrease in weighted impurity, averaged over trees with nonzero gain."""
        per_tree = np.vstack(
            [
                *map(_get_tree_importances, self.groves),
                *(forest.gain_shares for forest in self.packed),
            ]
        )
        return per_tree.sum(axis=0) / max(per_tree.any(axis=1).sum(), 1)

    def save(self, spark: SparkSession, folder: str) -> None:
        for index, forest in enumerate(self.groves):
            forest.save(f"{folder}/grove-{index}")
        for index, forest in enumerate(self.packed):
            files.write_arrays(
                spark, f"{folder}/grove-{index:06}-{PARAMETERS_FILE}", vars(forest)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForestModel:
        entries = files.list_folder(spark, folder)
        return cls(
            [
                RandomForestClassificationModel.load(entry.path)
                for entry in entries
                if entry.is_folder
            ],
            [
                PackedSubforest(**files.read_arrays(spark, entry.path))
                for entry in entries
                if not entry.is_folder
            ],
        )


@dataclass(frozen=True)
class Forest:
    """Random forest using Gini impurity, a bootstrap sample per tree and sqrt(num_features) candidates per split.

    ``trees=1`` fits a single decision tree on all rows and features. Unpruned trees grow with the data, but the
    model must fit in memory, so ``max_rows`` caps the labelled training rows: larger inputs are uniformly sampled to
    that size, and None disables the cap. Trees are never pruned. With more rows, fewer trees are trained at a time,
    and finished trees are packed into arrays before the next ones start.

    Every task sends a histogram for every open node, even if it has no rows there. If the task count scaled with
    the rows as the node count does, the cost would be quadratic. Each subforest is therefore limited to
    ``most_tasks`` tasks. Set it to roughly the number of cluster cores. It is an explicit parameter because MLlib
    samples its bins per task.
    """

    trees: int = 100
    max_depth: int = UNPRUNED_DEPTH
    bins: int = 256
    max_rows: int | None = 500_000
    seed: int = SEED
    most_tasks: int = 12

    def fit(self, train_set: TrainingSet) -> ForestModel:
        train_set = train_set.at_most(self.max_rows)
        parallelism = min(NUM_SUBFORESTS, self.trees)
        subforest_size = max(ROWS_PER_GROVE // sum(train_set.sizes), 1)
        num_subforests = max(parallelism, math.ceil(self.trees / subforest_size))
        weights = tuple(
            round(weight / WEIGHT_STEP) * WEIGHT_STEP
            for weight in train_set.sizes.balanced_weights
        )
        df = train_set.in_fewer_tasks(
            max(parallelism, math.ceil(train_set.tasks / self.most_tasks))
        ).for_mllib(weights)

        def fit_subforest(grove: int) -> RandomForestClassificationModel:
            return RandomForestClassifier(
                numTrees=len(range(grove, self.trees, num_subforests)),
                bootstrap=self.trees > 1,
                featureSubsetStrategy="sqrt" if self.trees > 1 else "all",
                maxDepth=self.max_depth,
                maxBins=self.bins,
                minInstancesPerNode=1,
                weightCol="weight",
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so space the subforest seeds to avoid overlap.
                seed=self.seed + grove * train_set.tasks,
            ).fit(df)

        spark = df.sparkSession
        if num_subforests == parallelism:
            return ForestModel(
                run_concurrently(spark, fit_subforest, range(num_subforests))
            )
        packed = run_concurrently(
            spark,
            lambda grove: PackedSubforest.of(spark, fit_subforest(grove)),
            range(num_subforests),
            parallelism,
        )
        return ForestModel(packed=packed)
