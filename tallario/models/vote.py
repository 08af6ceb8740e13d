"""K-nearest-neighbours (KNN) classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.functions.vectors import FEATURES
from tallario.models.base import PARAMETERS_FILE, Model
from tallario.models.training_set import TrainingSet
from tallario.operators.neighbours import nearest_neighbours
from tallario.sources import files
from tallario.workspace import materialize

NUM_NEIGHBOURS = 5


@dataclass(frozen=True)
class KnnModel(Model):
    """A fitted KNN model that keeps its labelled ``examples`` as a distributed DataFrame."""

    examples: DataFrame
    k: int = NUM_NEIGHBOURS

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (the fraction of positive neighbours) and ``radius`` (the distance to the farthest)."""
        queries = materialize(df.withColumn("query", F.monotonically_increasing_id()))
        neighbours = nearest_neighbours(
            queries, self.examples.select("id", "label", FEATURES), self.k
        )
        votes = neighbours.groupBy("query").agg(
            F.avg("point.label").alias("probability"), F.max("distance").alias("radius")
        )
        return queries.join(votes, "query").drop("query")

    def save(self, spark: SparkSession, path: str) -> None:
        self.examples.write.parquet(f"{path}/examples")
        files.write_arrays(spark, f"{path}/{PARAMETERS_FILE}", {"k": self.k})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KnnModel:
        return cls(
            spark.read.parquet(f"{path}/examples"),
            **files.read_arrays(spark, f"{path}/{PARAMETERS_FILE}"),
        )


@dataclass(frozen=True)
class KnnClassifier:
    """A KNN classifier that takes an unweighted vote of exactly ``k`` neighbours."""

    k: int = NUM_NEIGHBOURS

    def fit(self, training: TrainingSet) -> KnnModel:
        return KnnModel(training.rows, self.k)
