"""Labelled feature vectors for iterative training, randomly split into shards that fit in a task's memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallario.errors import TrainingDataError
from tallario.functions.arithmetic import random_bits, random_fraction
from tallario.functions.vectors import FEATURES, vectors_to_matrix, matrix_to_vectors
from tallario.study import SEED
from tallario.workspace import MAX_TASKS, materialize

SHARD_ROWS = 100_000
SUMS_PER_TASK = 16

ClassWeights = tuple[float, float]
UNWEIGHTED: ClassWeights = (1.0, 1.0)


class Shard(NamedTuple):
    """A subset of the training rows, as a feature matrix and binary labels."""

    number: int
    x: np.ndarray
    y: np.ndarray


class ClassCounts(NamedTuple):
    """The number of rows with label 0 and with label 1."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, examples: DataFrame) -> ClassCounts:
        """Count the rows per class in a DataFrame with a ``label`` column."""
        return cls(
            *examples.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )

    @property
    def balanced_weights(self) -> ClassWeights:
        """Weights that give each class half of the total weight, which equals the row count."""
        return sum(self) / (2 * self.negatives), sum(self) / (2 * self.positives)

    @property
    def ratio_weights(self) -> ClassWeights:
        """Weights that scale the positive class to match the total weight of the negative class."""
        return 1.0, self.negatives / self.positives


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed rows of ``(id, label, features, shard)`` in ``tasks`` partitions, each holding whole shards.

    A row's shard and sort position depend only on its id. Each shard is therefore a uniform sample of the data,
    and is deterministic across clusters and task retries. ``real_sizes`` excludes synthetic rows.
    """

    rows: DataFrame
    shards: int
    tasks: int
    width: int
    sizes: ClassCounts
    real_sizes: ClassCounts

    @classmethod
    def of(cls, examples: DataFrame, shard_rows: int = SHARD_ROWS) -> TrainingSet:
        """Shard examples with a unique ``id``, a 0/1 ``label`` and ``features``. Both classes must be present."""
        class_counts = ClassCounts.of(examples)
        return cls.of_counted(examples, class_counts, class_counts, shard_rows)

    @classmethod
    def of_counted(
        cls,
        examples: DataFrame,
        class_counts: ClassCounts,
        real_counts: ClassCounts,
        shard_rows: int = SHARD_ROWS,
    ) -> TrainingSet:
        """Like ``of``, but with precomputed class counts so that ``examples`` is evaluated only once."""
        if not all(class_counts):
            raise TrainingDataError(
                f"fitting needs rows of both classes, but got {class_counts}"
            )
        num_shards = math.ceil(sum(class_counts) / shard_rows)
        shard_id = (
            F.pmod(random_bits(SEED, "shard", "id"), F.lit(num_shards))
            .cast("int")
            .alias("shard")
        )
        num_partitions = min(num_shards, MAX_TASKS)
        sharded_df = _repartition_by_shard(
            examples.select("id", "label", FEATURES, shard_id), num_partitions
        )
        return cls(
            sharded_df,
            num_shards,
            num_partitions,
            len(sharded_df.first()[FEATURES]),
            class_counts,
            real_counts,
        )

    def at_most(self, max_rows: int | None) -> TrainingSet:
        """Downsample uniformly to about ``max_rows`` rows, or return the set unchanged if it is within the limit."""
        if max_rows is None or sum(self.sizes) <= max_rows:
            return self
        return TrainingSet.of(
            self.rows.filter(
                random_fraction(SEED, "bound", "id") < max_rows / sum(self.sizes)
            )
        )

    def in_fewer_tasks(self, factor: int) -> TrainingSet:
        """Repartition so that each partition holds ``factor`` times as many shards."""
        tasks = math.ceil(self.tasks / factor)
        return (
            self
            if tasks == self.tasks
            else replace(
                self, rows=_repartition_by_shard(self.rows, tasks), tasks=tasks
            )
        )

    def for_mllib(self, weights: ClassWeights = UNWEIGHTED) -> DataFrame:
        """Return the ``features``, ``label`` and ``weight`` columns that MLlib estimators expect."""
        weight = F.when(F.col("label") == 1, weights[1]).otherwise(weights[0])
        return self.rows.select(
            array_to_vector(F.col(FEATURES)).alias(FEATURES),
            "label",
            weight.alias("weight"),
        )

    def total(self, stats_fn: Callable[[Shard], np.ndarray]) -> np.ndarray:
        """Apply ``stats_fn`` to each shard and return the element-wise sum as a flat array.

        Partial sums are combined by tree aggregation in a deterministic order. Only the last level is collected.
        """
        num_partitions = self.tasks
        schema = "part bigint, sums array<double>"

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id, sums = None, 0.0
            for shard in _iter_shards(batches):
                partition_id = shard.number % num_partitions
                sums = sums + np.ravel(stats_fn(shard))
            if partition_id is not None:
                yield _to_partial_sum_batch(partition_id, sums)

        partials = self.rows.drop("id").mapInArrow(sum_partition, schema)
        num_partials = num_partitions
        while num_partials > SUMS_PER_TASK:
            grouped = partials.withColumn(
                "group", F.expr(f"part div {SUMS_PER_TASK}")
            ).groupBy("group")
            partials = grouped.applyInArrow(_sum_group_partials, schema)
            num_partials = math.ceil(num_partials / SUMS_PER_TASK)
        return _sum_partials(partials.toArrow())


def _repartition_by_shard(df: DataFrame, num_partitions: int) -> DataFrame:
    sort_key = random_bits(SEED, "place", "id")
    return materialize(
        df.repartitionById(num_partitions, "shard").sortWithinPartitions(
            "shard", sort_key, "id"
        )
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Yield the shards of a partition one at a time."""
    chunks = (
        batch.filter(pc.equal(batch["shard"], shard_id))
        for batch in batches
        for shard_id in batch["shard"].unique()
    )
    for shard_id, shard_chunks in groupby(
        chunks, key=lambda chunk: chunk["shard"][0].as_py()
    ):
        table = pa.Table.from_batches(shard_chunks)
        yield Shard(
            shard_id,
            vectors_to_matrix(table[FEATURES]),
            table["label"].to_numpy().astype(np.intp),
        )


def _to_partial_sum_batch(partition_id: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [partition_id], "sums": matrix_to_vectors(sums[None, :])}
    )


def _sum_partials(partials: pa.Table) -> np.ndarray:
    return vectors_to_matrix(partials.sort_by("part")["sums"]).sum(axis=0)


def _sum_group_partials(partials: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [_to_partial_sum_batch(partials["group"][0].as_py(), _sum_partials(partials))]
    )
