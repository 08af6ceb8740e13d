"""Joins between the levels of a hierarchy, with size-checked broadcasts and salting of skewed parent keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.functions.cells import lookup_value
from tallario.functions.sqltext import quoted
from tallario.workspace import MAX_TASKS, materialize

BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 100_000
SAMPLES_PER_SALT = 100
MAX_SALTED_KEYS = 1_000
REPEATS_PER_ROW = 10_000
REPEATS_PER_TASK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark estimates a projection's size as a fraction of the compressed files. A few columns of a module can thus
    look small even when they hold millions of keys, and would be collected into a single hash table.
    """
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_all(dfs: Sequence[DataFrame], keys: Sequence[str], how: str) -> DataFrame:
    """Join DataFrames of the same grain to the first. They share a partitioning, so each is shuffled at most once."""
    return reduce(
        lambda joined, df: joined.join(hint_shuffle_join(df), list(keys), how), dfs
    )


def find_skewed_keys(
    df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> dict[str, int]:
    """Map each key with more than ``rows_per_salt`` rows to the number of salt buckets it needs.

    Counts are estimated from a sample and affect only a join's partitioning, never its result. Keys outside
    the top thousand each hold under 0.1% of the rows and are not salted.
    """
    fraction = min(1.0, SAMPLES_PER_SALT / rows_per_salt)
    counts = df.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    skewed = (
        counts.filter(F.col("count") > fraction * rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    return {
        value: math.ceil(count / fraction / rows_per_salt)
        for value, count in skewed.collect()
    }


@dataclass(frozen=True)
class SaltingSpec:
    """Salting for one side of a join on ``key``. ``crowded`` maps each skewed key to its number of salt buckets.

    Skewed rows are salted by hashing the ``spread_by`` columns, and the other side's rows are replicated per salt.
    Adaptive query execution cannot handle this skew: it splits neither full outer joins nor joins that reuse the
    partitioning of an earlier step. Salting is a no-op if there are no skewed keys.
    """

    key: str
    spread_by: Sequence[str] = ()
    crowded: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The salt columns added by ``spread`` and ``repeat``, which must be included in the join keys."""
        return ["_salt_" + "_".join(self.spread_by)] if self.crowded else []

    def tasks(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        return F.least(
            F.coalesce(lookup_value(self.key, self.crowded), F.lit(1)), F.lit(MAX_TASKS)
        ).cast("bigint")

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign one salt value to each row of the skewed side."""
        for salt_col in self.columns:
            df = df.withColumn(
                salt_col, F.pmod(F.xxhash64(*self.spread_by), self.tasks())
            )
        return df

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the other side once per salt value of its key."""
        for salt_col in self.columns:
            df = df.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), self.tasks() - 1))
            )
        return df


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_spec: SaltingSpec,
    right_spec: SaltingSpec | None = None,
) -> DataFrame:
    """Inner-join two DataFrames, salting the skewed keys on either side."""
    right_spec = right_spec or SaltingSpec(left_spec.key)
    join_key = left_spec.key
    salt_cols = [*left_spec.columns, *right_spec.columns]
    left = right_spec.repeat(left_spec.spread(left))
    right = left_spec.repeat(right_spec.spread(right))
    return left.join(hint_shuffle_join(right), [join_key, *salt_cols]).drop(*salt_cols)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join two DataFrames of distinct rows where a key may repeat on both sides.

    A key that would produce more than ``rows_per_tile`` output rows is salted into a grid of tiles of about that
    size. The salt is a hash of all of a row's values, so even a key that identifies a single child is distributed.
    """
    keys, sides = list(keys), {"_left": materialize(left), "_right": materialize(right)}
    counts = join_all(
        [df.groupBy(keys).agg(F.count("*").alias(side)) for side, df in sides.items()],
        keys,
        "inner",
    )
    opposite = dict(zip(sides, reversed(sides)))
    salt_counts = [
        F.ceil(
            F.col(side)
            / F.greatest(F.lit(math.sqrt(rows_per_tile)), rows_per_tile / F.col(other))
        ).alias(side)
        for side, other in opposite.items()
    ]
    grids = broadcast_if_small(
        counts.filter(f"double(_left) * _right > {rows_per_tile}").select(
            *keys, *salt_counts
        )
    )
    num_tiles = grids.agg(F.sum(F.col("_left") * F.col("_right"))).first()[0] or 0
    num_partitions = min(
        max(df.rdd.getNumPartitions() for df in sides.values()) + 2 * num_tiles + 1,
        MAX_TASKS,
    )

    def salt_side(side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*sides[side].columns), F.coalesce(side, F.lit(1)))
        opposite_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(opposite[side], F.lit(1)) - 1)
        )
        salted = (
            sides[side]
            .join(grids, keys, "left")
            .withColumn(side, salt)
            .withColumn(opposite[side], opposite_salts)
        )
        return salted.repartition(num_partitions, *keys, *sides)

    return (
        salt_side("_left")
        .join(salt_side("_right").hint("merge"), [*keys, *sides])
        .drop(*sides)
    )


def join_parents(
    members: DataFrame,
    parents: DataFrame,
    salting: SaltingSpec,
    how: str,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Join members to their parents with a 'right' or 'full' join. Each skewed key must have at least one member.

    ``facts`` are left-joined to both sides on the same key while they are still partitioned by it. The outer join
    loses that partitioning, so joining the facts afterwards would shuffle the whole result again.
    """
    key = salting.key
    join_keys = [salting.key, *salting.columns]
    members = salting.spread(members).withColumn("_is_member", F.lit(True))
    fact_columns = {}
    if facts is not None:
        names = facts.drop(key).columns
        packed = facts.select(key, F.struct(*names))
        members = members.join(
            hint_shuffle_join(salting.repeat(packed.toDF(key, "_member_facts"))),
            join_keys,
            "left",
        )
        parents = parents.join(
            hint_shuffle_join(packed.toDF(key, "_parent_facts")), key, "left"
        )
        fact_columns = {
            name: F.expr(f"coalesce(_member_facts, _parent_facts).{quoted(name)}")
            for name in names
        }
    joined = members.join(hint_shuffle_join(salting.repeat(parents)), join_keys, how)
    if salting.crowded:
        joined = joined.filter(F.col("_is_member") | (salting.tasks() == 1))
    return joined.withColumns(fact_columns).drop(
        "_is_member", "_member_facts", "_parent_facts", *salting.columns
    )


def presence_flags(
    df: DataFrame, key: str, source_col: str, flags: Mapping[str, str]
) -> DataFrame:
    """Return one row per key with a 0/1 column per source, named by ``flags``, in a single pre-aggregated shuffle."""
    source = F.col(source_col)
    return df.groupBy(key).agg(
        *(
            F.max((source == value).cast("int")).alias(flag)
            for value, flag in flags.items()
        )
    )


def repeat_rows(
    df: DataFrame, count_col: str, repeats_per_row: int = REPEATS_PER_ROW
) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are chunked and repartitioned before they are exploded."""
    df, count = materialize(df), F.col(count_col)
    num_partitions = math.ceil(
        (df.agg(F.sum(count.cast("double"))).first()[0] or 0) / REPEATS_PER_TASK
    )
    chunks = df.filter(count > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), count, F.lit(repeats_per_row)))
    )
    copy_ids = F.sequence(
        "_from", F.least(count, F.col("_from") + (repeats_per_row - 1))
    )
    balanced = chunks.repartition(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            min(num_partitions, MAX_TASKS),
        )
    )
    return balanced.withColumn("_copy", F.explode(copy_ids)).drop(
        count_col, "_from", "_copy"
    )
