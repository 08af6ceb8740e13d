"""Join child, mother and household records, reading only the required columns from the six study modules."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.functions.arithmetic import total
from tallario.operators import cleaning
from tallario.operators.cleaning import (
    MATCH_BY_STRING,
    MATCH_BY_VALUE,
    MissingCodePolicy,
)
from tallario.operators.joins import (
    ROWS_PER_SALT,
    SaltingSpec,
    join_all,
    salted_join,
    join_many_to_many,
    repeat_rows,
    union_all,
)
from tallario.plans.master import join_within_levels
from tallario.sources.delivery import Delivery, open_delivery
from tallario.study import ROW_ORDER, Module, Variable

ASSEMBLED_NUMBERS = (
    "haz_score",
    *study.NUMERIC_INPUTS,
    *(code.name for code in study.ORDINAL_CODES),
)
ASSEMBLED_COLUMNS = (
    "caseid",
    "hhid",
    "ninio_idx",
    *ASSEMBLED_NUMBERS,
    *study.CATEGORICAL_INPUTS,
)
REPEATS = "repeats"


def decode_module(
    raw: DataFrame,
    module: Module,
    reading: MissingCodePolicy = MATCH_BY_VALUE,
    variables: Iterable[Variable] = study.STUDY_VARIABLES,
) -> DataFrame:
    """Read only a module's row order, join keys and decoded ``variables``. Raises if a required column is missing."""
    module_variables = [variable for variable in variables if variable.module == module]
    join_keys = [module.index if key == "ninio_idx" else key for key in module.links]
    source_cols = dict.fromkeys(variable.source for variable in module_variables)
    selected = cleaning.select_required(
        raw, [ROW_ORDER, *join_keys, *source_cols], module.name
    )
    decoded = cleaning.derive_variables(
        cleaning.align_child_index(cleaning.clean_text(selected), module),
        module_variables,
        reading,
    )
    return decoded.selectExpr(
        ROW_ORDER, *module.links, *(variable.name for variable in module_variables)
    )


class StudyJoins(NamedTuple):
    """The result of each inner join, first within each level and then from child to mother to household."""

    household_modules: DataFrame
    woman_modules: DataFrame
    child_modules: DataFrame
    children_and_mothers: DataFrame
    all_modules: DataFrame

    @classmethod
    def of(
        cls,
        delivery: Delivery,
        tables: Mapping[Module, DataFrame],
        one_home_each: bool = False,
    ) -> StudyJoins:
        """Join decoded modules. Unless ``one_home_each`` is set, a woman's key may map to any number of households."""
        bridge_salting = (
            SaltingSpec("caseid") if one_home_each else delivery.households_by_woman
        )
        levels = join_within_levels(
            {module: tables[module] for module in tables if module != study.BRIDGE},
            "inner",
        )
        households = levels[study.HOUSEHOLD]
        children = levels[study.CHILD]
        women = salted_join(tables[study.BRIDGE], levels[study.WOMAN], bridge_salting)
        people = salted_join(
            children, women, delivery.children_by_mother, bridge_salting
        )
        return cls(
            households,
            women,
            children,
            people,
            salted_join(people, households, delivery.people_by_household),
        )


def _max_join_fanout(tables: Mapping[Module, DataFrame]) -> dict[str, dict[str, int]]:
    """Return each module's maximum fan-out per key for joins on ``caseid`` and on ``hhid``."""
    groups = [
        (module, ["caseid"] if module == study.REC44 else list(module.keys))
        for module in tables
    ]
    groups.append((study.BRIDGE, ["hhid"]))
    key_hashes = union_all(
        tables[module]
        .dropna(subset=key)
        .select(F.lit(group_id).alias("number"), F.xxhash64(*key).alias("key"))
        for group_id, (module, key) in enumerate(groups)
    )
    max_counts = dict(
        key_hashes.groupBy("number", "key")
        .count()
        .groupBy("number")
        .agg(F.max("count"))
        .collect()
    )
    fanouts = [
        (module.name, max_counts.get(group_id, 0))
        for group_id, (module, _) in enumerate(groups)
    ]
    return {"caseid": dict(fanouts[:-1]), "hhid": dict(fanouts)}


def _join_preaggregated(
    delivery: Delivery, variables: Iterable[Variable]
) -> StudyJoins:
    """Join the study modules, pre-aggregating identical rows into counts to limit fan-out.

    Distinct rows still fan out. A join is split across tasks if one key could produce over ``ROWS_PER_SALT`` rows.
    """

    def count_identical_rows(df: DataFrame, module: Module) -> DataFrame:
        return df.groupBy(df.drop(ROW_ORDER).columns).agg(
            F.count("*").alias(module.name)
        )

    decoded = delivery.open(
        study.STUDY_MODULES,
        partial(decode_module, reading=MATCH_BY_STRING, variables=variables),
    )
    tables = {
        module: count_identical_rows(df, module) for module, df in decoded.items()
    }
    max_fanout = _max_join_fanout(decoded)

    def join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        has_high_fanout = (
            math.prod(
                max_fanout[keys[0]].get(name, 1)
                for name in left.columns + right.columns
            )
            > ROWS_PER_SALT
        )
        if has_high_fanout:
            return join_many_to_many(left, right, keys, ROWS_PER_SALT)
        return join_all([left, right], keys, "inner")

    households, women, children = (
        join(*(tables[module] for module in tables if module.level == level), keys)
        for level, keys in study.LEVEL_KEYS.items()
    )
    people = join(children, women, ["caseid"])
    return StudyJoins(
        households, women, children, people, join(people, households, ["hhid"])
    )


def _with_repeat_count(joined: DataFrame) -> DataFrame:
    count_cols = [
        module.name for module in study.STUDY_MODULES if module.name in joined.columns
    ]
    return joined.withColumn(REPEATS, F.expr(" * ".join(count_cols)))


def assembled_counts(delivery: Delivery) -> DataFrame:
    """Return each distinct combination of the six modules' rows, nulls included, with its ``repeats`` count."""
    joined = _join_preaggregated(
        delivery, (*study.STUDY_VARIABLES, *study.ORDINAL_CODES)
    ).all_modules
    return _with_repeat_count(joined).selectExpr(*ASSEMBLED_COLUMNS, REPEATS)


def rows_after_joins(delivery: Delivery) -> DataFrame:
    """Compute the row count (``n_rows``) after each join ``step`` using only the join keys."""
    return union_all(
        _with_repeat_count(joined).agg(
            F.lit(step).alias("step"), total(REPEATS).alias("n_rows")
        )
        for step, joined in _join_preaggregated(delivery, variables=())
        ._asdict()
        .items()
    )


def assembled_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return every combination of the six modules' rows per child, keeping nulls and fanning out duplicate keys."""
    return repeat_rows(assembled_counts(open_delivery(spark, folder)), REPEATS)


def join_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count after each join of the six modules to show where children are dropped or duplicated."""
    return rows_after_joins(open_delivery(spark, folder))
