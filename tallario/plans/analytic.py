"""Build the analytic table used for modelling, with one complete row per child.

There are two pipelines. The master pipeline keeps each module's first row per key even if it is incomplete. The
direct pipeline falls back to a later complete row when the first is incomplete.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.functions.arithmetic import total
from tallario.functions.records import child_key, stunting_flag
from tallario.operators.cleaning import (
    MATCH_BY_STRING,
    complete_cases,
    is_complete,
    select_required,
)
from tallario.operators.joins import union_all
from tallario.operators.profiling import with_attrition
from tallario.operators.ranking import first_per_key
from tallario.plans.assembly import StudyJoins, decode_module
from tallario.plans.master import MASTER_TYPES, blocks, build_records
from tallario.plans.publishing import publish_for_one_run, published_master
from tallario.sources.csv_tables import PLAIN, PublishedTable
from tallario.sources.delivery import Delivery, open_delivery
from tallario.study import ANALYTIC_COLUMNS, CHILD_ID, ROW_ORDER, TARGET, Module
from tallario.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

# When a child has several complete combinations, break ties by source row order in these modules, in this order.
MODULE_PRECEDENCE = (
    study.REC41,
    study.REC44,
    study.REC0111,
    study.REC42,
    study.RECH0,
    study.RECH23,
)


def find_complete_children(
    delivery: Delivery, modules: Iterable[Module] = study.STUDY_MODULES
) -> DataFrame:
    """Return the children whose first row in each of ``modules`` has no null study variables."""

    def keep_first_if_complete(raw: DataFrame, module: Module) -> DataFrame:
        return complete_cases(
            first_per_key(decode_module(raw, module), module.keys).drop(ROW_ORDER)
        )

    return StudyJoins.of(
        delivery, delivery.open(modules, keep_first_if_complete), one_home_each=True
    ).all_modules


def build_analytic_rows(delivery: Delivery) -> DataFrame:
    """Build the master pipeline's analytic table from only the required columns, without building the master."""
    children = find_complete_children(delivery).withColumns(
        {"llave_ninio": child_key(), TARGET: stunting_flag()}
    )
    return children.selectExpr(*ANALYTIC_COLUMNS)


def _build_direct_candidates(delivery: Delivery) -> DataFrame:
    """Build one row per child and household from each module's first complete row, with a stats struct per module.

    These rows form the earliest complete combination, which avoids join fan-out on duplicate keys.
    """

    def select_first_complete(raw: DataFrame, module: Module) -> DataFrame:
        decoded = decode_module(raw, module, MATCH_BY_STRING)
        variables = decoded.drop(ROW_ORDER, *module.links).columns
        indexed = decoded.withColumn(
            "place", F.when(is_complete(decoded, variables), F.col(ROW_ORDER))
        )
        stats = F.expr(
            f"struct(count(*) AS delivered, count(place) AS complete, min(place) AS place) AS {module.name}"
        )
        return indexed.groupBy(*module.links).agg(
            stats, *(F.min_by(name, "place").alias(name) for name in variables)
        )

    return StudyJoins.of(
        delivery, delivery.open(study.STUDY_MODULES, select_first_complete)
    ).all_modules


def _count_combinations(count_field: str) -> Column:
    """Count the candidates' 'delivered' or 'complete' row combinations, as a double since it may exceed 64 bits."""
    return total(
        F.expr(
            " * ".join(
                f"double({module.name}.{count_field})" for module in study.STUDY_MODULES
            )
        )
    )


def _deduplicate_children(candidates: DataFrame) -> DataFrame:
    complete = complete_cases(candidates, study.STUDY_COLUMNS)
    keyed = complete.withColumns(
        {"llave_ninio": child_key(), TARGET: stunting_flag(unmeasured=0)}
    )
    deduplicated = first_per_key(
        keyed, CHILD_ID, [f"{module.name}.place" for module in MODULE_PRECEDENCE]
    )
    return deduplicated.selectExpr(*ANALYTIC_COLUMNS)


def build_direct_rows(delivery: Delivery) -> DataFrame:
    """Build the analytic table using the direct pipeline."""
    return _deduplicate_children(_build_direct_candidates(delivery))


def published_analytic(spark: SparkSession, output: str) -> PublishedTable:
    """Return a handle to the published analytic table in the ``output`` directory."""
    return PublishedTable(spark, f"{output}/analytic", MASTER_TYPES)


def publish_analytic_table(
    df: DataFrame, table: PublishedTable, source_label: str, rows_before: int
) -> DataFrame:
    """Write the analytic table, log row attrition and stunting prevalence, and read the table back."""
    observation = Observation()
    table.write(
        df.observe(
            observation, F.count("*").alias("rows"), total(TARGET).alias("stunted")
        ),
        [PLAIN],
    )
    n_children = observation.get["rows"]
    n_stunted = observation.get["stunted"]
    log.info(
        "%d %s rows gave %d children (%d lost)",
        rows_before,
        source_label,
        n_children,
        rows_before - n_children,
    )
    log.info(
        "%d children are stunted, a prevalence of %.2f%%",
        n_stunted,
        100 * n_stunted / max(n_children, 1),
    )
    return table.read(PLAIN).drop(ROW_ORDER)


def _select_analytic_columns(master: DataFrame) -> DataFrame:
    if TARGET not in master.columns and "haz_score" in master.columns:
        master = master.withColumn(TARGET, stunting_flag())
    return select_required(master, [ROW_ORDER, *ANALYTIC_COLUMNS], "the master")


def publish_analytic_from_master(spark: SparkSession, output: str) -> DataFrame:
    """Derive the analytic table from the master in ``output``, publish it to the same directory and return it.

    Raises ``FileNotFoundError`` if the master is missing, and ``MissingColumnsError`` if it lacks a required column.
    """
    master = published_master(spark, output).load(_select_analytic_columns).rows
    n_rows, n_complete = master.agg(
        F.count("*"), F.count_if(is_complete(master))
    ).first()
    log.info(
        "%d of the master's %d rows are complete (%d lost)",
        n_complete,
        n_rows,
        n_rows - n_complete,
    )
    children = first_per_key(complete_cases(master), CHILD_ID).drop(ROW_ORDER)
    return publish_analytic_table(
        children, published_analytic(spark, output), "complete", n_complete
    )


def analytic_from_master(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the master table and derive the analytic table from it."""
    return publish_analytic_from_master(
        spark, publish_for_one_run(open_delivery(spark, folder), PLAIN)
    )


def analytic_direct(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the analytic table directly from the six study modules, publish it and return it."""
    candidates = materialize(_build_direct_candidates(open_delivery(spark, folder)))
    (n_assembled,) = candidates.agg(_count_combinations("delivered")).first()
    table = published_analytic(spark, output or new_scratch_path(spark, "published"))
    return publish_analytic_table(
        _deduplicate_children(candidates), table, "assembled", n_assembled
    )


def _count_orphan_records(delivery: Delivery) -> DataFrame:
    """Return partial counts ``n`` that sum to the number of records the master drops for a null household key."""
    levels = blocks(delivery, study.BASE_MODULES)
    households, women, children = (levels[level] for level in study.LEVEL_KEYS)
    people = women.join(children.groupBy("caseid").count(), "caseid", "full")
    records = people.selectExpr("hhid", "coalesce(count, 1) AS n").union(
        households.selectExpr("hhid", "1 AS n")
    )
    return records.filter("hhid IS NULL")


def row_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows each filter removes in the master and direct pipelines."""
    delivery = open_delivery(spark, folder)
    master = build_records(delivery, study.STUDY_MODULES)
    candidates = materialize(_build_direct_candidates(delivery))
    stage_counts = [
        _count_orphan_records(delivery).agg(total("n").alias("unplaced")),
        master.agg(
            F.count("*").alias("master"),
            F.count_if(is_complete(master, ANALYTIC_COLUMNS)).alias("analytic"),
        ),
        candidates.agg(
            *(
                _count_combinations(field).cast("bigint").alias(field)
                for field in ("delivered", "complete")
            )
        ),
        _deduplicate_children(candidates).agg(F.count("*").alias("direct")),
    ]
    counts = union_all(df.unpivot([], None, "stage", "n") for df in stage_counts)
    steps = counts.selectExpr(
        "map_from_entries(collect_list(struct(stage, n))) AS n"
    ).selectExpr(
        """stack(4,
            'master_key_filter', n.master + n.unplaced, n.master,
            'master_complete_cases', n.master, n.analytic,
            'direct_complete_cases', n.delivered, n.complete,
            'direct_dedupe', n.complete, n.direct
        ) AS (step, rows_before, rows_after)"""
    )
    return with_attrition(steps)
