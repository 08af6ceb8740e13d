"""Data quality checks on a raw delivery: value formats, missing codes, keys and codebook ranges."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallario import study
from tallario.functions import cells
from tallario.operators import profiling, statistics
from tallario.operators.cleaning import (
    MATCH_BY_STRING,
    MATCH_BY_VALUE,
    KEEP_MISSING_CODES,
    MissingCodePolicy,
    clean_text,
    parse_numeric_columns,
)
from tallario.operators.joins import broadcast_if_small, union_all
from tallario.operators.ranking import with_group_rank, top_n_per_group
from tallario.plans.master import build_master
from tallario.sources import codebooks
from tallario.sources.delivery import Delivery, open_delivery
from tallario.study import (
    REC41,
    REC42,
    REC43,
    REC44,
    REC0111,
    RECH0,
    RECH5,
    RECH23,
    ROW_ORDER,
    Module,
)
from tallario.workspace import literal_table

log = logging.getLogger(__name__)

ColumnSelection = Mapping[Module, Sequence[str]]

# The keys and coded variables that the modelling table depends on.
PROFILED_COLUMNS: ColumnSelection = {
    RECH0: ("hhid", "hv025"),
    RECH23: ("hhid", "hv201", "hv205", "hv270"),
    REC0111: ("caseid", "hhid", "v106"),
    REC42: ("caseid", "v438"),
    REC41: ("caseid", "midx", "m19"),
    REC44: ("caseid", "hwidx", "hw1", "hw70"),
}

# Join relationships in the master table: a base module and the modules that share its join key.
MODULE_RELATIONSHIPS = (
    (RECH0, (RECH23, RECH5, REC0111)),
    (REC0111, (REC42, REC44)),
    (REC44, (REC41, REC43)),
)

MISSING_CODE_POLICIES = {
    "parsed": KEEP_MISSING_CODES,
    "by_value": MATCH_BY_VALUE,
    "by_spelling": MATCH_BY_STRING,
    "by_short_list": MissingCodePolicy(study.SHORT_MISSING_CODES, by_spelling=True),
}

# Raw values above these thresholds are reported as possible missing codes.
SUSPECT_THRESHOLDS = {"v438": 9000, "m19": 90}

PREVIEW_ROWS = 5
COLUMN_KEYS = ["module_name", "column_name"]
PROFILE_SCHEMA = (
    "module_name string, column_name string, n_rows bigint, n_values bigint, n_blank bigint, n_padded bigint, "
    "n_distinct bigint, top_value string, top_count bigint"
)


def _count_module_values(delivery: Delivery, selection: ColumnSelection) -> DataFrame:
    schema = "column_name string, value string, n_rows bigint, module_name string"
    counts = [
        profiling.count_values(raw_df, selection[module]).withColumn(
            "module_name", F.lit(module.name)
        )
        for module, raw_df in delivery.open(selection).items()
    ]
    return union_all(counts or [literal_table(delivery.spark, [], schema)])


def _filter_available_columns(
    delivery: Delivery, selection: ColumnSelection
) -> ColumnSelection:
    """Filter ``selection`` to the delivered modules and columns, logging a warning for any that are missing."""
    tables = delivery.open(module for module in selection if delivery.has(module.name))
    available = {}
    for module, columns in selection.items():
        delivered_columns = tables[module].columns if module in tables else []
        if module not in tables:
            log.warning("module %s was not delivered", module.name)
        elif missing_columns := [
            name for name in columns if name not in delivered_columns
        ]:
            log.warning("module %s lacks %s", module.name, ", ".join(missing_columns))
        if matched_columns := [name for name in columns if name in delivered_columns]:
            available[module] = matched_columns
    return available


def _selection_to_df(spark: SparkSession, selection: ColumnSelection) -> DataFrame:
    columns = [
        (module.name, name) for module, names in selection.items() for name in names
    ]
    return literal_table(spark, columns, "module_name string, column_name string")


def _frequency_desc_order() -> list:
    return [F.desc("n_rows"), F.asc_nulls_first("value")]


def raw_module_profile(
    spark: SparkSession, folder: str, selection: ColumnSelection = PROFILED_COLUMNS
) -> DataFrame:
    """Profile the raw keys and study variables for nulls, blanks, padding and the most frequent value."""
    delivery = open_delivery(spark, folder)
    selection = _filter_available_columns(delivery, selection)

    # Aggregate each module before the union; otherwise a single task would count the keys of all modules.
    def profile_module(raw_df: DataFrame, module: Module) -> DataFrame:
        profile_df = profiling.describe_text(
            profiling.count_values(raw_df, selection[module]), selection[module]
        )
        return profile_df.select(F.lit(module.name).alias("module_name"), "*")

    return union_all(
        delivery.open(selection, profile_module).values()
        or [literal_table(spark, [], PROFILE_SCHEMA)]
    )


def head_rows(
    spark: SparkSession, folder: str, selection: ColumnSelection = PROFILED_COLUMNS
) -> DataFrame:
    """Preview each module's first source rows in long format, one row per cell."""
    previews = []
    for module, raw_df in open_delivery(spark, folder).open(selection).items():
        head_df = (
            raw_df.select(ROW_ORDER, *selection[module])
            .orderBy(ROW_ORDER)
            .limit(PREVIEW_ROWS)
        )
        numbered_df = head_df.withColumn(
            "row_no", F.row_number().over(Window.orderBy(ROW_ORDER))
        )
        unpivoted_df = numbered_df.unpivot(
            ["row_no", ROW_ORDER], list(selection[module]), "column_name", "value"
        )
        previews.append(unpivoted_df.withColumn("module_name", F.lit(module.name)))
    return union_all(previews).select(*COLUMN_KEYS, "row_no", ROW_ORDER, "value")


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each raw value of the zone, wealth and education codes, ranked by descending frequency."""
    counts = _count_module_values(
        open_delivery(spark, folder),
        {RECH0: ["hv025"], RECH23: ["hv270"], REC0111: ["v106"]},
    )
    return with_group_rank(counts, ["column_name"], _frequency_desc_order()).selectExpr(
        "column_name", "value", "n_rows AS n", "rank"
    )


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent raw values: the top 10 for water and sanitation, and the top 20 for age and z-score."""
    delivery = open_delivery(spark, folder)
    answer_counts = _count_module_values(delivery, {RECH23: ["hv201", "hv205"]})
    measure_counts = _count_module_values(delivery, {REC44: ["hw1", "hw70"]}).filter(
        "value IS NOT NULL"
    )
    top_value_dfs = [
        top_n_per_group(counts, ["column_name"], _frequency_desc_order(), limit)
        for counts, limit in ((answer_counts, 10), (measure_counts, 20))
    ]
    return union_all(top_value_dfs).selectExpr(
        "column_name", "rank", "value", "n_rows AS n"
    )


def parse_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct string value of the study variables to a number under each missing-code policy."""
    selection = {}
    for variable in study.VARIABLES:
        selection.setdefault(variable.module, []).append(variable.source)
    cleaned_df = clean_text(
        _count_module_values(open_delivery(spark, folder), selection), ["value"]
    )
    values_df = statistics.frequencies(
        cleaned_df, ["column_name"], "value", weight="n_rows"
    ).dropna()
    values_df = values_df.selectExpr("column_name", "value AS cell", "n_rows AS n")
    for name, policy in MISSING_CODE_POLICIES.items():
        values_df = parse_numeric_columns(
            values_df.withColumn(name, F.col("cell")), [name], policy
        )
    return values_df


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the raw measures, keeping missing codes to show the distortion they cause."""
    selection = {REC42: ["v438"], REC41: ["m19"], REC44: ["hw1", "hw70"]}
    counts = profiling.count_numeric_values(
        _count_module_values(open_delivery(spark, folder), selection)
    )
    stats_df = statistics.describe(counts, ["column_name"])
    return (
        _selection_to_df(spark, selection)
        .select("column_name")
        .join(stats_df, "column_name", "left")
        .fillna({"n": 0})
    )


def suspect_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each suspiciously high value of mother's height and birth weight to help identify missing codes."""
    counts = profiling.count_numeric_values(
        _count_module_values(
            open_delivery(spark, folder), {REC42: ["v438"], REC41: ["m19"]}
        )
    )
    is_suspect = " OR ".join(
        f"(column_name = '{name}' AND value > {threshold})"
        for name, threshold in SUSPECT_THRESHOLDS.items()
    )
    return counts.filter(is_suspect).withColumnRenamed("n_rows", "n")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, non-null count and null count of each master table column."""
    return profiling.profile_columns(build_master(open_delivery(spark, folder)))


def _with_module_name(
    module: Module, df: DataFrame, column: str = "module_name"
) -> DataFrame:
    return df.select(F.lit(module.name).alias(column), "*")


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count each module's blank keys, duplicate-key rows and keys with conflicting rows."""

    def audit_module(raw_df: DataFrame, module: Module) -> DataFrame:
        return _with_module_name(
            module,
            profiling.audit_key(
                clean_text(raw_df.drop(ROW_ORDER)), module.delivered_keys
            ),
        )

    delivery = open_delivery(spark, folder)
    return union_all(delivery.open(delivery.modules, audit_module).values())


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each module's distinct key count, as a quick check on a very large delivery."""

    def estimate_key_count(raw_df: DataFrame, module: Module) -> DataFrame:
        return _with_module_name(
            module,
            profiling.estimate_distinct_keys(
                clean_text(raw_df.select(*module.delivered_keys))
            ),
        )

    delivery = open_delivery(spark, folder)
    return union_all(delivery.open(delivery.modules, estimate_key_count).values())


def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matched, left-only and right-only join keys for each module relationship."""
    tables = open_delivery(spark, folder).open(study.MODULES)

    def select_join_keys(module: Module, left: Module) -> DataFrame:
        return clean_text(
            tables[module].select(
                *(module if module.level == left.level else left).delivered_keys
            )
        )

    overlaps = []
    for left, right_modules in MODULE_RELATIONSHIPS:
        overlap = profiling.count_key_overlap(
            select_join_keys(left, left),
            {right.name: select_join_keys(right, left) for right in right_modules},
        )
        overlaps.append(_with_module_name(left, overlap, "left_module"))
    return union_all(overlaps)


def codebook_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each codebook's metadata, variable count and first ten variables."""
    return codebooks.summarize(open_delivery(spark, folder).codebooks())


def codebook_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each coded column against its codebook, counting blank, unparseable, in-range and out-of-range values."""
    delivery = open_delivery(spark, folder)
    delivered_columns = {
        module: raw_df.drop(ROW_ORDER).columns
        for module, raw_df in delivery.open(delivery.modules).items()
    }
    rules = broadcast_if_small(
        codebooks.allowed_ranges(delivery.codebooks()).join(
            _selection_to_df(spark, delivered_columns), COLUMN_KEYS
        )
    )

    columns_with_rules = {tuple(row) for row in rules.select(COLUMN_KEYS).collect()}
    columns_to_check = {
        module: [name for name in names if (module.name, name) in columns_with_rules]
        for module, names in delivered_columns.items()
    }
    counts = _count_module_values(
        delivery, {module: names for module, names in columns_to_check.items() if names}
    )
    is_key = F.col("column_name").isin(*study.KEY_COLUMNS)
    counts = counts.withColumn(
        "value", F.when(is_key, cells.clean_key("value")).otherwise(F.col("value"))
    )
    return profiling.check_ranges(counts, rules, COLUMN_KEYS)
