"""The master table: all modules in one wide row per child, childless woman, and household without women.

A full delivery has thousands of columns from dozens of modules. Each module's columns are packed into a single
string for the joins, then unpacked in one final projection.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.functions.records import child_key, record_level, stunting_flag
from tallario.functions.sqltext import quoted
from tallario.operators import cleaning
from tallario.operators.cleaning import clean_text
from tallario.operators.joins import join_all, join_parents, union_all
from tallario.operators.ranking import first_per_key, deduplicate_per_level
from tallario.plans.rosters import household_flags
from tallario.sources.delivery import Delivery, FullDelivery, open_delivery
from tallario.study import CHILD, HOUSEHOLD, ROW_ORDER, TARGET, WOMAN, Module, Variable
from tallario.workspace import stage_table

RECORD_KEYS = {
    HOUSEHOLD: ("hhid",),
    WOMAN: ("hhid", "caseid"),
    CHILD: ("hhid", "caseid", "ninio_idx"),
}
RECORD_COLUMNS = ("caseid", "hhid", "ninio_idx", "llave_ninio", "nivel_registro")
FLAG_COLUMNS = (*study.ROSTER_FLAGS.values(), study.FLAG_TOTAL)

# Human-readable columns that come first in the master table.
LEADING_COLUMNS = (
    *RECORD_COLUMNS,
    TARGET,
    *(variable.name for variable in study.VARIABLES),
    study.FLAG_TOTAL,
)

# Data types of the master table's non-string columns.
MASTER_TYPES = {
    **{variable.name: "double" for variable in study.VARIABLES if not variable.labels},
    **dict.fromkeys((TARGET, *FLAG_COLUMNS), "int"),
}

# At this many columns or more, unpacking costs far more than staging the packed rows and reading them back.
WIDE_TABLE_COLUMN_THRESHOLD = 500
# A module is rare if it covers less than this fraction of the records. Affects performance only, never the result.
RARE_MODULE_SHARE = 0.05


def fill_household_key(women: DataFrame) -> DataFrame:
    """Fill a missing ``hhid`` from its prefixed copy, which modules exported from a wide table may have."""
    prefixed_key = f"{study.BRIDGE.prefix}_hhid"
    if prefixed_key not in women.columns:
        return women
    candidates = [name for name in ("hhid", prefixed_key) if name in women.columns]
    return (
        clean_text(women, candidates, keys=candidates)
        .withColumn("hhid", F.coalesce(*candidates))
        .drop(prefixed_key)
    )


def join_within_levels(
    tables: Mapping[Module, DataFrame], how: str
) -> dict[str, DataFrame]:
    """Join the tables of each level on that level's keys, using its first table as the left side."""
    by_level = defaultdict(list)
    for module, table in tables.items():
        by_level[module.level].append(table)
    return {
        level: join_all(level_tables, study.LEVEL_KEYS[level], how)
        for level, level_tables in by_level.items()
    }


def blocks(
    delivery: Delivery,
    modules: Sequence[Module],
    variables: Sequence[Variable] = (),
    cells: Collection[str] | None = (),
) -> dict[str, DataFrame]:
    """Build one table per level by left-joining its modules to the base module, keeping the first row per key of each.

    Each row has its join keys, the decoded ``variables`` and the cleaned columns whose prefixed names are in
    ``cells``. With ``cells=None``, all columns are included, packed into one string per module.
    """

    def clean_and_deduplicate(raw_df: DataFrame, module: Module) -> DataFrame:
        df = cleaning.standardize_columns(
            fill_household_key(raw_df) if module == study.BRIDGE else raw_df, module
        )
        data_cols = [
            name for name in df.columns if name not in (ROW_ORDER, *module.links)
        ]
        sources = {variable.prefixed_source for variable in variables}
        requested = {name for name in data_cols if name in (cells or ())}
        if cells is None:
            df = cleaning.pack_columns(df, data_cols, f"_{module.name}")
        df = clean_text(
            df,
            [
                *module.links,
                *(name for name in data_cols if name in sources | requested),
            ],
            module.links,
        )
        df = cleaning.derive_variables(df, variables, prefixed=True)
        drop_cols = set(data_cols) - requested
        projected_df = cleaning.select_required(
            df, [name for name in df.columns if name not in drop_cols]
        )
        return first_per_key(projected_df, module.keys).drop(ROW_ORDER)

    tables = delivery.open(
        sorted(modules, key=lambda module: module not in study.BASE_MODULES),
        clean_and_deduplicate,
    )
    return join_within_levels(tables, "left")


def build_records(
    delivery: Delivery,
    modules: Sequence[Module],
    cells: Collection[str] | None = (),
    with_flags: bool = False,
) -> DataFrame:
    """Build the master rows with the variables available from ``modules``. See ``blocks`` for ``cells``.

    Parents without descendants are kept. People link to a household only through a woman's row, so records whose
    household key cannot be resolved that way are dropped. ``modules`` must include the base modules.
    """
    flags = household_flags(delivery.roster_files()) if with_flags else None
    levels = blocks(delivery, modules, study.VARIABLES, cells)
    households, women = (
        levels[level].filter("hhid IS NOT NULL") for level in (HOUSEHOLD, WOMAN)
    )
    people = join_parents(levels[CHILD], women, delivery.children_by_mother, "right")
    records = join_parents(
        people, households, delivery.people_by_household, "full", facts=flags
    )

    derived_cols = {"llave_ninio": child_key(), "nivel_registro": record_level()}
    if "haz_score" in records.columns:
        derived_cols[TARGET] = stunting_flag()
    if with_flags:
        derived_cols |= {name: F.expr(f"coalesce({name}, 0)") for name in FLAG_COLUMNS}
    return records.withColumns(derived_cols)


def build_packed_master(delivery: Delivery) -> DataFrame:
    """Build the master table from all delivered modules and rosters, with one packed string column per module."""
    return build_records(delivery, delivery.modules, cells=None, with_flags=True)


def unpack_master(packed_df: DataFrame, null_cols: Collection[str] = ()) -> DataFrame:
    """Unpack the master table to its published schema: human-readable columns, then coded columns sorted by name."""
    return cleaning.reorder_columns(
        cleaning.unpack_columns(packed_df, null_cols), LEADING_COLUMNS
    )


def _unpack_by_coverage(packed_df: DataFrame) -> DataFrame:
    """Apply ``unpack_master``, using null literals for the rare modules in rows that have none of them.

    Extracting thousands of values is expensive even when their module is null. Rare modules are identified with an
    initial count, so the input should be cheap to rescan.
    """
    packed_cols = cleaning.get_packed_columns(packed_df)
    row_count, *non_null_counts = packed_df.agg(
        F.count("*"), *(F.count(quoted(name)) for name in packed_cols)
    ).first()
    rare_cols = [
        name
        for name, count in zip(packed_cols, non_null_counts)
        if count < RARE_MODULE_SHARE * row_count
    ]
    if not rare_cols:
        return unpack_master(packed_df)
    rare_all_null = F.coalesce(*map(quoted, rare_cols)).isNull()
    return unpack_master(packed_df.filter(~rare_all_null)).union(
        unpack_master(packed_df.filter(rare_all_null), rare_cols)
    )


def build_master(delivery: Delivery) -> DataFrame:
    """Build the full master table. If it is very wide, stage the joined rows in a scratch table before unpacking."""
    packed_df = build_packed_master(delivery)
    if (
        sum(map(len, cleaning.get_packed_columns(packed_df).values()))
        < WIDE_TABLE_COLUMN_THRESHOLD
    ):
        return unpack_master(packed_df)
    return _unpack_by_coverage(stage_table(packed_df, "master"))


def clean_module(
    spark: SparkSession, folder: str, module: Module = study.REC0111
) -> DataFrame:
    """Return all rows of a module with trimmed values, blanks as nulls, normalized keys and prefixed column names."""
    return cleaning.normalize_module(
        open_delivery(spark, folder).table(module.name), module
    )


def _build_full_block(spark: SparkSession, folder: str, level: str) -> DataFrame:
    delivery = open_delivery(spark, folder)
    modules = [module for module in delivery.modules if module.level == level]
    return cleaning.unpack_columns(blocks(delivery, modules, cells=None)[level])


def household_block(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per household. Modules that list household members contribute their first row."""
    return _build_full_block(spark, folder, HOUSEHOLD)


def woman_block(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per woman, including the household join key."""
    return _build_full_block(spark, folder, WOMAN)


def child_block(spark: SparkSession, folder: str) -> DataFrame:
    """Return one wide row per child, with the child index column name standardized across modules."""
    return _build_full_block(spark, folder, CHILD)


def record_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys and level of every record in the master table."""
    return build_records(open_delivery(spark, folder), study.BASE_MODULES).select(
        *RECORD_COLUMNS
    )


def dedupe_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first source row of each household, woman and child, including orphans, in a single shuffle."""

    def select_keys(raw_df: DataFrame, module: Module) -> DataFrame:
        key_exprs = [
            name if name in module.keys else f"string(NULL) AS {name}"
            for name in RECORD_KEYS[CHILD]
        ]
        normalized_df = cleaning.normalize_module(
            raw_df.select(ROW_ORDER, *module.delivered_keys), module
        )
        return normalized_df.dropna().selectExpr(
            f"'{module.level}' AS nivel_registro", *key_exprs, ROW_ORDER
        )

    keys_df = union_all(
        open_delivery(spark, folder).open(study.BASE_MODULES, select_keys).values()
    )
    return deduplicate_per_level(keys_df, "nivel_registro", RECORD_KEYS)


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full master table from a folder of Parquet tables or any number of CSV modules."""
    return build_master(open_delivery(spark, folder))


def master_all_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Build the master table for a Parquet delivery, including the thousands of columns from ``module_files``."""
    return build_master(FullDelivery(spark, folder))
