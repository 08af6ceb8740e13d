"""Readers for a delivery: a folder of questionnaire modules, programme rosters and codebooks."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario import study
from tallario.errors import MissingColumnsError
from tallario.functions.cells import lookup_value
from tallario.functions.sqltext import quoted
from tallario.operators.cleaning import clean_text
from tallario.operators.joins import (
    ROWS_PER_SALT,
    SaltingSpec,
    find_skewed_keys,
    union_all,
)
from tallario.operators.ranking import first_per_key
from tallario.sources import csv_files, files
from tallario.sources.csv_tables import read_csv
from tallario.study import Module
from tallario.workspace import run_concurrently, literal_table

ROSTER_FILES = "roster_files"
MODULE_FILES = "module_files"
CODEBOOKS = "codebooks"

# Skip skew detection up to this size: one task can handle the module even if all its rows share a key.
SMALL_MODULE_BYTES = 4 << 20

# Maps normalized file names to module names where the two differ.
MODULE_ALIASES = {
    "programas_sociales_x_hogar": "ps_hogar",
    "rec93dvdisciplina": "rec93dv",
}


def _infer_module(name: str, columns: Collection[str]) -> Module:
    """Build a module definition, inferring its level from the key columns present."""
    if "caseid" in columns:
        index = next((index for index in study.CHILD_INDEXES if index in columns), None)
        return Module(name, study.CHILD if index else study.WOMAN, name, index)
    if "hhid" in columns:
        return Module(name, study.HOUSEHOLD, name)
    raise MissingColumnsError(f"module {name}", ["hhid or caseid"])


class Delivery(ABC):
    """Base class for format-specific readers. Opens each table once and reuses its DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    @property
    @abstractmethod
    def modules(self) -> tuple[Module, ...]:
        """The questionnaire modules in this delivery."""

    @abstractmethod
    def _paths(self, name: str) -> list[str]:
        """Return the table's paths, or an empty list if it is missing."""

    @abstractmethod
    def _read(self, name: str, paths: list[str]) -> DataFrame:
        """Read a table from ``paths``."""

    def has(self, name: str) -> bool:
        """Return whether the delivery contains the table."""
        return bool(self._paths(name))

    def table(self, name: str) -> DataFrame:
        """Return the raw table, opening it on first access."""
        if name not in self._tables:
            if not (paths := self._paths(name)):
                raise FileNotFoundError(f"{self.folder} has no table {name}")
            self._tables[name] = self._read(name, paths)
        return self._tables[name]

    def open(
        self,
        modules: Iterable[Module],
        transform: Callable[[DataFrame, Module], DataFrame] = lambda df, _: df,
    ) -> dict[Module, DataFrame]:
        """Read each module and apply ``transform``. File listing and query planning run concurrently."""
        modules = list(modules)
        dfs = run_concurrently(
            self.spark,
            lambda module: transform(self.table(module.name), module),
            modules,
        )
        return dict(zip(modules, dfs))

    def roster_files(self) -> DataFrame:
        """Return one ``(file_path, roster, csv_text)`` row per roster file; empty if there are none."""
        return self._optional(
            ROSTER_FILES, "file_path string, roster string, csv_text string"
        )

    def codebooks(self) -> DataFrame:
        """Return one ``(module_name, file_path, json_text)`` row per codebook; empty if there are none."""
        return self._optional(
            CODEBOOKS, "module_name string, file_path string, json_text string"
        )

    def _optional(self, name: str, schema: str) -> DataFrame:
        return (
            self.table(name)
            if self.has(name)
            else literal_table(self.spark, [], schema)
        )

    @cached_property
    def children_by_mother(self) -> SaltingSpec:
        """Salting spec for child rows skewed on the mother's key, for example by a placeholder value."""
        return SaltingSpec(
            "caseid", ["ninio_idx"], self._crowded(study.REC44, "caseid")
        )

    @cached_property
    def households_by_woman(self) -> SaltingSpec:
        """Salting spec for the bridge module when one woman's key maps to many households."""
        return SaltingSpec("caseid", ["hhid"], self._crowded(study.BRIDGE, "caseid"))

    @cached_property
    def people_by_household(self) -> SaltingSpec:
        """Salting spec for household keys skewed by a large number of women or children."""
        skewed_hhids = self._crowded(study.BRIDGE, "hhid")
        mother_salts = self.children_by_mother.crowded
        salt_counts = {}
        if skewed_hhids or mother_salts:
            bridge_df = clean_text(
                self.table(study.BRIDGE.name).select(
                    study.ROW_ORDER, *study.BRIDGE.links
                )
            )
            women_df = first_per_key(bridge_df, study.BRIDGE.keys).filter(
                "hhid IS NOT NULL"
            )
            skewed_df = women_df.filter(
                F.col("hhid").isin(list(skewed_hhids))
                | F.col("caseid").isin(list(mother_salts))
            )
            child_salts = (
                F.sum(lookup_value("caseid", mother_salts))
                if mother_salts
                else F.lit(None)
            )
            num_salts = F.ceil(
                F.count("*") / ROWS_PER_SALT + F.coalesce(child_salts, F.lit(0))
            )
            salt_counts = dict(skewed_df.groupBy("hhid").agg(num_salts).collect())
        return SaltingSpec("hhid", study.LEVEL_KEYS[study.CHILD], salt_counts)

    def _crowded(self, module: Module, key: str) -> dict[str, int]:
        if (
            sum(files.total_size(self.spark, path) for path in self._paths(module.name))
            <= SMALL_MODULE_BYTES
        ):
            return {}
        return find_skewed_keys(
            clean_text(self.table(module.name).select(key)), key, ROWS_PER_SALT
        )


class ParquetDelivery(Delivery):
    """A folder with one ``<table>.parquet`` per table."""

    @cached_property
    def modules(self) -> tuple[Module, ...]:
        return tuple(
            module
            for module in study.MODULES
            if module in study.BASE_MODULES or self.has(module.name)
        )

    def _paths(self, name: str) -> list[str]:
        path = f"{self.folder}/{name}.parquet"
        return [path] if files.exists(self.spark, path) else []

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths)


class FullDelivery(ParquetDelivery):
    """A Parquet delivery plus the extra modules stored in ``module_files``, one CSV file per row.

    A module's files may have different headers, so columns are aligned by name. Row order follows ``file_id``.
    """

    @cached_property
    def _further(self) -> dict[str, list[str]]:
        return (
            csv_files.headers_by(self.table(MODULE_FILES), "module_name")
            if self.has(MODULE_FILES)
            else {}
        )

    @cached_property
    def modules(self) -> tuple[Module, ...]:
        keyed_headers = {
            name: columns
            for name, columns in self._further.items()
            if {"hhid", "caseid"}.intersection(columns)
        }
        return (
            *super().modules,
            *(
                _infer_module(name, columns)
                for name, columns in keyed_headers.items()
                if not self.has(name)
            ),
        )

    def table(self, name: str) -> DataFrame:
        if self.has(name) or name not in self._further:
            return super().table(name)
        files_df = (
            self.table(MODULE_FILES)
            .filter(F.col("module_name") == name)
            .select("file_id", "csv_text")
        )
        column_exprs = [
            f"get(cells, {index}) AS {quoted(column)}"
            for index, column in enumerate(self._further[name])
        ]
        order_expr = f"struct(file_id, row_no) AS {study.ROW_ORDER}"
        return csv_files.scan_aligned(files_df, self._further[name]).selectExpr(
            order_expr, *column_exprs
        )


class CsvDelivery(Delivery):
    """A directory tree with any number of CSV modules, CSV rosters and JSON codebooks.

    A module is a file or a folder of part files named ``<NAME>[_<year>].csv[.gz]``. Its level is inferred from the
    key columns in its header. A roster may span multiple files, each with its own header.
    """

    @cached_property
    def modules(self) -> tuple[Module, ...]:
        known_modules = {module.name: module for module in study.MODULES}
        names = {
            *self._found["csv"],
            *(module.name for module in study.BASE_MODULES),
        } - set(self._rosters)

        def resolve_module(name: str) -> Module:
            return known_modules.get(name) or _infer_module(
                name, self.table(name).columns
            )

        return tuple(run_concurrently(self.spark, resolve_module, sorted(names)))

    @cached_property
    def _found(self) -> dict[str, dict[str, list[str]]]:
        """Paths by file type and table name."""
        paths_by_type = {"csv": defaultdict(list), "json": defaultdict(list)}
        for file_type, name, path in self._walk(self.folder):
            paths_by_type[file_type][name].append(path)
        return {file_type: dict(paths) for file_type, paths in paths_by_type.items()}

    def _walk(self, folder: str) -> Iterator[tuple[str, str, str]]:
        for entry in files.list_folder(self.spark, folder):
            if match := re.fullmatch(
                r"(?:diccionario_)?(.+?)(?:_\d{4,})*\.(csv|json)(?:\.gz)?",
                entry.name.lower(),
            ):
                name = re.sub(r"\W+", "_", match[1].replace("-", ""))
                yield match[2], MODULE_ALIASES.get(name, name), entry.path
            elif entry.is_folder:
                yield from self._walk(entry.path)

    @property
    def _rosters(self) -> dict[str, list[str]]:
        return {
            name: paths
            for name, paths in self._found["csv"].items()
            if name.upper() in study.ROSTERS
        }

    def _paths(self, name: str) -> list[str]:
        path_groups = {ROSTER_FILES: self._rosters, CODEBOOKS: self._found["json"]}
        if name in path_groups:
            return [path for paths in path_groups[name].values() for path in paths]
        return self._found["csv"].get(name, [])

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if name == ROSTER_FILES:
            return union_all(
                [self._read_roster(*roster) for roster in self._rosters.items()]
            )
        if name == CODEBOOKS:
            return union_all(
                [
                    self._read_codebook(module, json_paths[0])
                    for module, json_paths in self._found["json"].items()
                ]
            )
        if len(paths) > 1:
            raise ValueError(
                f"module {name} was delivered more than once: {', '.join(paths)}"
            )
        return read_csv(self.spark, paths[0])

    def _read_roster(self, name: str, paths: list[str]) -> DataFrame:
        return csv_files.read_folder(self.spark, *paths).withColumn(
            "roster", F.lit(name.upper())
        )

    def _read_codebook(self, module_name: str, path: str) -> DataFrame:
        text_df = self.spark.read.text(path, wholetext=True).toDF("json_text")
        return text_df.withColumns(
            {"module_name": F.lit(module_name), "file_path": F.lit(path)}
        )


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Open ``folder`` as a Parquet delivery if it has any Parquet tables, otherwise as a CSV delivery."""
    if not files.exists(spark, str(folder)):
        raise FileNotFoundError(f"there is no delivery at {folder}")
    has_parquet = files.glob_exists(spark, f"{str(folder).rstrip('/')}/*.parquet")
    return (ParquetDelivery if has_parquet else CsvDelivery)(spark, folder)
