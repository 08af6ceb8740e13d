"""Shared test helpers for comparing tables and writing small input datasets."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallario.functions.cells import BYTE_ORDER_MARK
from tallario.sources import files
from tallario.study import MODULES

TABLES = (
    *(module.name for module in MODULES),
    "roster_files",
    "codebooks",
    "scoring_requests",
    "holdout_cases",
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_after_writes(max_writes: int) -> AbstractContextManager:
    """Patch ``files.write_bytes`` to crash after writing ``max_writes`` small files, such as manifests."""
    original_write = files.write_bytes
    counter = count(1)

    def write_until_crash(*args) -> None:
        if (call_count := next(counter)) <= max_writes:
            original_write(*args)
        if call_count >= max_writes:
            raise SimulatedCrash

    return mock.patch.object(files, "write_bytes", write_until_crash)


def shared_delivery_path(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _cells_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    names = actual.column_names
    left, right = (
        zip(*(table[name].to_pylist() for name in names))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    ):
        diffs = {
            name: (a, b)
            for name, a, b in zip(names, actual_row, expected_row)
            if not _cells_equal(a, b, tolerance)
        }
        assert not diffs, f"{diffs} in {actual_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the area under the ROC curve from the ranks of the scores."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def discriminant_odds(x: np.ndarray, y: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Compute reference linear discriminant analysis (LDA) log odds for the query rows in ``asked``."""
    means = np.array([x[y == label].mean(axis=0) for label in (0, 1)])
    inv_covariance = np.linalg.pinv(
        (x - means[y]).T @ (x - means[y]) / (len(y) - 2), 1e-10
    )
    return (asked - means.mean(axis=0)) @ inv_covariance @ (
        means[1] - means[0]
    ) + np.log(y.mean() / (1 - y.mean()))


def bayes_odds(x: np.ndarray, y: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Compute reference Gaussian naive Bayes log odds for the query rows in ``asked``."""

    def joint_log_likelihood(x_class: np.ndarray) -> np.ndarray:
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        return (
            np.log(len(x_class))
            - ((asked - x_class.mean(axis=0)) ** 2 / variance + np.log(variance)).sum(
                axis=1
            )
            / 2
        )

    return joint_log_likelihood(x[y == 1]) - joint_log_likelihood(x[y == 0])


def write_delivery(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet delivery with the shared tables' schemas. Omitted columns are null and omitted tables are empty.

    ``src_row`` follows the input order, but rows are written in reverse so that nothing can rely on physical order.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        rows = [
            {"src_row": row_index, **row}
            for row_index, row in enumerate(tables.get(name, ()))
        ]
        schema = pq.read_schema(
            Path(shared_delivery_path("sf0.001")) / f"{name}.parquet"
        )
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv_tree(source: str, folder: Path) -> str:
    """Export the Parquet delivery in ``source`` as raw CSV and JSON files, as a statistics office would supply them."""
    file_contents = {}
    for module in MODULES:
        table = (
            pq.read_table(f"{source}/{module.name}.parquet")
            .sort_by("src_row")
            .drop_columns("src_row")
        )
        text = (
            table.to_pandas()
            .rename(columns=str.upper)
            .to_csv(index=False, lineterminator="\r\n")
        )
        file_contents[f"{module.level}/{module.name.upper()}_2024.csv"] = (
            BYTE_ORDER_MARK + text
        )
    for name, column in (("roster_files", "csv_text"), ("codebooks", "json_text")):
        file_rows = pq.read_table(f"{source}/{name}.parquet").drop_null().to_pylist()
        file_contents |= {row["file_path"]: row[column] for row in file_rows}
    for path, text in file_contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def make_child_tables(
    hhid: str, line: str = "2", index: str = "1", **overrides: str | None
) -> dict[str, list[dict]]:
    """Build one row in each of the six study modules for a complete child, applying ``overrides`` to the defaults."""
    caseid = f"{hhid}  {line}"
    defaults = {
        "rech0": {"hhid": hhid, "hv025": "1", "ubigeo": "150101"},
        "rech23": {"hhid": hhid, "hv201": "11", "hv205": "11", "hv270": "3"},
        "rec0111": {"caseid": caseid, "hhid": hhid, "v106": "2"},
        "rec42": {"caseid": caseid, "v438": "1520"},
        "rec41": {"caseid": caseid, "midx": index, "m19": "3200"},
        "rec44": {"caseid": caseid, "hwidx": index, "hw1": "24", "hw70": "-150"},
    }
    return {
        name: [{col: overrides.get(col, value) for col, value in row.items()}]
        for name, row in defaults.items()
    }


def concat_deliveries(*deliveries: Mapping[str, list[dict]]) -> dict[str, list[dict]]:
    """Concatenate partial deliveries table by table, preserving row order."""
    return {
        name: [row for tables in deliveries for row in tables.get(name, [])]
        for name in TABLES
    }
