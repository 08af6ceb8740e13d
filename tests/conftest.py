"""Session-scoped fixtures for Spark and test deliveries."""

from __future__ import annotations

import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallario import study
from tallario.session import open_session
from tests.support import TABLES, shared_delivery_path

# Synthetic blank and malformed values used to corrupt the test data.
BLANKS = (None, "", "\t", "\u00a0", "NA", "null")
MALFORMED_CELLS = (
    *BLANKS,
    "s/d",
    "13d",
    "inf",
    "1e999",
    "096",
    "99.0",
    "2.",
    "-0",
    " 1\u3000",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = open_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _corrupt_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    """Add duplicate rows, pad keys with unusual whitespace, inject malformed values and shuffle the result."""
    max_src_row = max(row["src_row"] for row in rows)
    rows = rows + [
        {**row, "src_row": max_src_row + offset}
        for offset, row in enumerate(rng.sample(rows, 25), 1)
    ]
    for row in rows:
        for column, value in row.items():
            if column in study.KEY_COLUMNS and value and rng.random() < 0.1:
                row[column] = "\ufeff" + value.replace(" ", "\u00a0\t") + "\n"
            elif column != "src_row" and rng.random() < 0.015:
                row[column] = rng.choice(MALFORMED_CELLS)
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="session")
def dirty_delivery(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest shared delivery with heavily corrupted modules."""
    folder = tmp_path_factory.mktemp("dirty")
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(Path(shared_delivery_path("sf0.001")) / f"{name}.parquet")
        if "src_row" in table.column_names:
            table = pa.Table.from_pylist(
                _corrupt_rows(table.to_pylist(), rng), table.schema
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
