"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallario.workspace import literal_table
from tests.support import shared_delivery_path

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
CLASHING_NAMES = (
    "count size salt row rest digit keep_id kept fingerprint component_id dropped_id words ids length start rank "
    "vector block shard score confirmed draw line lines spans host paths part kind col pos"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CLASHING_NAMES, "odd.name"]
            if name not in df.columns
        }
    )


def read_shared_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(
        Path(shared_delivery_path(scale)) / f"{table}.parquet"
    ).to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))


def prose(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = parents[edge[0]] = parents[edge[1]] = min_root
    return {node: find_root(node) for node in parents}
