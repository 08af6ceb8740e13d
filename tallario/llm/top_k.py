"""Exact maximum inner product search using tiled matrix multiplication and tree aggregation of top-k lists."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTISATION_SCALE = 1024
BLOCK_QUERIES = 4_096
SHARD_ROWS = 16_384
FAN_IN = 32
SCORES_PER_BATCH = 1 << 21
MAX_SCORE = 2**63 - 1


def quantise(vectors: DataFrame, scale: int = QUANTISATION_SCALE) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each component of ``embedding``.

    Rows are dropped if the id or embedding is null, or if the embedding contains a null, NaN or infinity.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        "vec_id", F.transform(components, lambda x: F.floor(x * scale)).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_queries: int = BLOCK_QUERIES,
    shard_rows: int = SHARD_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantise``; other columns are ignored.
    Ties go to the smaller id. Shorter vectors are zero-padded, and scores are clamped to 64 bits. Rows are
    deduplicated by id, keeping the maximum vector. The result is empty if either input is empty.

    Each tile multiplies about ``block_queries`` queries by about ``shard_rows`` rows and keeps ``k`` scores per query.
    Each query's top-k lists are then merged ``fan_in`` at a time. These three parameters only affect performance.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_shards = max(
        corpus.sparkSession.sparkContext.defaultParallelism,
        math.ceil(corpus.count() / shard_rows),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_own_id)

    query_side = _replicate_to_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    corpus_side = _replicate_to_tiles(
        corpus, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    tiles = query_side.cogroup(corpus_side).applyInArrow(
        search, "query_id long, node long, cost array<long>, vec_id array<long>"
    )
    candidates = tiles.select(
        "query_id", "node", F.arrays_zip("cost", "vec_id").alias("best")
    )
    while True:
        parent = F.expr(f"node div {fan_in}").alias("node")
        candidates = candidates.groupBy("query_id", parent).agg(
            _merge_top_k(F.col("best"), k).alias("best")
        )
        num_shards = math.ceil(num_shards / fan_in)
        if num_shards == 1:
            break
    return candidates.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (-F.col("col.cost")).alias("score"),
    )


def _merge_top_k(candidates: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.flatten(F.collect_list(candidates))), 1, k)


def _replicate_to_tiles(
    vectors: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
) -> DataFrame:
    """Deduplicate vectors by id, hash them into buckets, and replicate each for every bucket of the other side."""
    by_id = vectors.dropna(subset=["vec_id", "vector"]).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.max("vector").cast("array<long>").alias("vector")).select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(buckets)).alias(bucket_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(replicas - 1))).alias(
            replica_col
        ),
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` shard rows, unsorted. ``cost`` is the negated score, so the best sort first."""
    list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "node": pa.int64(),
            "cost": list_type,
            "vec_id": list_type,
        }
    )
    if not len(block) or not len(shard):
        return schema.empty_table()
    shard = shard.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(side["vector"])).as_py() for side in (block, shard)
    )
    queries, corpus = _to_exact_matrices(block["vector"], shard["vector"], dim)
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()

    results = []
    batch_size = max(1, SCORES_PER_BATCH // len(corpus))
    for start in range(0, len(queries), batch_size):
        ids = query_ids[start : start + batch_size]
        scores = queries[start : start + batch_size] @ corpus.T
        scores = (
            scores.clip(-MAX_SCORE, MAX_SCORE) if scores.dtype == object else scores
        ).astype(np.int64)
        if skip_own_id:
            scores[ids[:, None] == corpus_ids] = -MAX_SCORE - 1
        is_top = _mark_top_k(scores, min(k, len(corpus))) & (scores >= -MAX_SCORE)
        offsets = pa.array(np.append(0, np.cumsum(is_top.sum(axis=1))), pa.int32())
        arrays = [
            pa.ListArray.from_arrays(offsets, x)
            for x in (-scores[is_top], corpus_ids[np.nonzero(is_top)[1]])
        ]
        results.append(
            pa.table(
                [ids, np.full(len(ids), shard["shard"][0].as_py()), *arrays],
                schema=schema,
            )
        )
    return pa.concat_tables(results)


def _to_exact_matrices(
    queries: pa.ChunkedArray, corpus: pa.ChunkedArray, dim: int
) -> list[np.ndarray]:
    """Convert both sides to matrices of the fastest dtype in which inner products cannot round or overflow."""
    matrices, score_bound = [], dim
    for vectors in (queries, corpus):
        matrix = np.zeros((len(vectors), dim), np.int64)
        has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
        matrix[has_value] = pc.list_flatten(vectors).fill_null(0).to_numpy()
        score_bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    dtype = (
        np.float64
        if score_bound <= 2**53
        else np.int64 if score_bound <= MAX_SCORE else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _mark_top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties at the cutoff go to the lowest index."""
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    return is_above | is_tied & (
        np.cumsum(is_tied, axis=1, dtype=np.int32)
        <= k - is_above.sum(axis=1, keepdims=True)
    )
