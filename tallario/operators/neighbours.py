"""A nearest-neighbour join that avoids a cross join of queries and points.

Points are partitioned into cells by a k-d tree fitted on a bounded sample. A query first probes its home cell,
whose k-th nearest point gives an upper bound on the distance to its true neighbours. It then probes only the cells
whose bounding boxes lie within that radius, about three on the study's data. Both passes shuffle by cell. A cell
with too many points or queries is split into blocks, so that a task compares two blocks of bounded size.

The top-level tree has a bounded number of cells. Oversized cells are recursively split by subtrees, which are stored
in DataFrames, so cell size and per-query cost stay bounded as the number of points grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallario.functions.arithmetic import random_fraction, total
from tallario.functions.vectors import FEATURES, vectors_to_matrix, map_matrix
from tallario.operators.joins import broadcast_if_small
from tallario.operators.ranking import top_n_per_group
from tallario.workspace import MAX_TASKS, materialize

# Distances within this tolerance of the k-th smallest count as ties.
TIE_TOLERANCE = 1e-9

POINTS_PER_CELL = 2_048
CELLS_PER_TREE = 1_024
CELL_SKEW_FACTOR = 4
SAMPLE_PER_CELL = 32
ROWS_PER_BLOCK = 16_384
DISTANCES_PER_BATCH = 1 << 18
# Queries with equal savings from probe pruning are hashed into this many buckets, each pruned as a unit.
LOTS = 16

# Weight that favours splits across empty space. Few searches cross the gap between an indicator's 0 and 1.
GAP_PREFERENCE = 20

BlockComparator = Callable[[pa.Table, pa.Table], list]


class _NeighbourPairs(NamedTuple):
    """Parallel arrays of query indices, nearby points or cells, and the distances between them."""

    query: np.ndarray
    target: np.ndarray
    distance: np.ndarray

    @classmethod
    def joined(cls, parts: list[tuple]) -> _NeighbourPairs:
        return cls(*map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class _KdTree:
    """An array-backed k-d tree. A node's children are ``left`` and ``left + 1``; a leaf (cell) points to itself."""

    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_leaf_size: int, min_leaf_size: int) -> _KdTree:
        """Recursively split the sample at the mean of a high-variance dimension, subject to the leaf size limits."""
        nodes, pending = [], [sample]
        while len(nodes) < len(pending):
            node_id = len(nodes)
            points, pending[node_id] = pending[node_id], None
            mean = points.mean(axis=0)
            above = points > mean
            valid_dims = np.flatnonzero(
                np.minimum(above.sum(axis=0), (~above).sum(axis=0)) >= min_leaf_size
            )
            if len(points) <= max_leaf_size or not valid_dims.size:
                nodes.append((0, np.inf, node_id))
                continue
            gap = points.min(axis=0, where=above, initial=np.inf) - points.max(
                axis=0, where=~above, initial=-np.inf
            )
            dim = valid_dims[
                np.argmax(
                    points.var(axis=0)[valid_dims]
                    * (1 + GAP_PREFERENCE * gap[valid_dims] ** 2)
                )
            ]
            nodes.append((dim, mean[dim], len(pending)))
            pending += [points[~above[:, dim]], points[above[:, dim]]]
        return cls(*map(np.array, zip(*nodes)))

    def home(self) -> Column:
        """Return the id of the cell that contains each row's feature vector."""
        return (
            map_matrix(self.descend, "bigint")
            if len(self.left) > 1
            else F.lit(0).cast("bigint")
        )

    def descend(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        while (self.left[node] != node).any():
            node = self.left[node] + (x[rows, self.slot[node]] > self.cut[node])
        return node

    def enclose(self, cell_boxes: Mapping[int, np.ndarray]) -> np.ndarray:
        """Compute every node's bounding box (min and max corners) bottom-up from the cells' boxes."""
        boxes = dict(cell_boxes)
        for node in reversed(range(len(self.left))):
            if node not in boxes:
                corners = np.vstack(
                    [boxes[self.left[node]], boxes[self.left[node] + 1]]
                )
                boxes[node] = np.array([corners.min(axis=0), corners.max(axis=0)])
        return np.array([boxes[node] for node in range(len(self.left))])

    def within(
        self, boxes: np.ndarray, x: np.ndarray, radius: np.ndarray
    ) -> _NeighbourPairs:
        """Find the cells whose bounding boxes are within each vector's ``radius``."""
        matches, stack = [], [(0, np.arange(len(x)))]
        while stack:
            node, rows = stack.pop()
            distance = np.linalg.norm(x[rows] - np.clip(x[rows], *boxes[node]), axis=1)
            in_radius = distance <= radius[rows]
            if self.left[node] == node:
                matches.append(
                    (
                        rows[in_radius],
                        np.full(in_radius.sum(), node),
                        distance[in_radius],
                    )
                )
            elif in_radius.any():
                stack += [
                    (self.left[node], rows[in_radius]),
                    (self.left[node] + 1, rows[in_radius]),
                ]
        return _NeighbourPairs.joined(matches)


def _find_nearest_in_block(
    visitors: pa.Table, block: pa.Table, k: int
) -> _NeighbourPairs:
    """Find the k nearest points in a block within each query's radius, including ties."""
    x = vectors_to_matrix(visitors[FEATURES])
    radius = visitors["radius"].to_numpy()
    points = vectors_to_matrix(block["point"].combine_chunks().field(FEATURES))

    # The matrix product is fast but loses precision, so select candidates with a tolerance and recompute distances.
    sq_norms = (points**2).sum(axis=1)
    scaled_points = -2 * points.T
    batch_size = max(1, DISTANCES_PER_BATCH // len(points))
    matches = []
    for start in range(0, len(x), batch_size):
        batch = x[start : start + batch_size]
        sq_radius = radius[start : start + batch_size] ** 2
        query_sq_norms = (batch**2).sum(axis=1)
        tolerance = 10 * TIE_TOLERANCE * (1 + query_sq_norms + sq_norms.max())
        scores = batch @ scaled_points
        scores += sq_norms
        is_candidate = scores <= (sq_radius - query_sq_norms + tolerance)[:, None]
        rows_over_k = np.flatnonzero(is_candidate.sum(axis=1) > k)
        if rows_over_k.size:
            kth_score = np.partition(scores[rows_over_k], k - 1, axis=1)[:, k - 1]
            is_candidate[rows_over_k] = (
                scores[rows_over_k] <= (kth_score + tolerance[rows_over_k])[:, None]
            )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(points))
        matches.append(
            (
                start + rows,
                columns,
                np.linalg.norm(batch[rows] - points[columns], axis=1),
            )
        )
    return _NeighbourPairs.joined(matches)


class _CellRows(NamedTuple):
    """Rows keyed by ``cell``. ``divided`` lists the multi-block cells, whose rows are hashed by ``identity``."""

    rows: DataFrame
    identity: str
    tasks: int = 1
    divided: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, id_col: str, rows_per_block: int) -> _CellRows:
        block_counts = rows.groupBy("cell").agg(
            (F.count("*") / rows_per_block).alias("blocks")
        )
        num_cells, total_blocks, max_blocks = block_counts.agg(
            F.count("*"), total("blocks"), F.max("blocks")
        ).first()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(parallelism, num_cells), min(math.ceil(total_blocks), MAX_TASKS), 1
        )
        skewed = block_counts.where("blocks > 1").select(
            "cell", F.ceil("blocks").cast("int")
        )
        return cls(
            rows,
            id_col,
            num_partitions,
            broadcast_if_small(skewed) if num_cells and max_blocks > 1 else None,
        )

    def with_blocks(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add this side's block count for each row's cell as ``output_col``."""
        if self.divided is None:
            return rows.withColumn(output_col, F.lit(1))
        return rows.join(self.divided.toDF("cell", output_col), "cell", "left").fillna(
            1, output_col
        )

    def meet(
        self,
        other: _CellRows,
        compare: BlockComparator,
        schema: StructType,
        whole_cell: bool = True,
    ) -> DataFrame:
        """Cogroup by cell and ``compare`` each row with all blocks of ``other``, or just one if not ``whole_cell``."""

        def explode_blocks(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        def assign_block(count_col: str, id_col: str) -> Column:
            return F.pmod(F.hash(id_col, "cell", F.lit(count_col)), count_col)

        left, right = (
            other.with_blocks(self.with_blocks(side.rows, "block"), "host_block")
            for side in (self, other)
        )
        left = left.withColumn("block", assign_block("block", self.identity))
        left = left.withColumn(
            "host_block",
            (
                explode_blocks("host_block")
                if whole_cell
                else assign_block("host_block", self.identity)
            ),
        )
        right = right.withColumn(
            "host_block", assign_block("host_block", other.identity)
        ).withColumn("block", explode_blocks("block"))
        empty = to_arrow_schema(schema).empty_table()

        def compare_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
            return (
                pa.table(compare(left_block, right_block), schema.names)
                if left_block.num_rows and right_block.num_rows
                else empty
            )

        group_keys = ["cell", "block", "host_block"]
        num_partitions = max(self.tasks, other.tasks)
        left, right = (
            side.repartition(num_partitions, *group_keys).groupBy(group_keys)
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(compare_blocks, schema)


def _compute_cell_bounds(indexed: DataFrame, width: int, *group_keys: str) -> DataFrame:
    """Compute each cell's point count ``n`` and the ``low`` and ``high`` corners of its bounding box."""
    coords = [f"point.{FEATURES}[{dim}]" for dim in range(width)]
    low, high = (
        F.expr(f"array({', '.join(f'{agg_fn}({coord})' for coord in coords)})")
        for agg_fn in ("min", "max")
    )
    return indexed.groupBy(*group_keys).agg(
        F.count("*").alias("n"), low.alias("low"), high.alias("high")
    )


@dataclass(frozen=True)
class _IndexConfig:
    """Settings for the index granularity, which does not affect the result of an exact search."""

    k: int
    points_per_cell: int
    cells_per_tree: int
    rows_per_block: int

    @property
    def sampled_per_cell(self) -> int:
        return max(SAMPLE_PER_CELL, 4 * self.k)

    def is_sampled(self, rows: Column, level: int, id_col: str) -> Column:
        """Return a predicate that selects the sample for fitting a tree over ``rows`` points."""
        sample_size = self.sampled_per_cell * F.least(
            F.ceil(rows / self.points_per_cell), F.lit(self.cells_per_tree)
        )
        return random_fraction(level, "cells", id_col) < sample_size / rows

    def fit(self, sample: pa.Table) -> _KdTree:
        return _KdTree.fit(
            np.unique(vectors_to_matrix(sample[FEATURES]), axis=0),
            2 * self.sampled_per_cell,
            self.k,
        )

    def subdivide(
        self, indexed: DataFrame, sizes: DataFrame, level: int
    ) -> DataFrame | None:
        """Return the points of oversized cells with their subcell id in ``part``, or None if no cell can be split."""

        def fit_tree(sample: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "cell": sample["cell"][:1],
                    **{name: [x] for name, x in vars(self.fit(sample)).items()},
                }
            )

        def assign_subcells(points: pa.Table, tree_table: pa.Table) -> list:
            tree = _KdTree(
                *(
                    tree_table[name][0].values.to_numpy()
                    for name in ("slot", "cut", "left")
                )
            )
            nodes = tree.descend(
                vectors_to_matrix(points["point"].combine_chunks().field(FEATURES))
            )
            return [points["cell"], points["point"], nodes]

        skewed = indexed.join(
            broadcast_if_small(
                sizes.where(F.col("n") > CELL_SKEW_FACTOR * self.points_per_cell)
            ),
            "cell",
        )
        sample_df = skewed.where(self.is_sampled(F.col("n"), level, "point.id")).select(
            "cell", f"point.{FEATURES}"
        )
        schema = "cell long, slot array<long>, cut array<double>, left array<long>"
        trees = materialize(
            sample_df.groupBy("cell")
            .applyInArrow(fit_tree, schema)
            .where("size(left) > 1")
        )
        if trees.isEmpty():
            return None
        schema = StructType(indexed.schema.fields[:]).add("node", "long")
        reassigned = _CellRows.of(skewed, "point.id", self.rows_per_block).meet(
            _CellRows(trees, "cell"), assign_subcells, schema
        )
        return materialize(
            reassigned.select("cell", F.xxhash64("cell", "node").alias("part"), "point")
        )


@dataclass(frozen=True)
class _SpatialIndex:
    """Points keyed by leaf cell, the top-level tree with its bounding boxes, and the subcell boxes of each level."""

    points: _CellRows
    cells: _KdTree
    boxes: np.ndarray
    levels: Sequence[DataFrame]
    rows_per_block: int

    @classmethod
    def build(cls, points: DataFrame, rows: int, config: _IndexConfig) -> _SpatialIndex:
        sample = (
            points.where(config.is_sampled(F.lit(rows), 0, "id"))
            .select(FEATURES)
            .toArrow()
        )
        tree = config.fit(sample)
        width = len(sample[FEATURES][0])
        indexed = materialize(
            points.select(
                tree.home().alias("cell"), F.struct(*points.columns).alias("point")
            )
        )
        cell_bounds = _compute_cell_bounds(indexed, width, "cell").collect()
        boxes = tree.enclose(
            {bounds.cell: np.array([bounds.low, bounds.high]) for bounds in cell_bounds}
        )

        levels = []
        sizes = _compute_cell_bounds(indexed, width, "cell").select("cell", "n")
        is_skewed = any(
            bounds.n > CELL_SKEW_FACTOR * config.points_per_cell
            for bounds in cell_bounds
        )
        while (
            is_skewed
            and (reassigned := config.subdivide(indexed, sizes, len(levels) + 1))
            is not None
        ):
            levels.append(
                materialize(_compute_cell_bounds(reassigned, width, "cell", "part"))
            )
            unchanged = indexed.join(
                broadcast_if_small(levels[-1].select("cell").distinct()),
                "cell",
                "left_anti",
            )
            indexed = materialize(unchanged.union(reassigned.drop("cell")))
            sizes = levels[-1].selectExpr("part AS cell", "n")
        return cls(
            _CellRows.of(indexed, "point.id", config.rows_per_block),
            tree,
            boxes,
            levels,
            config.rows_per_block,
        )

    def visit(
        self,
        visits: DataFrame,
        compare: BlockComparator,
        schema: StructType,
        whole_cell: bool,
    ) -> DataFrame:
        """Run ``compare`` on the blocks of queries and points in each probed cell."""
        return _CellRows.of(visits, "query", self.rows_per_block).meet(
            self.points, compare, schema, whole_cell
        )

    def lead_down(
        self,
        visits: DataFrame,
        select_fn: Callable[[pa.Table, np.ndarray, np.ndarray], dict],
    ) -> DataFrame:
        """Route probes to subcells level by level. ``select_fn`` receives the queries, subcell ids and distances."""
        columns = visits.columns

        def select_subcells(visitors: pa.Table, parts: pa.Table) -> list:
            low = vectors_to_matrix(parts["low"])
            high = vectors_to_matrix(parts["high"])
            batch_size = max(1, DISTANCES_PER_BATCH // low.size)
            selected = []
            for batch in (
                visitors[start : start + batch_size]
                for start in range(0, len(visitors), batch_size)
            ):
                x = vectors_to_matrix(batch[FEATURES])[:, None]
                distances = np.linalg.norm(x - x.clip(low, high), axis=2)
                selected.append(
                    pa.table(select_fn(batch, parts["part"].to_numpy(), distances))
                )
            return pa.concat_tables(selected).select(columns).columns

        for level in self.levels:
            probes_by_cell = _CellRows.of(visits, "query", self.rows_per_block)
            subcell_probes = probes_by_cell.meet(
                _CellRows(level, "cell"), select_subcells, visits.schema
            )
            leaf_probes = visits.join(
                broadcast_if_small(level.select("cell").distinct()), "cell", "left_anti"
            )
            visits = materialize(subcell_probes.unionByName(leaf_probes))
        return visits


def _find_nearest_subcell(
    visitors: pa.Table, parts: np.ndarray, distances: np.ndarray
) -> dict:
    """Assign each query to its nearest subcell, and cap its ``border`` at the distance to the second nearest."""
    border = np.minimum(
        visitors["border"].to_numpy(), np.partition(distances, 1, axis=1)[:, 1]
    )
    nearest = parts[distances.argmin(axis=1)]
    return {
        **dict(zip(visitors.column_names, visitors.columns)),
        "cell": nearest,
        "border": border,
    }


def _find_subcells_in_radius(
    visitors: pa.Table, parts: np.ndarray, distances: np.ndarray
) -> dict:
    """Emit one probe per subcell within each query's radius, excluding its ``home`` cell, which is always probed."""
    radius, home = (visitors[name].to_numpy()[:, None] for name in ("radius", "home"))
    query_idx, subcell_idx = np.nonzero((distances <= radius) & (parts != home))
    return {
        **dict(zip(visitors.column_names, visitors.take(query_idx).columns)),
        "cell": parts[subcell_idx],
    }


def _count_uncertain_neighbours(
    home_matches: _NeighbourPairs,
    extra_probes: _NeighbourPairs,
    num_queries: int,
    k: int,
) -> np.ndarray:
    """Count how many of each query's neighbours may be wrong if only its home cell is probed.

    A match in the home cell is guaranteed to be a true neighbour if no other cell's bounding box is closer.
    """
    border = np.full(num_queries, np.inf)
    np.minimum.at(border, extra_probes.query, extra_probes.distance)
    num_certain = np.bincount(
        home_matches.query,
        home_matches.distance <= border[home_matches.query],
        num_queries,
    )
    return np.maximum(k - num_certain, 1).astype(np.int64)


def _prune_probes(visits: DataFrame, k: int, recall: float) -> DataFrame:
    """Drop non-home probes, highest savings first, while at most ``1 - recall`` of all result rows may be wrong."""
    bucket_expr = (
        f"(doubtful * 64 + least(trips, 63)) * {LOTS} + pmod(hash(query), {LOTS})"
    )
    buckets = visits.where("cell = home").groupBy(F.expr(bucket_expr).alias("lot"))
    sums = [F.sum(name).alias(name) for name in ("trips", "doubtful")]
    buckets = buckets.agg(F.count("*").alias("queries"), *sums).collect()
    error_budget = (1 - recall) * k * sum(row.queries for row in buckets)
    pruned_buckets = [-1]
    for row in sorted(buckets, key=lambda row: (-row.trips / row.doubtful, row.lot)):
        if row.trips and row.doubtful <= error_budget:
            error_budget -= row.doubtful
            pruned_buckets.append(row.lot)
    return visits.where(
        f"cell = home OR {bucket_expr} NOT IN ({', '.join(map(str, pruned_buckets))})"
    )


def _plan_probes(
    queries: DataFrame, index: _SpatialIndex, k: int, recall: float
) -> DataFrame:
    """Return one row per query and ``cell`` to probe, with ``radius`` as an upper bound on the neighbour distance."""
    tree, boxes = index.cells, index.boxes
    home_probes = queries.select(
        "query", FEATURES, F.lit(math.inf).alias("radius"), tree.home().alias("cell")
    )
    if len(tree.left) == 1 and not index.levels:
        return home_probes
    home_probes = home_probes.withColumns(
        {"first_cell": F.col("cell"), "border": F.lit(math.inf)}
    )
    home_probes = index.lead_down(materialize(home_probes), _find_nearest_subcell)

    def expand_probes(visitors: pa.Table, block: pa.Table) -> list:
        query_idx = np.arange(visitors.num_rows)
        has_k_points = block.num_rows >= k
        home, first_cell, border = (
            visitors[name].to_numpy() for name in ("cell", "first_cell", "border")
        )
        home_matches = _find_nearest_in_block(visitors, block, k)
        radius = np.full(len(query_idx), 0.0 if has_k_points else np.inf)
        np.maximum.at(
            radius, home_matches.query, home_matches.distance + 2 * TIE_TOLERANCE
        )

        # The other subcells of a query's top-level cell must also be probed if its radius reaches ``border``.
        nearby_cells = tree.within(boxes, vectors_to_matrix(visitors[FEATURES]), radius)
        in_radius = np.isfinite(border) & (border <= radius)
        other_cells = tuple(
            column[nearby_cells.target != first_cell[nearby_cells.query]]
            for column in nearby_cells
        )
        extra_probes = _NeighbourPairs.joined(
            [
                other_cells,
                (query_idx[in_radius], first_cell[in_radius], border[in_radius]),
            ]
        )
        rows = np.r_[query_idx, extra_probes.query]
        cell = np.r_[home, extra_probes.target]
        # A query's probes cannot be pruned if its home block has fewer than k points.
        num_prunable = np.bincount(extra_probes.query, None, len(home)) * has_k_points
        num_uncertain = _count_uncertain_neighbours(
            home_matches, extra_probes, len(home), k
        )
        query_stats = (
            column[rows] for column in (radius, home, num_prunable, num_uncertain)
        )
        return [
            visitors["query"].take(rows),
            visitors[FEATURES].take(rows),
            cell,
            *query_stats,
        ]

    extra_columns = [f"0L AS {name}" for name in ("home", "trips", "doubtful")]
    schema = home_probes.selectExpr(
        "query", FEATURES, "cell", "radius", *extra_columns
    ).schema
    probes = materialize(
        index.visit(home_probes, expand_probes, schema, whole_cell=False)
    )
    return index.lead_down(
        _prune_probes(probes, k, recall) if recall < 1 else probes,
        _find_subcells_in_radius,
    )


def _candidates(visits: DataFrame, index: _SpatialIndex, k: int) -> DataFrame:
    def search_block(visitors: pa.Table, block: pa.Table) -> list:
        matches = _find_nearest_in_block(visitors, block, k)
        return [
            visitors["query"].take(matches.query),
            block["point"].take(matches.target),
            matches.distance,
        ]

    schema = StructType(
        [visits.schema["query"], index.points.rows.schema["point"]]
    ).add("distance", "double")
    return index.visit(visits, search_block, schema, whole_cell=True)


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    recall: float = 1.0,
    points_per_cell: int = POINTS_PER_CELL,
    rows_per_block: int = ROWS_PER_BLOCK,
    cells_per_tree: int = CELLS_PER_TREE,
) -> DataFrame:
    """Return the ``k`` nearest points to each query by Euclidean distance, as ``(query, point, distance)`` rows.

    ``queries`` has a unique ``query`` and ``features``. ``points`` has a unique ``id``, ``features`` and any other
    columns, all of which are returned in the ``point`` struct. Ties at the k-th distance are broken by lowest id.

    The result is exact unless ``recall`` is below 1, in which case the most expensive queries search only their
    home cell. For any input, at least that fraction of the returned rows are true neighbours.
    """
    # Only the first k of any identical vectors can be selected, so drop the remaining duplicates.
    dedup_keys = [F.xxhash64(FEATURES), FEATURES]
    points = materialize(
        top_n_per_group(points, dedup_keys, ["id"], k, rank="_copy").drop("_copy")
    )
    if not (num_points := points.count()):
        schema = (
            StructType([queries.schema["query"]])
            .add("point", points.schema)
            .add("distance", "double")
        )
        return queries.sparkSession.createDataFrame([], schema)

    index = _SpatialIndex.build(
        points,
        num_points,
        _IndexConfig(k, points_per_cell, cells_per_tree, rows_per_block),
    )
    candidates = _candidates(_plan_probes(queries, index, k, recall), index, k)
    window = Window.partitionBy("query").orderBy("distance")
    kth_distance = F.nth_value("distance", k).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    delta = F.col("distance") - kth_distance
    scored = candidates.withColumn(
        "_lead", F.when(F.abs(delta) > TIE_TOLERANCE, delta).otherwise(0.0)
    )
    return top_n_per_group(scored, ["query"], ["_lead", "point.id"], k).select(
        "query", "point", "distance"
    )
