"""Solve the cutting-stock problem for a length histogram using column generation (Gilmore and Gomory, 1961).

A pattern is a combination of lengths that fits in one sequence. The linear program chooses how often to use each
pattern to meet the demand for every length with the fewest sequences. Its size depends only on the sequence capacity,
not on the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

OPTIMALITY_GAP = 1e-3
PRICING_ROUNDS = 400
COLUMNS_PER_ROUND = 128
PIVOTS_PER_ROUND = 32
EPSILON = 1e-9

Pattern = tuple[int, ...]


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int, gap: float = OPTIMALITY_GAP
) -> dict[Pattern, int]:
    """Return patterns (lengths in descending order) and usage counts that cover the histogram exactly.

    The solution of the LP relaxation is rounded down, and the few remaining items are packed greedily.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan: Counter[Pattern] = Counter()

    def apply_pattern(counts: np.ndarray, max_usage: float) -> None:
        lengths = np.flatnonzero(counts)[::-1]
        usage = int(min(max_usage, (remaining[lengths] // counts[lengths]).min()))
        remaining[lengths] -= usage * counts[lengths]
        plan[tuple(np.repeat(lengths, counts[lengths]).tolist())] += usage

    for counts, usage in zip(*solve_relaxation(remaining.copy(), gap), strict=True):
        apply_pattern(counts, usage + 1e-3)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(remaining), np.inf)
    return dict(+plan)


def solve_relaxation(
    demand: np.ndarray, gap: float = OPTIMALITY_GAP
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns (rows of counts by length) and their fractional usage.

    ``demand[n]`` is the number of items of length n. Uses the revised simplex method, generating improving patterns
    from a knapsack problem over the dual prices. Stops within ``gap`` of a lower bound or after ``PRICING_ROUNDS``
    rounds; the solution is feasible at every step.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return np.zeros((0, capacity + 1), np.int64), np.zeros(0)
    # Perturb the demand slightly to break ties that could make the simplex method cycle.
    perturbed_demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-6, 1e-5, capacity + 1
    )
    patterns, usage = _build_initial_basis(perturbed_demand)
    basis_inv = np.linalg.inv(patterns[:, lengths].T)
    lower_bound = perturbed_demand @ np.arange(capacity + 1) / capacity

    for _ in range(PRICING_ROUNDS):
        duals = basis_inv.sum(axis=0)
        columns = _solve_pricing_problem(lengths, duals, capacity)
        lower_bound = max(lower_bound, usage.sum() / max(columns[0] @ duals, 1))
        if usage.sum() <= max(
            lower_bound * (1 + gap), np.ceil(lower_bound) if gap else 0
        ):
            break
        for row, column in _pivot(basis_inv, usage, duals, columns):
            patterns[row, lengths] = column
    return patterns, usage


def _build_greedy_pattern(remaining: np.ndarray) -> np.ndarray:
    """Fill one sequence with the longest remaining items that fit and return the counts by length."""
    counts = np.zeros(len(remaining), np.int64)
    free_space = len(remaining) - 1
    max_length = free_space
    while len(
        feasible_lengths := np.flatnonzero(remaining[: min(free_space, max_length) + 1])
    ):
        length = feasible_lengths[-1]
        counts[length] = min(free_space // length, np.ceil(remaining[length]))
        free_space = free_space - counts[length] * length
        max_length = length - 1
    return counts


def _build_initial_basis(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a triangular basis with one greedy pattern per length, using each until one of its lengths is exhausted."""
    remaining, patterns, usage = wanted.copy(), [], []
    while remaining.any():
        counts = _build_greedy_pattern(remaining)
        lengths = np.flatnonzero(counts)
        ratios = remaining[lengths] / counts[lengths]
        remaining[lengths] = np.maximum(
            remaining[lengths] - ratios.min() * counts[lengths], EPSILON
        )
        remaining[lengths[ratios.argmin()]] = 0
        patterns.append(counts)
        usage.append(ratios.min())
    return np.array(patterns), np.array(usage)


def _solve_pricing_problem(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the patterns with the highest total dual price, in descending order.

    A single knapsack pass over all capacities gives the best pattern containing each length.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for space, num_feasible in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    ):
        if num_feasible:
            values = best_value[space - lengths[:num_feasible]] + duals[:num_feasible]
            best_item = values.argmax()
            if values[best_item] > 0:
                best_value[space], last_item[space] = values[best_item], best_item
    selected = np.argsort(-(duals + best_value[capacity - lengths]), kind="stable")[
        :COLUMNS_PER_ROUND
    ]
    rows = np.arange(len(selected))
    free_space = capacity - lengths[selected]
    columns = np.zeros((len(selected), len(lengths)))
    columns[rows, selected] = 1
    while (active := last_item[free_space] >= 0).any():
        rows = rows[active]
        free_space = free_space[active]
        columns[rows, last_item[free_space]] += 1
        free_space = free_space - lengths[last_item[free_space]]
    return columns


def _pivot(
    basis_inv: np.ndarray, usage: np.ndarray, duals: np.ndarray, columns: np.ndarray
) -> list[tuple]:
    """Pivot improving columns into the basis and return a ``(row, column)`` pair for each pivot.

    Updates ``basis_inv``, ``usage`` and ``duals`` in place. Each pivot is a rank-one update of the basis inverse;
    the updates are accumulated and applied in one matrix multiplication.
    """
    left_factors, right_factors = np.zeros((2, PIVOTS_PER_ROUND, len(usage)))
    pivots = []
    for i in range(PIVOTS_PER_ROUND):
        column = columns[np.argmax(columns @ duals)]
        gain = column @ duals - 1
        nz = np.flatnonzero(column)
        if gain <= EPSILON:
            break
        direction = (
            basis_inv[:, nz] @ column[nz]
            + (right_factors[:i, nz] @ column[nz]) @ left_factors[:i]
        )
        eligible_rows = np.flatnonzero(direction > 1e-7)
        leaving = eligible_rows[
            np.argmin(usage[eligible_rows] / direction[eligible_rows])
        ]
        right_factors[i] = (
            basis_inv[leaving] + left_factors[:i, leaving] @ right_factors[:i]
        ) / direction[leaving]
        left_factors[i] = (np.arange(len(usage)) == leaving) - direction
        np.maximum(
            usage + left_factors[i] * (usage[leaving] / direction[leaving]),
            0,
            out=usage,
        )
        duals -= gain * right_factors[i]
        pivots.append((leaving, column))
    basis_inv += left_factors.T @ right_factors
    return pivots
