"""Non-negative positive-unlabelled (PU) learning of a linear classifier (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Unlabelled rows are a mixture in which a known fraction, the class prior, is positive. The negative risk can therefore
be estimated as the loss on unlabelled rows minus the prior times the loss on positives, both scored as negatives.
Overfitting the positives drives this estimate below zero, which is impossible for a true risk. When that happens, the
optimiser takes a gradient ascent step on the negative risk instead.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUM_STEPS = 400
LEARNING_RATE = 0.2
WEIGHT_DECAY = 5e-5


class CooMatrix(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format, with entries sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> CooMatrix:
        """Build a matrix from the list columns produced by ``to_arrow``."""
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
        )
        return cls(
            len(table),
            rows,
            *(
                pc.list_flatten(table[name]).to_numpy()
                for name in ("columns", "values")
            ),
        )

    def to_arrow(self) -> dict[str, pa.ListArray]:
        """Return each row's ``columns`` and ``values`` as Arrow list arrays."""
        offsets = np.searchsorted(self.rows, np.arange(self.count + 1)).astype(np.int32)
        return {
            "columns": pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.values.astype(np.float32)),
        }

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights[:-1]`` plus the bias, ``weights[-1]``."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + weights[-1]
        )

    def gradient(self, slopes: np.ndarray, width: int) -> np.ndarray:
        """Return the gradient of the mean loss, given each row's loss derivative with respect to its margin."""
        return (
            np.append(
                np.bincount(self.columns, self.values * slopes[self.rows], width),
                slopes.sum(),
            )
            / self.count
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_nonnegative_pu(
    positives: CooMatrix, unlabelled: CooMatrix, prior: float, width: int
) -> np.ndarray:
    """Fit ``width`` weights and a bias with Adam, minimising the non-negative PU risk under the sigmoid loss.

    Every feature is evidence for the positive class, so feature weights are clipped to be non-negative.
    """
    weights, first_moment, second_moment = np.zeros((3, width + 1))
    weights[-1] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    for step in range(1, NUM_STEPS + 1):
        positive_probs = sigmoid(positives.margins(weights))
        unlabelled_probs = sigmoid(unlabelled.margins(weights))
        positive_grad = prior * positives.gradient(
            positive_probs * (1 - positive_probs), width
        )
        negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
        negative_risk_grad = (
            unlabelled.gradient(unlabelled_probs * (1 - unlabelled_probs), width)
            - positive_grad
        )
        gradient = (
            negative_risk_grad - positive_grad
            if negative_risk >= 0
            else -negative_risk_grad
        )
        gradient[:-1] += prior * WEIGHT_DECAY * weights[:-1]

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            LEARNING_RATE
            * (1 - step / NUM_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
        weights[:-1] = weights[:-1].clip(0)
    return weights
