"""A small multilayer perceptron with ReLU activations and early stopping, neither of which MLlib's version supports.

Training uses iterative parameter mixing: in each epoch, every shard trains a local copy from the shared weights,
and Spark averages the copies (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tallario.functions.vectors import map_matrix
from tallario.models.base import Model, log_loss, sigmoid
from tallario.models.training_set import Shard, TrainingSet
from tallario.study import SEED

VALIDATION_SAMPLE_INTERVAL = 10
# Decay rates of Adam's first and second moment estimates (Kingma and Ba, 2015).
GRADIENT_DECAY, SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class NetworkModel(Model):
    """An MLP with layer sizes ``widths``. ``weights`` concatenates the flattened matrices, each with its biases last."""

    widths: Sequence[int]
    weights: np.ndarray

    def _layers(self) -> list[np.ndarray]:
        shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(self.widths)]
        parts = np.split(
            self.weights, np.cumsum([rows * columns for rows, columns in shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def _activations(self, x: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, output_layer = self._layers()
        activations = [x]
        for layer in hidden_layers:
            activations.append(
                np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0.0)
            )
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Run a forward pass and return the log odds for each row."""
        return self._activations(x)[-1][:, 0]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss with respect to ``weights``."""
        *activations, logits = self._activations(x)
        delta = (sigmoid(logits) - y[:, None]) / len(y)
        gradients = []
        for layer, activation in zip(reversed(self._layers()), reversed(activations)):
            gradients += [delta.sum(axis=0), (activation.T @ delta).ravel()]
            delta = (delta @ layer[:-1].T) * (activation > 0)
        return np.concatenate(gradients[::-1])

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "probability", map_matrix(lambda x: sigmoid(self.log_odds(x)), "double")
        )


@dataclass(frozen=True)
class Network:
    """An MLP trained on unweighted log loss until a 10% validation split has not improved for ``patience`` epochs."""

    hidden: Sequence[int] = (50, 25)
    max_passes: int = 500
    patience: int = 10
    least_gain: float = 1e-4
    batch_rows: int = 64
    step_size: float = 2e-3
    weight_decay: float = 1e-4
    seed: int = SEED

    def fit(self, train_set: TrainingSet) -> NetworkModel:
        model = best_model = self._untrained(train_set)
        best_loss, best_epoch = np.inf, 0
        for epoch in range(self.max_passes):
            sums = train_set.total(partial(self._train_shard, model, epoch))
            (val_loss, num_val, num_train), weighted_sum = sums[:3], sums[3:]
            if val_loss / num_val < best_loss - self.least_gain:
                best_model = model
                best_loss = val_loss / num_val
                best_epoch = epoch
            elif epoch - best_epoch >= self.patience:
                break
            model = NetworkModel(model.widths, weighted_sum / num_train)
        return best_model

    def _untrained(self, train_set: TrainingSet) -> NetworkModel:
        widths = (train_set.width, *self.hidden, 1)
        rng = np.random.default_rng(self.seed)
        weights = np.concatenate(
            [
                rng.uniform(-1, 1, (n_in + 1) * n_out) * np.sqrt(6 / (n_in + n_out))
                for n_in, n_out in pairwise(widths)
            ]
        )
        weights[-1] = np.log(train_set.sizes.positives / train_set.sizes.negatives)
        return NetworkModel(widths, weights)

    def _train_shard(
        self, initial_model: NetworkModel, epoch: int, shard: Shard
    ) -> np.ndarray:
        """Train on one shard for one epoch.

        Returns a flat array of the total validation loss of ``initial_model``, the validation and training row
        counts, and the updated weights multiplied by the training row count.
        """
        val_mask = np.arange(len(shard.y)) % VALIDATION_SAMPLE_INTERVAL == 0
        val_loss = log_loss(
            initial_model.log_odds(shard.x[val_mask]), shard.y[val_mask]
        ).sum()

        train_indices = np.random.default_rng(
            [self.seed, epoch, shard.number]
        ).permutation(np.flatnonzero(~val_mask))
        weights = initial_model.weights
        first_moment = 0.0
        second_moment = 0.0
        for step, start in enumerate(range(0, len(train_indices), self.batch_rows), 1):
            batch = train_indices[start : start + self.batch_rows]
            gradient = NetworkModel(initial_model.widths, weights).gradient(
                shard.x[batch], shard.y[batch]
            )
            gradient += self.weight_decay * weights
            first_moment = (
                GRADIENT_DECAY * first_moment + (1 - GRADIENT_DECAY) * gradient
            )
            second_moment = (
                SQUARE_DECAY * second_moment + (1 - SQUARE_DECAY) * gradient**2
            )
            scale = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-8
            weights = (
                weights
                - self.step_size * first_moment / (1 - GRADIENT_DECAY**step) / scale
            )
        return np.r_[
            val_loss, val_mask.sum(), len(train_indices), len(train_indices) * weights
        ]
