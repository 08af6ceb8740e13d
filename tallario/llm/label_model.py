"""Weak supervision: train a classifier from the votes of weak labelers, without ground-truth labels.

Both models are fitted on a histogram: each distinct combination of votes and features, weighted by the number of
candidates in the corpus that have it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Priors: the positive class rate, and the probability of each vote (-1, 0, +1) on negative and positive examples.
PRIOR_POSITIVE_RATE = 0.15
PRIOR_VOTE_PROBABILITIES = np.array([[0.15, 0.82, 0.03], [0.02, 0.43, 0.55]])
# The prior weight is a fixed pseudocount plus a fraction of the total candidate count.
PRIOR_PSEUDOCOUNT = 100
PRIOR_WEIGHT_FRACTION = 0.2
# Upper bound on each labeler's estimated rate of negative votes on positive examples.
MAX_VETO_RATE = 0.05

MAX_ITERATIONS = 500
TOLERANCE = 1e-9
L2_PENALTY = 0.01


class LabelModel(NamedTuple):
    """A generative model of labeler votes.

    ``share`` is the positive class rate, and ``reliabilities[labeler, label, vote + 1]`` is P(vote | label).
    """

    share: float
    reliabilities: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        likelihoods = self.reliabilities[np.arange(votes.shape[1]), :, votes + 1].prod(
            axis=1
        )
        joint_probs = likelihoods * [1 - self.share, self.share]
        return joint_probs[:, 1] / joint_probs.sum(axis=1)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    belief_share: float = PRIOR_WEIGHT_FRACTION,
    most_vetoed: float = MAX_VETO_RATE,
) -> LabelModel:
    """Fit a label model by expectation-maximisation, assuming independent labeler errors (Dawid and Skene, 1979).

    Votes alone cannot identify the positive class, and without any positives the fit would split the negatives in two.
    The priors solve both problems. Their weight scales with the data, so results stay consistent for a larger corpus
    from the same distribution.
    """
    prior_weight = PRIOR_PSEUDOCOUNT + belief_share * counts.sum()
    one_hot = (votes[:, :, None] == [-1, 0, 1]).astype(float)
    model = LabelModel(
        PRIOR_POSITIVE_RATE, np.tile(PRIOR_VOTE_PROBABILITIES, (votes.shape[1], 1, 1))
    )
    for _ in range(MAX_ITERATIONS):
        positive_probs = model.posterior(votes)
        class_counts = (
            np.stack([1 - positive_probs, positive_probs], axis=1) * counts[:, None]
        )
        prior_counts = prior_weight * np.array(
            [1 - PRIOR_POSITIVE_RATE, PRIOR_POSITIVE_RATE]
        )
        vote_counts = (
            np.einsum("pc,plv->lcv", class_counts, one_hot)
            + prior_counts[:, None] * PRIOR_VOTE_PROBABILITIES
        )
        class_totals = class_counts.sum(axis=0) + prior_counts
        vote_probs = vote_counts / class_totals[:, None]
        veto_rates = vote_probs[:, 1, :1].clip(max=most_vetoed)
        vote_probs[:, 1] = np.c_[
            veto_rates,
            vote_probs[:, 1, 1:] * (1 - veto_rates) / (1 - vote_probs[:, 1, :1]),
        ]
        previous_model = model
        model = LabelModel(class_totals[1] / class_totals.sum(), vote_probs)
        if np.abs(model.reliabilities - previous_model.reliabilities).max() < TOLERANCE:
            break
    return model


def fit_soft_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights by minimising the log loss against soft labels.

    Weights start at ``prior`` and are L2-regularised towards it, so they stay there where the data is uninformative.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + L2_PENALTY / 2 * ((weights - prior) ** 2).sum()
        )

    weights = prior
    for _ in range(MAX_ITERATIONS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - targets)) + L2_PENALTY * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + L2_PENALTY * np.identity(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
