"""Train an additive classifier on positive and unlabelled (PU) examples, aggregated as counts per grid cell.

The unlabelled examples contain both classes. Given their fraction of positives (the class prior), the loss on negatives
can be estimated without negative labels: the loss on the unlabelled examples minus the prior times the loss on the
positives. Constraining this estimate to be non-negative prevents overfitting (Kiryo et al., NeurIPS 2017). The prior
comes from best-bin estimation (Garg et al., NeurIPS 2021).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_STEPS = 800
_LEARNING_RATE = 0.1
# Failure probability (delta) of the confidence bound used to estimate the prior.
_DOUBT = 0.1
_PRIOR_BOUNDS = (0.01, 0.99)
# With this many positives, the estimated prior has the same weight as the assumption that all examples are positive.
_SHRINKAGE_PSEUDOCOUNT = 10


@dataclass(frozen=True)
class Grid:
    """Positive and unlabelled counts per non-empty cell, with the indices of the ``terms`` that sum to its margin.

    Term weights are regularised towards ``presumed``, more strongly when there are fewer positives.
    """

    terms: np.ndarray
    n_terms: int
    positives: np.ndarray
    unlabelled: np.ndarray
    presumed: np.ndarray | float = 0.0

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's fraction of the positive examples and of the unlabelled examples."""
        return (
            self.positives / self.positives.sum(),
            self.unlabelled / self.unlabelled.sum(),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each cell's positive-class probability under the given term weights."""
        return 0.5 + 0.5 * np.tanh(weights[self.terms].sum(axis=1) / 2)


def estimate_prior(grid: Grid) -> float:
    """Estimate the fraction of positives among the unlabelled examples.

    A positive-versus-unlabelled classifier ranks the cells. The top cells contain only positives, so the ratio of their
    unlabelled and positive fractions equals the prior. The threshold with the lowest upper confidence bound is used.
    A small positive sample always looks distinctive by chance, so its estimate is shrunk towards the maximum prior.
    """
    positive, unlabelled = grid.shares()
    cell_scores = grid.scores(
        _optimise_with_adam(
            grid, lambda scores: positive * (scores - 1) + unlabelled * scores
        )
    )
    order = np.argsort(-cell_scores, kind="stable")
    top_positive = np.maximum(np.cumsum(positive[order]), 1e-12)
    top_unlabelled = np.cumsum(unlabelled[order])
    slack = sum(
        np.sqrt(np.log(4 / _DOUBT) / (2 * counts.sum()))
        for counts in (grid.positives, grid.unlabelled)
    )
    best_idx = np.argmin((top_unlabelled + slack) / top_positive)
    estimate = np.clip(
        top_unlabelled[best_idx] / top_positive[best_idx], *_PRIOR_BOUNDS
    )
    return float(
        np.average(
            [estimate, _PRIOR_BOUNDS[1]],
            weights=[(grid.positives.sum() / _SHRINKAGE_PSEUDOCOUNT) ** 2, 1],
        )
    )


def minimise_risk(grid: Grid, prior: float) -> np.ndarray:
    """Fit the term weights that minimise the non-negative estimate of the logistic risk."""
    positive, unlabelled = grid.shares()
    negative = unlabelled - prior * positive

    def loss_gradient(scores: np.ndarray) -> np.ndarray:
        negative_risk = -negative @ np.log(np.maximum(1 - scores, 1e-15))
        if negative_risk < 0:
            return -negative * scores
        return prior * positive * (scores - 1) + negative * scores

    return _optimise_with_adam(grid, loss_gradient)


def _optimise_with_adam(
    grid: Grid, loss_gradient: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run full-batch Adam with a ridge penalty, given the loss gradient with respect to each cell's margin."""
    weights, first_moment, second_moment = np.zeros((3, grid.n_terms))
    ridge = 0.1 / np.sqrt(grid.positives.sum())
    for step in range(1, _STEPS + 1):
        term_gradients = np.repeat(
            loss_gradient(grid.scores(weights)), grid.terms.shape[1]
        )
        gradient = np.bincount(
            grid.terms.ravel(), term_gradients, grid.n_terms
        ) + ridge * (weights - grid.presumed)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights
