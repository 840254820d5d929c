"""Greedy forward feature selection for a binary (0/1) label.

Each step fits one logistic regression per candidate feature. The models share each pass over the cached rows and are
warm-started from the previous step's optimum, so a step takes about four passes regardless of the number of candidates.
Their design matrices differ in only one column, so a few matrix products compute all gradients and Hessians.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from neurotab.functions.arrays import TILE_ROWS
from neurotab.operators.blocks import packed
from neurotab.operators.logistic import LossTerms, minimize
from neurotab.operators.scaling import fit_scaler

COST_TIE_TOLERANCE = 1e-8
STEP_SCHEMA = "step_no int, feature string, n_rows long, cost double"


class SelectionStep(NamedTuple):
    """The `feature` added in one step, and the `cost` of all features selected so far."""

    step_no: int
    feature: str
    n_rows: int
    cost: float


def select_forward(
    df: DataFrame, columns: Sequence[str], label: str, max_features: int
) -> list[SelectionStep]:
    """Select up to `max_features` finite columns, adding the one that minimizes the cost at each step.

    The cost of a feature set is the minimum penalized log loss per row of a logistic regression on its standardized
    columns, so it is scale-invariant. Costs within `COST_TIE_TOLERANCE` of the minimum are ties, broken by column name.
    Constant columns are never selected, and the result is empty unless both classes are present.
    """
    features, steps = sorted(columns), []
    with packed(
        fit_scaler(df, features, population=True).apply(df), [*features, label]
    ) as blocks:
        blocks.require_binary_label()
        n_negative, n_positive = blocks.zeros_and_ones
        if not n_negative or not n_positive:
            return steps
        # Exclude constant columns, which are exactly zero after scaling.
        candidates = np.flatnonzero(
            blocks.total(partial(np.count_nonzero, axis=0))[:-1]
        ).tolist()
        chosen, coefficients, cost = [], np.log([n_positive / n_negative]), np.inf
        for step_no in range(1, min(max_features, len(candidates)) + 1):
            warm_starts = dict.fromkeys(candidates, np.append(0.0, coefficients))
            optima = minimize(
                lambda points: blocks.total(
                    partial(_candidate_loss_terms, chosen, points)
                ),
                warm_starts,
            )
            tie_threshold = (
                min(optimum.loss for optimum in optima.values())
                + COST_TIE_TOLERANCE * blocks.n_rows
            )
            best_idx = next(
                idx for idx in candidates if optima[idx].loss <= tie_threshold
            )
            candidates.remove(best_idx)
            chosen.insert(0, best_idx)
            # Keep the cost non-increasing: an uninformative feature could raise it through rounding error.
            coefficients, cost = optima[best_idx].point, min(
                cost, optima[best_idx].loss / blocks.n_rows
            )
            steps.append(
                SelectionStep(step_no, features[best_idx], blocks.n_rows, cost)
            )
    return steps


def _candidate_loss_terms(
    chosen: Sequence[int], points: Mapping[int, np.ndarray], matrix: np.ndarray
) -> dict[int, LossTerms]:
    """Compute the loss, gradient and Hessian of each candidate feature's model.

    Each vector in `points` holds the candidate's weight, the weights of the `chosen` features, and the intercept.
    """
    candidates = list(points)
    coefficients = np.array(list(points.values()))
    n_models, dim = coefficients.shape
    losses = np.zeros(n_models)
    gradients = np.zeros((n_models, dim))
    hessians = np.zeros((n_models, dim, dim))
    row_idx, col_idx = np.triu_indices(dim - 1)
    for start in range(0, len(matrix), TILE_ROWS):
        tile = matrix[start : start + TILE_ROWS].T
        x_new = tile[candidates]
        x_shared = np.vstack([tile[chosen], np.ones(tile.shape[1])])
        signs = 1 - 2 * tile[-1]
        # Log odds of the incorrect class; a single exponential gives the loss and its first and second derivatives.
        logits = (coefficients[:, :1] * x_new + coefficients[:, 1:] @ x_shared) * signs
        odds = np.exp(-np.abs(logits))
        max_prob = 1 / (1 + odds)
        residuals = np.where(logits > 0, signs, odds * signs) * max_prob
        curvatures = odds * max_prob * max_prob
        losses += np.sum(np.log1p(odds) + np.maximum(logits, 0), axis=1)
        gradients += np.column_stack(
            [np.vecdot(residuals, x_new), residuals @ x_shared.T]
        )
        hessians[:, row_idx + 1, col_idx + 1] += (
            curvatures @ (x_shared[row_idx] * x_shared[col_idx]).T
        )
        curvatures *= x_new
        hessians[:, 0] += np.column_stack(
            [np.vecdot(curvatures, x_new), curvatures @ x_shared.T]
        )
    hessians += np.triu(hessians, 1).mT
    return dict(
        zip(candidates, zip(losses, gradients, hessians, strict=True), strict=True)
    )
