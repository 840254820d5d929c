"""A batched linear-chain conditional random field (CRF) with the binary labels good and bad.

The score of a label sequence is the sum of the unary scores (fields) of its good lines, plus `coupling` for each pair
of adjacent lines with the same label. With two labels, a forward or backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from neurotab.llm.chain_scan import messages
from neurotab.llm.words import range_indices

MIN_PROBABILITY = 1e-9
# Beyond this, tanh(coupling / 2) rounds to 1 and messages become infinite.
MAX_COUPLING = 30.0


@dataclass(frozen=True)
class ChainBatch:
    """A batch of chains, with one row of `features` and one weight per line.

    The lines of text t start at `bounds[t]`, and their weights sum to 1. `ends` holds the chain boundaries: adjacent
    labels depend on each other only within a chain, which spans one or more texts.
    """

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text, returning 0 for a text without lines."""
        return np.bincount(
            range_indices(self.bounds), values, len(self.bounds) - 1
        ).astype(float)

    def means(self, probs: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the per-line probabilities for each text."""
        return np.clip(self.totals(self.weights * probs), 0, 1)


@dataclass(frozen=True)
class Posteriors:
    """Per-line marginals (`good`), their weighted mean per text (`scores`), and the gradients of that mean."""

    good: np.ndarray
    scores: np.ndarray
    by_field: np.ndarray
    by_coupling: np.ndarray


def marginals(chains: ChainBatch, parameters: np.ndarray) -> np.ndarray:
    """Return each line's exact probability of being good. `parameters` holds the feature weights, then the coupling."""
    return _sigmoid(sum(_log_odds(chains, parameters)))


def forward_backward(chains: ChainBatch, parameters: np.ndarray) -> Posteriors:
    """Compute the `marginals`, along with the text scores and gradients needed for fitting."""
    unary, forward_msgs, backward_msgs = _log_odds(chains, parameters)
    tanh_coupling = np.tanh(np.clip(parameters[-1], -MAX_COUPLING, MAX_COUPLING) / 2)
    chain_ids = range_indices(chains.ends)
    forward_grads = _message_gradients(
        unary + forward_msgs, chains.weights, chain_ids, tanh_coupling
    )
    backward_grads = _message_gradients(
        (unary + backward_msgs)[::-1],
        chains.weights[::-1],
        chain_ids[::-1],
        tanh_coupling,
    )
    weight_grads, coupling_grads = forward_grads + backward_grads[:, ::-1]
    good_probs = _sigmoid(unary + forward_msgs + backward_msgs)
    variance = good_probs * (1 - good_probs)
    # By covariance symmetry, d(weighted mean)/d(unary score) is the derivative of that line's marginal along the weights.
    return Posteriors(
        good_probs,
        scores=chains.means(good_probs),
        by_field=variance * (chains.weights + weight_grads),
        by_coupling=chains.totals(chains.weights * variance * coupling_grads),
    )


def fit(
    chains: ChainBatch, labels: np.ndarray, penalty: float, max_steps: int = 100
) -> np.ndarray:
    """Fit the parameters so that the text scores predict the 0/1 text `labels`, with an L2 `penalty`.

    Line labels are latent, so a bad document may contain good lines. Uses Fisher scoring, and raises RuntimeError if
    it does not converge within `max_steps`.
    """

    def evaluate(parameters: np.ndarray) -> tuple[float, np.ndarray, Posteriors]:
        posteriors = forward_backward(chains, parameters)
        probs = MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * posteriors.scores
        log_loss = -np.log(np.where(labels == 1, probs, 1 - probs)).sum()
        return log_loss + penalty * (parameters @ parameters) / 2, probs, posteriors

    parameters = np.zeros(chains.features.shape[1] + 1)
    loss, probs, posteriors = evaluate(parameters)
    for _ in range(max_steps):
        weight_grads = [
            chains.totals(posteriors.by_field * feature)
            for feature in chains.features.T
        ]
        jacobian = np.column_stack([*weight_grads, posteriors.by_coupling])
        weighted_jacobian = jacobian.T / (probs * (1 - probs))
        fisher_information = weighted_jacobian @ jacobian + penalty * np.eye(
            len(parameters)
        )
        step = np.linalg.solve(
            fisher_information,
            weighted_jacobian @ (labels - probs) - penalty * parameters,
        )
        while (trial := evaluate(parameters + step))[0] > loss and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        improvement, parameters = loss - trial[0], parameters + step
        loss, probs, posteriors = trial
        if improvement <= 1e-4 * loss:
            return parameters
    raise RuntimeError(f"The quality model did not converge in {max_steps} steps.")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _log_odds(
    chains: ChainBatch, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms of each line's log odds of being good: its unary score and its forward and backward messages."""
    unary = np.einsum("lf,f->l", chains.features, parameters[:-1])
    transitions = np.exp(
        np.clip(parameters[-1], -MAX_COUPLING, MAX_COUPLING) * np.eye(2)
    )
    directional_msgs = messages(
        np.exp(np.minimum(0, [-unary, unary])), transitions, chains.ends
    )
    return unary, *(np.log(good / bad) for bad, good in directional_msgs)


def _message_gradients(
    log_odds: np.ndarray,
    weights: np.ndarray,
    chain_ids: np.ndarray,
    tanh_coupling: float,
) -> np.ndarray:
    """Differentiate each line's message from its predecessor, along the weights and with respect to the coupling.

    The derivatives follow a first-order linear recurrence, so a prefix scan computes them in log n steps.
    """
    tanh_log_odds = np.tanh(log_odds[:-1] / 2)
    same_chain = chain_ids[1:] == chain_ids[:-1]
    denominator = 1 - (tanh_coupling * tanh_log_odds) ** 2
    factors = np.zeros(len(log_odds))
    grads = np.zeros((2, len(log_odds)))
    factors[1:] = same_chain * tanh_coupling * (1 - tanh_log_odds**2) / denominator
    grads[:, 1:] = (
        factors[1:] * weights[:-1],
        same_chain * tanh_log_odds * (1 - tanh_coupling**2) / denominator,
    )
    stride = 1
    while factors.any():
        grads[:, stride:] += factors[stride:] * grads[:, :-stride]
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return grads
