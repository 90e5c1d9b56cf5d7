"""A linear-chain conditional random field with two labels, 0 and 1.

Sequences are concatenated into one array and processed as a batch, one position per step. With
binary labels, each message is a scalar: the log odds of label 1.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from editpulse.llm.arrays import counts_to_offsets

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    `weights` map a position's features to its emission score for label 1; label 0 scores 0.
    `transitions[a, b]` is the transition score from label `a` to label `b`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 per position. Sequence `lengths` must be positive."""
        # Avoid a matrix product, which can round identical rows differently by batch position.
        scores = (features * self.weights).sum(axis=1)
        forward, backward = _forward_backward(scores, lengths, self.transitions)
        return _sigmoid(forward + scores + backward)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising mean conditional log-likelihood per position with an L2 `penalty`."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            _unpack_parameters(params), features, labels, lengths
        )
        return (
            loss / len(labels) + penalty / 2 * params @ params,
            gradient / len(labels) + penalty * params,
        )

    return _unpack_parameters(
        _minimise_lbfgs(objective, np.zeros(features.shape[1] + 4))
    )


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss on labelled sequences and its gradient (weights first, then transitions)."""
    scores = features @ model.weights
    transitions = model.transitions
    forward, backward = _forward_backward(scores, lengths, transitions)
    starts = counts_to_offsets(lengths)[:-1]
    curr_idx = np.delete(np.arange(len(labels)), starts)
    prev_log_odds = (forward + scores)[curr_idx - 1]

    # Each forward step rescales by the weight of label 0. The partition function is the product
    # of these scale factors.
    log_scales = np.logaddexp(transitions[0, 0], prev_log_odds + transitions[1, 0])
    log_partition = (
        log_scales.sum() + np.logaddexp(0, (forward + scores)[starts - 1]).sum()
    )
    observed_counts = np.bincount(
        2 * labels[curr_idx - 1] + labels[curr_idx], minlength=4
    )
    loss = log_partition - scores @ labels - observed_counts @ transitions.ravel()

    curr_log_odds = (scores + backward)[curr_idx]
    potentials = np.stack(
        [0 * curr_log_odds, curr_log_odds, prev_log_odds, prev_log_odds + curr_log_odds]
    )
    potentials += transitions.reshape(4, 1)
    potentials = np.exp(potentials - potentials.max(axis=0))
    expected_counts = (potentials / potentials.sum(axis=0)).sum(axis=1)
    weight_gradient = (_sigmoid(forward + scores + backward) - labels) @ features
    return loss, np.concatenate([weight_gradient, expected_counts - observed_counts])


def _forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward(scores[::-1], lengths[::-1], transitions.T)[::-1]
    return _forward(scores, lengths, transitions), backward


def _forward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each position's forward message from all earlier positions in its sequence."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = counts_to_offsets(lengths)[longest_first]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    (t00, t01), (t10, t11) = transitions
    messages = np.zeros(len(scores))
    for position in range(1, len(active_counts) - 1):
        prev_idx = starts[: active_counts[position]] + (position - 1)
        log_odds = messages[prev_idx] + scores[prev_idx]
        score_1 = np.logaddexp(t01, log_odds + t11)
        score_0 = np.logaddexp(t00, log_odds + t10)
        messages[prev_idx + 1] = score_1 - score_0
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _unpack_parameters(params: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _minimise_lbfgs(
    objective: Objective, params: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Run L-BFGS on a strictly convex objective until the improvement drops below `tolerance`."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    loss, gradient = objective(params)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] < tolerance:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over previous steps and their gradient differences."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
