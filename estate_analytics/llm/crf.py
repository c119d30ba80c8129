"""A linear-chain conditional random field (CRF) for BIO span tagging.

Each token is represented by a column of feature indices into a single weight table. The outside tag
always has an emission score of 0, and sequences are treated as if bounded by outside tokens.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

_TOLERANCE = 1e-4
_MAX_STEPS = 2_000
_REMEMBERED_STEPS = 10


@dataclass(frozen=True)
class ChainCrf:
    """A trained CRF: observed features, their begin and inside weights, and transition scores."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Maximise the L2-regularised likelihood of concatenated sequences of the given lengths."""
        unique_features, feature_ids = np.unique(features, return_inverse=True)
        feature_ids = feature_ids.reshape(features.shape)
        token_mask = np.arange(lengths.max() + 1) < lengths[:, None]
        padded_tags = np.zeros(token_mask.shape, int)
        padded_tags[token_mask] = tags
        observed_transitions = np.zeros((3, 3))
        np.add.at(
            observed_transitions, (np.roll(padded_tags, 1, axis=1), padded_tags), 1
        )
        one_hot_tags = np.eye(3)[tags, 1:]

        def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            transitions = params[:9].reshape(3, 3)
            weights = params[9:].reshape(-1, 2)
            emissions = sum(weights.take(row, axis=0) for row in feature_ids)
            log_partition, marginals, expected_transitions = _forward_backward(
                emissions, transitions, token_mask
            )
            loss = (
                log_partition
                - (emissions * one_hot_tags).sum()
                - (transitions * observed_transitions).sum()
            )
            residuals = (marginals - one_hot_tags).T
            weight_grads = [
                sum(
                    np.bincount(row, residual, len(unique_features))
                    for row in feature_ids
                )
                for residual in residuals
            ]
            grad = np.concatenate(
                [
                    (expected_transitions - observed_transitions).ravel(),
                    np.transpose(weight_grads).ravel(),
                ]
            )
            return loss + l2_penalty * (params @ params) / 2, grad + l2_penalty * params

        best_params = _minimise_lbfgs(
            compute_loss_and_grad, np.zeros(9 + 2 * len(unique_features))
        )
        return cls(
            unique_features,
            best_params[9:].reshape(-1, 2),
            best_params[:9].reshape(3, 3),
        )

    def weight_table(self, size: int) -> np.ndarray:
        """Return the weights as a dense lookup table indexed by feature."""
        table = np.zeros((size, 2), np.float32)
        table[self.features] = self.weights
        return table


def decode_tags(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely tags given each token's begin and inside emission scores.

    A span is on the best path only if it scores higher than tagging its tokens as outside. An upper
    bound on that gain prunes nearly all tokens at once, and Viterbi decodes the remaining segments.
    """
    relative_transitions = transitions - transitions[OUTSIDE, OUTSIDE]
    _, max_to_begin, max_to_inside = relative_transitions.max(axis=0)
    max_token_gain = np.maximum(
        emissions[:, 0] + max_to_begin, emissions[:, 1] + max_to_inside
    )
    cum_gain = np.concatenate([[0.0], np.cumsum(max_token_gain)])
    max_span_gain = np.maximum.accumulate(cum_gain[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(cum_gain[:-1])
    is_candidate = max_span_gain + relative_transitions[BEGIN:, OUTSIDE].max() >= 0
    tags = np.zeros(len(emissions), np.int8)
    for start, end in np.flatnonzero(
        np.diff(is_candidate, prepend=False, append=False)
    ).reshape(-1, 2):
        tags[start:end] = _viterbi(emissions[start:end], transitions)
    return tags


def _viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    best_scores = np.array([0.0, -np.inf, -np.inf])
    backpointers = []
    for emission in np.pad(emissions, ((0, 0), (1, 0))):
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + emission
    tags = [(best_scores + transitions[:, OUTSIDE]).argmax()]
    for backpointer in backpointers[:0:-1]:
        tags.append(backpointer[tags[-1]])
    return tags[::-1]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, token_mask: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, begin/inside marginals and expected transition counts.

    All sequences are processed as one batch, padded with tokens that can only be tagged outside.
    """
    potentials = np.zeros((*token_mask.shape, 3))
    potentials[..., OUTSIDE] = 1
    potentials[token_mask, 1:] = np.exp(emissions)
    exp_transitions = np.exp(transitions)
    num_steps = token_mask.shape[1]
    forward = [np.tile(np.eye(3)[OUTSIDE], (len(potentials), 1))]
    log_partition = 0.0
    for step in range(num_steps):
        unnormalised = forward[-1] @ exp_transitions * potentials[:, step]
        scale = unnormalised.sum(axis=1, keepdims=True)
        potentials[:, step] /= scale
        forward.append(unnormalised / scale)
        log_partition += np.log(scale).sum()
    backward = np.ones((len(potentials), 3))
    marginals = np.empty_like(potentials)
    expected_transitions = np.zeros((3, 3))
    for step in reversed(range(num_steps)):
        marginals[:, step] = forward[step + 1] * backward
        weighted_backward = potentials[:, step] * backward
        expected_transitions += forward[step].T @ weighted_backward * exp_transitions
        backward = weighted_backward @ exp_transitions.T
    return log_partition, marginals[token_mask, 1:], expected_transitions


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise the objective using L-BFGS with backtracking line search until the loss plateaus."""
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, grad = objective(params)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(grad, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (grad @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * trial[0]:
            return params + step
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    raise RuntimeError(f"the tagger did not converge in {_MAX_STEPS} steps")


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / np.linalg.norm(grad)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
