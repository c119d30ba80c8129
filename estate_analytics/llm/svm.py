"""One-versus-one linear support vector machines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_TOLERANCE = 0.01
_MAX_EPOCHS = 2_000


@dataclass(frozen=True)
class OneVsOneSvm:
    """One binary SVM per class pair, in ``combinations`` order, with the first class as positive."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        rows_by_class: Mapping[str, Sequence[int]],
        cost: float,
    ) -> OneVsOneSvm:
        """Train on unit vectors. ``rows_by_class`` maps each class to its row indices."""
        classes = tuple(sorted(rows_by_class))
        class_pairs = combinations(classes, 2)
        weights = [
            _fit_binary_svm(vectors, rows_by_class[a], rows_by_class[b], cost)
            for a, b in class_pairs
        ]
        return cls(classes, np.array(weights, np.float32).reshape(-1, vectors.shape[1]))

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's top-voted class index and that class's minimum pairwise margin.

        Ties go to the class with the larger margin. A single-class model has no pairwise
        comparisons, so its margin is infinite.
        """
        num_classes = len(self.classes)
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(vectors), num_classes, num_classes), np.inf)
        # Unlike matmul, einsum gives the same result for a row regardless of its position in the batch.
        margins[:, first, second] = np.einsum("nf,mf->nm", vectors, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        predictions = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 4).argmax(
            axis=1
        )
        return predictions, min_margins[np.arange(len(vectors)), predictions]


def _fit_binary_svm(
    vectors: np.ndarray,
    positive_rows: Sequence[int],
    negative_rows: Sequence[int],
    cost: float,
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = [(row, 1.0) for row in positive_rows] + [
        (row, -1.0) for row in negative_rows
    ]
    ridge = 1 / (2 * cost)
    weights = np.zeros(vectors.shape[1], np.float32)
    dual_coefs = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(examples)).tolist():
            row, label = examples[index]
            gradient = (
                label * float(weights @ vectors[row]) - 1 + ridge * dual_coefs[index]
            )
            if step := max(-dual_coefs[index], -gradient / (1 + ridge)):
                dual_coefs[index] += step
                weights += step * label * vectors[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            return weights
    raise RuntimeError(
        f"a support vector machine did not converge in {_MAX_EPOCHS} epochs"
    )
