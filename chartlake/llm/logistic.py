"""Logistic regression on a small in-memory sample."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 300
_LEARNING_RATE = 2.0
# L1 penalty on term weights, in log-likelihood units. Drives uninformative terms to zero.
_REGULARIZATION = 0.3
# Fraction of term occurrences dropped per step, so a term learns to predict without co-occurring ones.
_DROPOUT = 0.4
_DEFAULT_BIAS = -5.0


@dataclass(frozen=True)
class Examples:
    """Sparse (``row``, ``term``) occurrences, plus one ``earlier`` column per upstream probability."""

    row: np.ndarray
    term: np.ndarray
    earlier: np.ndarray

    def with_earlier(self, probabilities: np.ndarray) -> "Examples":
        return replace(self, earlier=np.column_stack([self.earlier, probabilities]))


@dataclass(frozen=True)
class Logistic:
    """A linear model with non-negative term weights, so benign words cannot lower the score."""

    bias: float
    terms: np.ndarray
    earlier: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, labels: np.ndarray, term_mask: np.ndarray
    ) -> "Logistic":
        """Fit the terms in ``term_mask`` by projected AdaGrad, ignoring rows with a NaN label."""
        train_indices = np.flatnonzero(
            term_mask[examples.term] & ~np.isnan(labels)[examples.row]
        )
        term_slice = slice(1, 1 + len(term_mask))
        weights = np.zeros(term_slice.stop + examples.earlier.shape[1])
        weights[0] = _DEFAULT_BIAS
        squared_grad_sum = np.ones_like(weights)
        rng = np.random.default_rng(0)
        for _ in range(_STEPS):
            sampled = train_indices[rng.random(len(train_indices)) >= _DROPOUT]
            batch = replace(
                examples, row=examples.row[sampled], term=examples.term[sampled]
            )
            model = cls(
                float(weights[0]), weights[term_slice], weights[term_slice.stop :]
            )
            errors = np.nan_to_num(model.predict(batch) - labels)
            term_gradient = (
                np.bincount(batch.term, errors[batch.row], len(term_mask))
                + _REGULARIZATION
            )
            gradient = np.concatenate(
                [[errors.sum()], term_gradient, errors @ batch.earlier]
            )
            squared_grad_sum += gradient**2
            weights = weights - _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            weights[term_slice] = np.maximum(weights[term_slice], 0)
        return model

    def predict(self, examples: Examples) -> np.ndarray:
        term_scores = np.bincount(
            examples.row, self.terms[examples.term], len(examples.earlier)
        )
        logits = self.bias + term_scores + examples.earlier @ self.earlier
        return 0.5 + 0.5 * np.tanh(logits / 2)
