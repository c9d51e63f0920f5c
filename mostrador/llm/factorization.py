"""A factorization machine for binary classification of hashed term sets (Rendle, "Factorization Machines", 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a document adds the dot product of their
vectors to the log-odds. This captures interactions between terms that are not predictive on their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mostrador.llm.batches import lengths_to_offsets, offsets_to_parent_indices

_MIN_DOCUMENT_FREQUENCY = 2
_PRIOR_ODDS_OF_RELEVANCE = 0.01
_BACKGROUND_NORM = 0.5
_BATCH_SIZE = 64
_MIN_STEPS = 300
_WEIGHT_RATE = 2.0
_VECTOR_RATE = 0.5
_VECTOR_DECAY = 0.02
_VECTOR_SPREAD = 0.02


class SparseFeatures(NamedTuple):
    """A sparse matrix of ``n_rows`` documents in COO format: the row index, term index and value of each entry."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray


@dataclass
class FactorizationMachine:
    """Model parameters, indexed by position in the sorted ``term_hashes``. ``vectors`` has one row per factor."""

    term_hashes: np.ndarray
    relevance: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def places(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return each term's index in the model, or -1 if it is out of vocabulary."""
        indices = np.searchsorted(self.term_hashes, term_hashes)
        is_known = indices < len(self.term_hashes)
        is_known[is_known] = (
            self.term_hashes[indices[is_known]] == term_hashes[is_known]
        )
        return np.where(is_known, indices, -1)

    def features(
        self, n_rows: int, rows: np.ndarray, terms: np.ndarray
    ) -> SparseFeatures:
        """Build features. Relevant terms are not length-normalised; the rest share a fixed norm to suppress noise."""
        background_values = _BACKGROUND_NORM / np.sqrt(
            np.maximum(np.bincount(rows, minlength=n_rows), 1)
        )
        return SparseFeatures(
            n_rows,
            rows,
            terms,
            np.maximum(self.relevance[terms], background_values[rows]),
        )

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self.forward(features)[0]

    def forward(self, features: SparseFeatures) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-row sums of each factor."""
        n_rows, rows, terms, values = features
        log_odds = self.bias + np.bincount(rows, self.weights[terms] * values, n_rows)
        sums = []
        for factor in self.vectors:
            scaled = factor[terms] * values
            sums.append(np.bincount(rows, scaled, n_rows))
            log_odds += (sums[-1] ** 2 - np.bincount(rows, scaled**2, n_rows)) / 2
        return _sigmoid(log_odds), sums


def fit_factorization_machine(
    offsets: np.ndarray,
    term_hashes: np.ndarray,
    labels: np.ndarray,
    n_factors: int,
    epochs: int,
) -> FactorizationMachine:
    """Minimise the logistic loss with AdaGrad on documents given as lists of distinct terms."""
    rng = np.random.default_rng(0)
    model = _init_model(
        term_hashes, np.repeat(labels == 1, np.diff(offsets)), labels, n_factors, rng
    )
    if len(set(labels)) < 2:
        return model
    documents = [
        model.places(hashes).astype(np.int32)
        for hashes in np.split(term_hashes, offsets[1:-1])
    ]
    documents = [terms[terms >= 0] for terms in documents]
    optimizer = _AdaGrad(model)
    n_batches = math.ceil(len(labels) / _BATCH_SIZE)
    for _ in range(max(epochs, math.ceil(_MIN_STEPS / n_batches))):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            batch_documents = [documents[row] for row in batch]
            rows = offsets_to_parent_indices(
                lengths_to_offsets([len(terms) for terms in batch_documents])
            )
            optimizer.step(
                model.features(len(batch), rows, np.concatenate(batch_documents)),
                labels[batch],
            )
    return model


def _init_model(
    term_hashes: np.ndarray,
    is_positive: np.ndarray,
    labels: np.ndarray,
    n_factors: int,
    rng: np.random.Generator,
) -> FactorizationMachine:
    terms, doc_counts = np.unique(term_hashes, return_counts=True)
    terms = terms[doc_counts >= _MIN_DOCUMENT_FREQUENCY]
    doc_counts = doc_counts[doc_counts >= _MIN_DOCUMENT_FREQUENCY]
    positive_hashes = np.sort(term_hashes[is_positive])
    positive_counts = np.searchsorted(
        positive_hashes, terms, "right"
    ) - np.searchsorted(positive_hashes, terms, "left")
    vectors = rng.normal(0, _VECTOR_SPREAD, (n_factors, len(terms))).astype(np.float32)
    bias = math.log((np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1))
    return FactorizationMachine(
        terms,
        _estimate_relevance(positive_counts, doc_counts),
        np.zeros(len(terms), np.float32),
        vectors,
        bias,
    )


def _estimate_relevance(
    positive_counts: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Return the posterior probability that each term's rate of positive documents differs from the base rate."""
    log_factorial = np.concatenate(
        [[0], np.cumsum(np.log(np.arange(1, doc_counts.max(initial=0) + 2)))]
    )
    negative_counts = doc_counts - positive_counts
    base_rate = (positive_counts.sum() + 1) / (doc_counts.sum() + 2)
    alt_log_likelihood = (
        log_factorial[positive_counts]
        + log_factorial[negative_counts]
        - log_factorial[doc_counts + 1]
    )
    null_log_likelihood = positive_counts * math.log(
        base_rate
    ) + negative_counts * math.log1p(-base_rate)
    return _sigmoid(
        alt_log_likelihood - null_log_likelihood + math.log(_PRIOR_ODDS_OF_RELEVANCE)
    ).astype(np.float32)


class _AdaGrad:
    def __init__(self, model: FactorizationMachine) -> None:
        self._model = model
        self._bias_history = 1.0
        self._weight_history = np.ones_like(model.weights)
        self._vector_history = np.ones_like(model.vectors)

    def step(self, features: SparseFeatures, labels: np.ndarray) -> None:
        model, (_, rows, terms, values) = self._model, features
        probabilities, sums = model.forward(features)
        errors = probabilities - labels
        active_terms, inverse_indices = np.unique(terms, return_inverse=True)
        weighted_errors = errors[rows] * values

        def apply_gradient(
            parameters: np.ndarray,
            accumulator: np.ndarray,
            gradient: np.ndarray,
            learning_rate: float,
        ) -> None:
            accumulator[active_terms] += gradient**2
            parameters[active_terms] -= (
                learning_rate * gradient / np.sqrt(accumulator[active_terms])
            )

        self_interaction = (
            np.bincount(inverse_indices, weighted_errors * values) - _VECTOR_DECAY
        )
        for factor, accumulator, factor_sums in zip(
            model.vectors, self._vector_history, sums
        ):
            gradient = (
                np.bincount(inverse_indices, weighted_errors * factor_sums[rows])
                - self_interaction * factor[active_terms]
            )
            apply_gradient(factor, accumulator, gradient, _VECTOR_RATE)
        apply_gradient(
            model.weights,
            self._weight_history,
            np.bincount(inverse_indices, weighted_errors),
            _WEIGHT_RATE,
        )
        self._bias_history += errors.sum() ** 2
        model.bias -= errors.sum() / math.sqrt(self._bias_history)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
