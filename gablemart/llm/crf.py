"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) in NumPy.

Sequences are batched by descending length, so each time step is one vectorized operation over the
active sequences and no padding is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Context window: a token's label depends on the features of the tokens at these offsets.
OFFSETS = (-2, -1, 0, 1, 2)

_SEQUENCES_AT_ONCE = 4096


class Sequences(NamedTuple):
    """Concatenated non-empty sequences. Token ``i`` has the features ``traits[types[i]]``."""

    traits: list[tuple[str, ...]]
    types: np.ndarray
    starts: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.types))

    def neighbors(self) -> Iterator[np.ndarray]:
        """Yield the neighboring token types for each offset, with -1 outside the sequence."""
        lengths = self.lengths()
        for offset in OFFSETS:
            shifted = np.roll(self.types, -offset)
            for distance in range(abs(offset)):
                boundary = self.starts + (
                    distance if offset < 0 else lengths - 1 - distance
                )
                shifted[boundary[lengths > distance]] = -1
            yield shifted

    def steps(self) -> list[np.ndarray]:
        """Return token indices by batch and time step, skipping each sequence's first token."""
        lengths = self.lengths()
        order = np.argsort(-lengths, kind="stable")
        steps = []
        for batch_start in range(0, len(order), _SEQUENCES_AT_ONCE):
            batch = order[batch_start : batch_start + _SEQUENCES_AT_ONCE]
            starts, time_steps = self.starts[batch], np.arange(1, lengths[batch[0]])
            active_counts = np.searchsorted(-lengths[batch], -time_steps)
            steps += [
                starts[:count] + t for t, count in enumerate(active_counts.tolist(), 1)
            ]
        return steps


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> np.ndarray:
    """Decode the highest-scoring label sequences. Ties resolve to the lower label."""
    path_scores = emissions.copy()
    outgoing = transitions[:, :, None]
    incoming = transitions.T.copy()
    for tokens in steps:
        prev_scores = np.ascontiguousarray(path_scores.take(tokens - 1, axis=0).T)
        path_scores[tokens] += np.maximum.reduce(prev_scores[:, None, :] + outgoing).T
    labels = path_scores.argmax(axis=1)
    for tokens in reversed(steps):
        candidates = path_scores.take(tokens - 1, axis=0) + incoming.take(
            labels[tokens], axis=0
        )
        labels[tokens - 1] = candidates.argmax(axis=1)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-token label marginals and the expected transition counts."""
    unary = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=float)
    pairwise = np.exp(transitions, dtype=float)
    alpha = _normalize_rows(unary)
    beta = np.ones_like(unary)
    expected = np.zeros_like(pairwise)
    for tokens in steps:
        alpha[tokens] = _normalize_rows(alpha[tokens - 1] @ pairwise * unary[tokens])
    for tokens in reversed(steps):
        prev_alpha = alpha[tokens - 1]
        weighted = unary[tokens] * beta[tokens]
        prev_beta = weighted @ pairwise.T
        expected += prev_alpha.T @ (
            weighted / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)
        )
        beta[tokens - 1] = _normalize_rows(prev_beta)
    return _normalize_rows(alpha * beta), expected * pairwise


class LinearChainCRF:
    """A linear-chain CRF trained with AdaGrad on the L2-regularized log-likelihood."""

    def __init__(
        self,
        sequences: Sequences,
        labels: np.ndarray,
        label_count: int,
        iterations: int = 60,
        l2_penalty: float = 0.1,
        learning_rate: float = 0.5,
    ):
        features = sorted(
            {name for type_features in sequences.traits for name in type_features}
        )
        self._rows = {feature: row for row, feature in enumerate(features)}
        # The last row holds the weights for offsets that fall outside the sequence.
        self._weights = np.zeros(
            (len(OFFSETS), len(features) + 1, label_count), np.float32
        )
        self._transitions = np.zeros((label_count, label_count), np.float32)

        one_hot = np.eye(label_count)[labels]
        steps = sequences.steps()
        neighbors = list(sequences.neighbors())
        observed = sum(one_hot[tokens - 1].T @ one_hot[tokens] for tokens in steps)
        types, rows = self._features_of(sequences)
        accumulators = [
            np.full(p.shape, 1e-8) for p in (self._weights, self._transitions)
        ]
        for _ in range(iterations):
            emissions = self._scores(types, rows, neighbors)
            marginals, expected = forward_backward(emissions, self._transitions, steps)
            grads = (
                self._slopes(types, rows, neighbors, marginals - one_hot),
                expected - observed,
            )
            for weights, grad, acc in zip(
                (self._weights, self._transitions), grads, accumulators
            ):
                grad = grad + l2_penalty * weights
                acc += grad**2
                weights -= learning_rate * grad / np.sqrt(acc)

    def _features_of(self, sequences: Sequences) -> np.ndarray:
        """Pair token types with their feature weight rows; the last type means out of bounds."""
        pairs = [
            (type_id, self._rows[feature])
            for type_id, type_features in enumerate(sequences.traits)
            for feature in type_features
            if feature in self._rows
        ]
        return np.array([*pairs, (len(sequences.traits), len(self._rows))]).T

    def _scores(
        self, types: np.ndarray, rows: np.ndarray, neighbors: list
    ) -> np.ndarray:
        emissions = np.zeros((len(neighbors[0]), len(self._transitions)), np.float32)
        for weights, neighbor in zip(self._weights, neighbors):
            by_type = np.zeros((types[-1] + 1, len(self._transitions)), np.float32)
            np.add.at(by_type, types, weights[rows])
            emissions += by_type.take(neighbor, axis=0)
        return emissions

    def _slopes(
        self, types: np.ndarray, rows: np.ndarray, neighbors: list, errors: np.ndarray
    ) -> np.ndarray:
        grads = np.zeros(self._weights.shape)
        n_types = types[-1] + 1
        for grad, neighbor in zip(grads, neighbors):
            neighbor = neighbor % n_types
            by_type = np.column_stack(
                [np.bincount(neighbor, error, n_types) for error in errors.T]
            )
            np.add.at(grad, rows, by_type[types])
        return grads

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Predict token labels with Viterbi decoding. Features unseen in training are ignored."""
        emissions = self._scores(
            *self._features_of(sequences), list(sequences.neighbors())
        )
        return viterbi(emissions, self._transitions, sequences.steps())
