"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into segments. Each is either a bounded-length entity with a label of 1 or
higher, or a single token labeled ``OUTSIDE``. A segmentation's score is the sum of its entity
feature weights and label transition weights. ``OUTSIDE`` tokens score zero, so decoding only visits
candidate segments and skips regions that have none.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

OUTSIDE = 0

_LOG_ZERO = -1e4
# Upper bound on float32 rounding error from summation order, relative to the largest weight.
_ROUNDING_TOLERANCE = 1e-3


class Lattice(NamedTuple):
    """Candidate segments, each with a sequence index, start token, length and hashed features."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """``weights`` has one column per label, with feature rows followed by the transition matrix."""

    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        return self.weights[-self.weights.shape[1] :]

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        num_features: int,
        num_labels: int,
        epochs: int = 4,
        learning_rate: float = 0.5,
    ) -> SemiCrf:
        """Maximize the likelihood with AdaGrad. Each batch pairs a lattice with its true labels."""
        model = cls(np.zeros((num_features + num_labels, num_labels)))
        grad_sq_sum = np.full(model.weights.shape, 1e-3)
        for _ in range(epochs):
            for lattice, true_labels in batches:
                rows, gradient = model.gradient(lattice, true_labels)
                grad_sq_sum[rows] += gradient**2
                model.weights[rows] -= (
                    learning_rate * gradient / np.sqrt(grad_sq_sum[rows])
                )
        return model

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return each candidate's score for each label. ``OUTSIDE`` always scores zero."""
        return self.summed(lattice.features)

    def summed(self, features: np.ndarray) -> np.ndarray:
        """Sum the weights of each row of ``features``, per label."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def headroom(self, unknown_features: int) -> np.ndarray:
        """Return each label's maximum gain from transitions and ``unknown_features`` more features.

        A segment cannot be in ``contenders`` unless its partial score plus this bound is positive.
        """
        max_weights, max_abs_weight = self._extremes
        bound = (
            unknown_features * max_weights
            + self._neighbour_gain
            + _ROUNDING_TOLERANCE * max_abs_weight
        )
        bound[OUTSIDE] = -np.inf
        return bound

    @cached_property
    def _extremes(self) -> tuple[np.ndarray, float]:
        return self.weights.max(axis=0), np.abs(self.weights).max()

    @property
    def _neighbour_gain(self) -> np.ndarray:
        incoming_gain = (self.transitions - self.transitions[:, [OUTSIDE]]).max(axis=0)
        outgoing_gain = (self.transitions - self.transitions[OUTSIDE]).max(axis=1)
        return incoming_gain + outgoing_gain

    def gradient(
        self, lattice: Lattice, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse negative log-likelihood gradient as (weight row indices, values)."""
        num_labels = self.weights.shape[1]
        residuals, transition_grad = self._expectations(lattice)
        entities = np.flatnonzero(true_labels)
        residuals[entities, true_labels[entities]] -= 1

        entities = entities[
            np.lexsort((lattice.start[entities], lattice.sequence[entities]))
        ]
        sequence, start, length = (column[entities] for column in lattice[:3])
        is_adjacent = np.zeros(len(entities) + 1, bool)
        is_adjacent[1:-1] = (sequence[1:] == sequence[:-1]) & (
            start[1:] == (start + length)[:-1]
        )
        labels = true_labels[entities]
        np.subtract.at(
            transition_grad,
            (np.where(is_adjacent[:-1], np.roll(labels, 1), OUTSIDE), labels),
            1,
        )
        np.subtract.at(transition_grad, (labels[~is_adjacent[1:]], OUTSIDE), 1)
        transition_grad[OUTSIDE, OUTSIDE] = 0

        feature_rows, inverse = np.unique(lattice.features.ravel(), return_inverse=True)
        feature_grad = np.zeros((len(feature_rows), num_labels))
        for label in range(1, num_labels):
            feature_residuals = np.repeat(
                residuals[:, label], lattice.features.shape[1]
            )
            feature_grad[:, label] = np.bincount(
                inverse, feature_residuals, len(feature_rows)
            )
        transition_rows = np.arange(len(self.weights) - num_labels, len(self.weights))
        return np.concatenate([feature_rows, transition_rows]), np.vstack(
            [feature_grad, transition_grad]
        )

    def _expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute candidate label marginals and expected transition counts by forward-backward."""
        sequence, start, length = lattice[:3]
        num_tokens = (start + length).max(initial=0) + 1
        max_length = length.max(initial=1)
        shape = sequence.max(initial=0) + 1, self.weights.shape[1]
        segment_scores = np.full((num_tokens, max_length, *shape), _LOG_ZERO)
        segment_scores[start, length - 1, sequence, 1:] = self.scores(lattice)[:, 1:]
        segment_scores[:, 0, :, OUTSIDE] = 0

        # Forward (alpha) and backward (beta) log-sums over paths at each token boundary, indexed by
        # the label of the segment that ends there or, for ``*_next``, the one that starts there.
        alpha, alpha_next, beta, beta_next = np.full(
            (4, num_tokens + 1, *shape), _LOG_ZERO
        )
        alpha[0, :, OUTSIDE] = beta[num_tokens] = 0
        for pos in range(num_tokens):
            alpha_next[pos] = _log_sum_exp(
                alpha[pos].T[:, :, None] + self.transitions[:, None]
            )
            lags = np.arange(min(max_length, pos + 1))
            alpha[pos + 1] = _log_sum_exp(
                alpha_next[pos - lags] + segment_scores[pos - lags, lags]
            )
        for pos in reversed(range(num_tokens)):
            suffix_scores = beta[pos + 1 : pos + 1 + max_length]
            beta_next[pos] = _log_sum_exp(
                segment_scores[pos, : len(suffix_scores)] + suffix_scores
            )
            beta[pos] = _log_sum_exp(
                beta_next[pos].T[:, :, None] + self.transitions.T[:, None]
            )

        log_z = beta[0, :, OUTSIDE, None]
        context_scores = (
            alpha_next[start, sequence]
            + beta[start + length, sequence]
            - log_z[sequence]
        )
        transition_log_probs = (
            (alpha - log_z)[:-1, :, :, None]
            + self.transitions
            + beta_next[:-1, :, None, :]
        )
        marginals = np.exp(context_scores + segment_scores[start, length - 1, sequence])
        return marginals, np.exp(transition_log_probs).sum(axis=(0, 1))

    def contenders(self, lattice: Lattice) -> list[tuple[int, int, int, int, float]]:
        """Return the (sequence, start, end, label, score) candidates that may be on a best path.

        The rest are pruned: whatever their neighbors, labeling their tokens ``OUTSIDE`` scores at
        least as high.
        """
        scores = self.scores(lattice)
        rows, labels = np.nonzero(scores + self._neighbour_gain > 0)
        sequence, start, length = (column[rows] for column in lattice[:3])
        columns = sequence, start, start + length, labels, scores[rows, labels]
        return list(zip(*(column.tolist() for column in columns), strict=True))

    def best_path(
        self, candidates: list[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Viterbi-decode a sequence's (start, end, label, score) tuples to (start, end, label)."""
        transitions = self.transitions.tolist()
        candidates = sorted(candidates)
        # A path is (score, last entity index). ``best_outside`` is the best one ending in OUTSIDE.
        best_outside = (0.0, -1)
        open_paths = []
        paths_by_end = defaultdict(list)
        backpointers = []
        for index, (start, end, label, score) in enumerate(candidates):
            while open_paths and open_paths[0][0] < start:
                best_outside = max(best_outside, heapq.heappop(open_paths)[1:])
            predecessors = [(OUTSIDE, *best_outside), *paths_by_end[start]]
            best, last = max(
                (total + transitions[prev_label][label], last)
                for prev_label, total, last in predecessors
            )
            backpointers.append(last)
            paths_by_end[end].append((label, best + score, index))
            heapq.heappush(
                open_paths, (end, best + score + transitions[label][OUTSIDE], index)
            )

        path, (_, last) = [], max([best_outside, *(path[1:] for path in open_paths)])
        while last >= 0:
            path.append(candidates[last][:3])
            last = backpointers[last]
        return path[::-1]


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -50)).sum(axis=0))
