"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from footfall.llm.text import lengths_to_offsets, offsets_to_segment_ids

_LEARNING_RATE = 0.2
_MOMENTUM, _SMOOTHING = 0.9, 0.99


class SequenceItem(NamedTuple):
    """A sequence item's features, and whether it is in the same group as the previous item."""

    features: Sequence[Hashable]
    tied: bool


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with positive-label feature `weights` and `transitions[tied][prev][next]` scores."""

    weights: dict[Hashable, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Sequence[SequenceItem], Sequence[bool]]],
        l2_penalty: float = 0.5,
        epochs: int = 80,
    ) -> "ChainCrf":
        """Maximize the L2-regularized log-likelihood of labeled sequences using Adam."""
        corpus = _Corpus([example for example in examples if example[0]])
        params, first_moment, second_moment = np.zeros((3, 8 + len(corpus.names)))
        transitions = params[:8].reshape(2, 2, 2)
        weights = params[8:]
        for epoch in range(1, epochs + 1):
            grad = corpus.gradient(weights, transitions) + l2_penalty * params
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SMOOTHING) * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _SMOOTHING**epoch)) + 1e-8
            params -= _LEARNING_RATE * first_moment / (1 - _MOMENTUM**epoch) / scale
        return cls(dict(zip(corpus.names, weights.tolist())), transitions.tolist())

    def decode(self, sequence: Sequence[SequenceItem]) -> list[bool]:
        """Return the most probable label sequence using the Viterbi algorithm."""
        best_false = best_true = 0.0
        backpointers: list[tuple[bool, bool]] = []
        for features, tied in sequence:
            transition_scores = (
                self.transitions[tied] if backpointers else [[0.0, 0.0], [0.0, 0.0]]
            )
            (false_to_false, false_to_true), (true_to_false, true_to_true) = (
                transition_scores
            )
            false_scores = best_false + false_to_false, best_true + true_to_false
            true_scores = best_false + false_to_true, best_true + true_to_true
            backpointers.append(
                (false_scores[1] > false_scores[0], true_scores[1] > true_scores[0])
            )
            best_false = max(false_scores)
            best_true = max(true_scores) + sum(
                map(self.weights.get, features, repeat(0.0))
            )
        label, labels = best_true > best_false, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


class _Corpus:
    """Labeled sequences, concatenated to vectorize the forward-backward pass across them."""

    def __init__(
        self, examples: Sequence[tuple[Sequence[SequenceItem], Sequence[bool]]]
    ):
        items = [item for sequence, _ in examples for item in sequence]
        self.names: dict[Hashable, int] = {}
        features = [feature for item in items for feature in item.features]
        feature_ids = [
            self.names.setdefault(feature, len(self.names)) for feature in features
        ]
        self._features = np.array(feature_ids, np.int64)
        self._owners = offsets_to_segment_ids(
            lengths_to_offsets([len(item.features) for item in items])
        )
        self._tied = np.array([item.tied for item in items], np.int64)
        self._labels = np.array(
            [label for _, labels in examples for label in labels], np.int64
        )

        offsets = lengths_to_offsets([len(sequence) for sequence, _ in examples])
        positions = np.arange(len(items)) - offsets[offsets_to_segment_ids(offsets)]
        self._by_place = np.split(
            np.argsort(positions), np.cumsum(np.bincount(positions))
        )[1:-1]
        self._followers = np.flatnonzero(positions)

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the gradient (expected minus observed counts) for transitions, then features."""
        emissions, forward, backward = np.zeros((3, len(self._labels), 2))
        emissions[:, 1] = forward[:, 1] = np.bincount(
            self._owners, weights[self._features], len(emissions)
        )
        log_potentials = transitions[self._tied] + emissions[:, None, :]
        for idx in self._by_place:
            path_scores = forward[idx - 1, :, None] + log_potentials[idx]
            forward[idx] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for idx in reversed(self._by_place):
            path_scores = log_potentials[idx] + backward[idx, None, :]
            backward[idx - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])

        label_scores = forward + backward
        log_z = np.logaddexp(label_scores[:, 0], label_scores[:, 1])
        residuals = np.exp(label_scores[:, 1] - log_z) - self._labels
        idx = self._followers
        normalized_backward = (backward - log_z[:, None])[idx, None, :]
        pair_grads = np.exp(
            forward[idx - 1, :, None] + log_potentials[idx] + normalized_backward
        )
        pair_grads[np.arange(len(idx)), self._labels[idx - 1], self._labels[idx]] -= 1
        transition_grads = [
            pair_grads[self._tied[idx] == tied].sum(axis=0).ravel() for tied in (0, 1)
        ]
        feature_grads = np.bincount(
            self._features, residuals[self._owners], len(weights)
        )
        return np.concatenate([*transition_grads, feature_grads])
