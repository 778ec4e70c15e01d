"""A linear-chain conditional random field (CRF) with binary labels.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001). A label sequence scores
``features @ weights`` for each item labeled 1, plus ``transitions[a, b]`` for each transition from
label ``a`` to label ``b``.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 1."""
        emissions = (features @ self.weights).tolist()
        transitions = self.transitions.ravel().tolist()
        labels = []
        for start, end in pairwise(offsets.tolist()):
            labels += _viterbi(emissions[start:end], *transitions)
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each item's probability of label 1 and the expected transition counts using forward-backward.

        ``features`` holds equal-length sequences and has shape ``(n_sequences, length, n_features)``.
        """
        n_sequences, length, _ = features.shape
        emissions = np.stack(
            [np.zeros((length, n_sequences)), (features @ self.weights).T], axis=-1
        )
        log_potentials = self.transitions + emissions[1:, :, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(length - 1):
            forward_scores = forward[t, :, :, None] + log_potentials[t]
            forward[t + 1] = np.logaddexp(forward_scores[:, 0], forward_scores[:, 1])
            backward_scores = log_potentials[-1 - t] + backward[-1 - t, :, None, :]
            backward[-2 - t] = np.logaddexp(
                backward_scores[..., 0], backward_scores[..., 1]
            )
        backward -= np.logaddexp(forward[-1, :, :1], forward[-1, :, 1:])
        pairwise_marginals = np.exp(
            forward[:-1, :, :, None] + log_potentials + backward[1:, :, None, :]
        )
        return np.exp(forward + backward)[..., 1].T, pairwise_marginals.sum(axis=(0, 1))

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.5,
        n_steps: int = 120,
    ) -> "ChainCrf":
        """Fit a new model to labeled sequences with Adam, maximizing likelihood under a Gaussian prior around this one."""
        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        prior_mean = np.append(self.weights, self.transitions)
        params = prior_mean.copy()
        first_moment = 0.0
        second_moment = 0.0
        model = self
        for step in range(1, n_steps + 1):
            probabilities, expected_counts = model.marginals(features)
            weight_gradient = np.tensordot(labels - probabilities, features, 2)
            gradient = np.append(
                weight_gradient, observed_counts - expected_counts.ravel()
            ) - l2_penalty * (params - prior_mean)
            first_moment = 0.8 * first_moment + 0.2 * gradient
            second_moment = 0.95 * second_moment + 0.05 * gradient**2
            learning_rate = 0.3 * (1 - step / n_steps)
            params = params + learning_rate * first_moment / (1 - 0.8**step) / (
                np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
            )
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model


def _viterbi(
    emissions: list[float],
    trans_00: float,
    trans_01: float,
    trans_10: float,
    trans_11: float,
) -> list[bool]:
    if not emissions:
        return []
    score_0 = 0.0
    score_1 = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        backpointers.append(
            (
                score_1 + trans_10 >= score_0 + trans_00,
                score_1 + trans_11 >= score_0 + trans_01,
            )
        )
        score_0, score_1 = (
            max(score_0 + trans_00, score_1 + trans_10),
            max(score_0 + trans_01, score_1 + trans_11) + emission,
        )
    labels = [score_1 >= score_0]
    for previous_labels in reversed(backpointers):
        labels.append(previous_labels[labels[-1]])
    return labels[::-1]
