"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Items are rows of a feature matrix; sequence ``i`` spans rows ``bounds[i]`` to ``bounds[i + 1]``
and is never empty. An item's emission score (``evidence``) for label 1 is linear in its own
features and in those of the previous and next items.
"""

from dataclasses import dataclass

import numpy as np

from tomelens.llm.training import minimize_adam, sigmoid

_TRAINING_STEPS = 120


def _forward_messages(
    evidence: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Compute each item's incoming forward message in log-odds, excluding its own emission score."""
    longest_first = np.argsort(-np.diff(bounds))
    starts = bounds[:-1][longest_first]
    lengths = np.diff(bounds)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    messages = np.zeros(len(evidence))
    for step in range(1, len(active_counts)):
        previous = starts[: active_counts[step]] + (step - 1)
        belief = messages[previous] + evidence[previous]
        messages[previous + 1] = np.logaddexp(
            trans_01, belief + trans_11
        ) - np.logaddexp(trans_00, belief + trans_10)
    return messages


def _indices_with_predecessor(bounds: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the first of each sequence."""
    return np.delete(np.arange(bounds[-1]), bounds[:-1])


def forward_backward(
    evidence: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of label 1 for each item and the 2 x 2 marginals of each adjacent pair."""
    forward = evidence + _forward_messages(evidence, transitions, bounds)
    backward = (
        evidence
        + _forward_messages(evidence[::-1], transitions.T, bounds[-1] - bounds[::-1])[
            ::-1
        ]
    )
    successors = _indices_with_predecessor(bounds)
    left = sigmoid(forward[successors - 1])
    right = sigmoid(backward[successors])
    pairwise = (
        np.stack([1 - left, left])[:, None]
        * np.exp(transitions)[:, :, None]
        * np.stack([1 - right, right])
    )
    return sigmoid(forward + backward - evidence), pairwise / pairwise.sum(axis=(0, 1))


@dataclass(frozen=True)
class ChainField:
    """A linear-chain CRF. ``weights`` has one column each for the current, previous and next item's features."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def _unpack(cls, parameters: np.ndarray) -> "ChainField":
        return cls(parameters[4:].reshape(-1, 3), parameters[:4].reshape(2, 2))

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        penalty: float = 1e-4,
        context_penalty: float = 1e-2,
    ) -> "ChainField":
        """Maximize the conditional likelihood, weighting sequences equally. With no sequences, every marginal is 0.5.

        ``penalty`` is the L2 strength for the current item's feature weights, ``context_penalty`` for all others.
        """
        lengths = np.diff(bounds)
        successors = _indices_with_predecessor(bounds)
        sample_weights = np.repeat(1 / (lengths * len(lengths)), lengths)
        observed_transitions = np.bincount(
            2 * labels[successors - 1] + labels[successors],
            sample_weights[successors],
            4,
        )
        l2_penalties = np.full(4 + 3 * features.shape[1], context_penalty)
        l2_penalties[4::3] = penalty

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            model = cls._unpack(parameters)
            unary, pairwise = forward_backward(
                model.evidence(features, bounds), model.transitions, bounds
            )
            errors = np.zeros((len(features), 3))
            errors[:, 0] = (unary - labels) * sample_weights
            errors[successors - 1, 1], errors[successors, 2] = (
                errors[successors, 0],
                errors[successors - 1, 0],
            )
            grads = [
                (pairwise @ sample_weights[successors]).ravel() - observed_transitions,
                (features.T @ errors).ravel(),
            ]
            return np.concatenate(grads) + l2_penalties * parameters

        return cls._unpack(
            minimize_adam(
                compute_gradient, np.zeros(len(l2_penalties)), _TRAINING_STEPS, rate=0.4
            )
        )

    def evidence(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        scores, previous_scores, next_scores = (features @ self.weights).T
        successors = _indices_with_predecessor(bounds)
        scores[successors] += previous_scores[successors - 1]
        scores[successors - 1] += next_scores[successors]
        return scores

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return forward_backward(
            self.evidence(features, bounds), self.transitions, bounds
        )[0]
