"""A linear-chain conditional random field over batches of sequences.

Sequences are concatenated into flat arrays and delimited by their ``lengths``. Label 0 is the
background label, which is also the implicit start and end state of every sequence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillwatch.llm.fitting import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights`` per feature and label, and label-to-label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        penalty: float = 0.05,
        transition_penalty: float = 5.0,
        max_steps: int = 60,
    ) -> LinearChainCRF:
        """Fit the model by maximizing the L2-regularized log-likelihood of ``labels``.

        ``features`` has one row of feature indices per template, and ``shape`` is
        ``(n_features, n_labels)``.
        """
        n_features, n_labels = shape
        steps = _rows_by_position(lengths)
        token_idx = np.arange(len(labels))
        padded_labels = np.insert(
            labels, np.append(0, np.cumsum(lengths[lengths > 0])), 0
        )
        observed = np.zeros((n_labels, n_labels))
        np.add.at(observed, (padded_labels[:-1], padded_labels[1:]), 1)
        penalties = np.repeat([penalty, transition_penalty], [n_features, n_labels])[
            :, None
        ]

        def objective(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = flat_params.reshape(-1, n_labels)
            model = cls(params[:n_features], params[n_features:])
            scores = model.scores(features)
            log_z, residuals, expected = _forward_backward(
                scores, model.transitions, steps
            )
            loss = (
                log_z
                - scores[token_idx, labels].sum()
                - (observed * model.transitions).sum()
            )
            residuals[token_idx, labels] -= 1
            weight_grad = [
                sum(
                    np.bincount(template, residual, n_features) for template in features
                )
                for residual in residuals.T.copy()
            ]
            grad = (
                np.vstack([np.transpose(weight_grad), expected - observed])
                + penalties * params
            )
            return loss + (penalties * params**2).sum() / 2, grad.ravel()

        params = minimize(objective, (n_features + n_labels) * n_labels, max_steps)
        return cls(
            *np.split(params.reshape(-1, n_labels).astype(np.float32), [n_features])
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each label for each token."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the labels on the highest-scoring path of every sequence.

        If a token's background score exceeds every other label's by more than transitions can
        offset, every optimal path labels it as background. Sequences are split at those tokens and
        Viterbi runs only on the segments between them, giving the same paths at far lower cost.
        """
        trans = self.transitions
        max_gain = (trans - trans[:, :1]).max(axis=0) + (trans - trans[:1]).max(axis=1)
        upper_bound = scores[:, 1] + max_gain[1]
        for label in range(2, len(trans)):
            np.maximum(upper_bound, scores[:, label] + max_gain[label], out=upper_bound)
        ambiguous = np.flatnonzero(upper_bound >= scores[:, 0])
        sequence_ids = np.searchsorted(np.cumsum(lengths), ambiguous, side="right")
        starts = np.flatnonzero(np.diff(ambiguous + sequence_ids, prepend=-2) > 1)

        labels = np.zeros(len(scores), np.int8)
        labels[ambiguous] = viterbi(
            scores[ambiguous], trans, np.diff(starts, append=len(ambiguous))
        )
        return labels


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring labels, vectorized across sequences at each token position."""
    steps = _rows_by_position(lengths)
    best = scores.astype(np.float64)
    labels = np.zeros(len(scores), np.int8)
    best[steps[0]] += transitions[0]
    for rows in steps[1:]:
        best[rows] += (best[rows - 1, :, None] + transitions).max(axis=1)
    next_labels = np.zeros(len(steps[0]), np.int8)
    for rows in reversed(steps):
        labels[rows] = (best[rows] + transitions.T[next_labels[: len(rows)]]).argmax(
            axis=1
        )
        next_labels[: len(rows)] = labels[rows]
    return labels


def _rows_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Return row indices per token position, longest sequence first. The last entry is empty."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    batch_sizes = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0) + 1)
    )
    return [starts[:count] + position for position, count in enumerate(batch_sizes)]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, label marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    emit = np.exp(scores - max_scores)
    trans = np.exp(transitions)
    previous = np.zeros_like(emit)
    forward = np.empty_like(emit)
    scale = np.empty_like(max_scores)
    previous[steps[0], 0] = 1
    for rows, next_rows in pairwise(steps):
        unnormalized = previous[rows] @ trans * emit[rows]
        scale[rows] = unnormalized.sum(axis=1, keepdims=True)
        forward[rows] = unnormalized / scale[rows]
        previous[next_rows] = forward[next_rows - 1]

    last = np.concatenate(
        [steps[-1], *(rows[len(next_rows) :] for rows, next_rows in pairwise(steps))]
    )
    final_scale = forward[last] @ trans[:, :1]
    backward = np.empty_like(emit)
    backward[last] = trans[:, 0] / final_scale
    for rows in reversed(steps[1:]):
        backward[rows - 1] = emit[rows] * backward[rows] / scale[rows] @ trans.T

    posterior = forward * backward
    expected = previous.T @ (emit * backward / scale) * trans
    expected[:, 0] += posterior[last].sum(axis=0)
    return (
        max_scores.sum() + np.log(scale).sum() + np.log(final_scale).sum(),
        posterior,
        expected,
    )
