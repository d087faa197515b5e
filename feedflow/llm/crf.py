"""A linear-chain conditional random field (CRF) with two tags: inside a span and outside.

A tag sequence's score is the sum of the attribute weights and a bias for each inside token, plus
the transition weight ``stay`` for each pair of adjacent inside tokens. With two tags, the other
transition weights would only shift the bias.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class TokenSequences:
    """A batch of concatenated token sequences."""

    attributes: np.ndarray
    """One row per attribute type, holding each token's weight index, or -1 if absent."""
    is_first: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """CRF parameters. The last attribute weight is zero, so index -1 contributes nothing."""

    weights: np.ndarray
    bias: float
    stay: float

    def marginals(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(inside) and P(inside and previous inside) per token by forward-backward."""
        emission_scores = self.weights[sequences.attributes].sum(axis=0) + self.bias
        emission_odds = np.exp(np.clip(emission_scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        transition_factor = np.exp(self.stay)
        forward = _compute_forward_messages(
            emission_odds, transition_factor, sequences.is_first
        )
        backward = _compute_forward_messages(
            emission_odds[::-1],
            transition_factor,
            np.roll(sequences.is_first, -1)[::-1],
        )[::-1]
        odds = forward * backward / emission_odds
        prev_forward = np.where(sequences.is_first, 0.0, np.roll(forward, 1))
        both_inside = prev_forward * backward * transition_factor
        return odds / (1 + odds), both_inside / (
            1 + prev_forward + backward + both_inside
        )


def _compute_forward_messages(
    emission_odds: np.ndarray, transition_factor: float, is_first: np.ndarray
) -> np.ndarray:
    """Compute each token's odds of being inside, given its sequence up to and including it."""
    has_prev = np.where(is_first, 0.0, 1.0)
    return _solve_recurrence(
        np.stack(
            [
                emission_odds * transition_factor * has_prev,
                emission_odds,
                has_prev,
                np.ones_like(emission_odds),
            ]
        )
    )


def _solve_recurrence(coefficients: np.ndarray) -> np.ndarray:
    """Evaluate x = (a*x + b) / (c*x + d) for each column (a, b, c, d), starting from x = 0.

    Two such steps compose into one, so recursively halving the sequence avoids a per-token loop.
    """
    num_steps = coefficients.shape[1]
    if num_steps <= 1:
        return coefficients[1] / coefficients[3]
    (a, b, c, d), (e, f, g, h) = (
        coefficients[:, 1::2],
        coefficients[:, : num_steps - 1 : 2],
    )
    composed = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
    values = np.empty(num_steps)
    values[1::2] = _solve_recurrence(composed / composed.sum(axis=0))
    prev_values = np.concatenate([[0.0], values[1 : num_steps - 1 : 2]])
    a, b, c, d = coefficients[:, 0::2]
    values[0::2] = (a * prev_values + b) / (c * prev_values + d)
    return values


def fit(
    batches: Sequence[tuple[TokenSequences, np.ndarray]],
    attribute_count: int,
    steps: int = 400,
    learning_rate: float = 1.0,
    l2: float = 1e-3,
) -> CrfModel:
    """Fit a CRF by maximising the tag likelihood with AdaGrad, cycling through the batches."""
    inside_count = sum(int(tags.sum()) for _, tags in batches)
    outside_count = sum(len(tags) for _, tags in batches) - inside_count
    # Layout: attribute weights, the zero weight for absent attributes, bias, stay.
    weights = np.zeros(attribute_count + 3)
    weights[-2] = (
        np.log(inside_count / (outside_count + 1)) if inside_count else -_MAX_LOG_ODDS
    )
    squared_grad_sum = np.ones_like(weights)

    def build_model() -> CrfModel:
        return CrfModel(weights[:-2], float(weights[-2]), float(weights[-1]))

    for step in range(max(steps, len(batches)) if inside_count else 0):
        sequences, tags = batches[step % len(batches)]
        token_probs, pair_probs = build_model().marginals(sequences)
        residuals = tags - token_probs
        inside_pairs = tags & np.roll(tags, 1) & ~sequences.is_first
        attribute_grad = sum(
            np.bincount(indices + 1, residuals, attribute_count + 1)[1:]
            for indices in sequences.attributes
        )
        attribute_grad = attribute_grad - l2 * weights[:attribute_count]
        gradient = np.concatenate(
            [
                attribute_grad,
                [0, residuals.sum(), inside_pairs.sum() - pair_probs.sum()],
            ]
        )
        squared_grad_sum += gradient**2
        weights += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return build_model()
