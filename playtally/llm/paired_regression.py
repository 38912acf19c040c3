"""Sparse, non-negative logistic regression with a logit pairing penalty."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, sigmoid

_L1, _L2 = 0.2, 0.3
_MAX_SWEEPS, _TOLERANCE = 100, 2e-3

# Label of a single featureless pseudo-observation that keeps the bias finite.
_PRIOR_LABEL = 0.1


class SparseBinaryMatrix(NamedTuple):
    """A binary matrix in coordinate (COO) format: the row and column index of each nonzero."""

    rows: np.ndarray
    columns: np.ndarray


def _group_by_column(
    columns: np.ndarray, values: np.ndarray, num_columns: int
) -> list[np.ndarray]:
    offsets = lengths_to_offsets(np.bincount(columns, minlength=num_columns))
    return np.split(values[np.argsort(columns, kind="stable")], offsets[1:-1])


def _sparse_difference(
    left: SparseBinaryMatrix, right: SparseBinaryMatrix
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    """Return the coordinates and signs of the nonzero entries of `left - right`."""
    packed_coords = [
        matrix.rows.astype(np.int64) << 32 | matrix.columns for matrix in (left, right)
    ]
    diff_coords = np.setxor1d(*packed_coords, assume_unique=True)
    signs = np.where(np.isin(diff_coords, packed_coords[0]), 1.0, -1.0)
    return SparseBinaryMatrix(diff_coords >> 32, diff_coords & (2**32 - 1)), signs


def _newton_step(gradient: float, hessian: float) -> float:
    return min(1.0, max(-1.0, -gradient / (hessian + 1e-9)))


def fit_paired_logistic(
    examples: SparseBinaryMatrix,
    labels: np.ndarray,
    example_weights: np.ndarray,
    pairs: tuple[SparseBinaryMatrix, SparseBinaryMatrix],
    pair_weights: np.ndarray,
    features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise log loss + squared logit gaps of `pairs` + elastic net.

    Uses active-set coordinate descent, updating only the weights that are positive or would reduce
    the loss by becoming positive.
    """
    rows_by_feature = _group_by_column(examples.columns, examples.rows, features)
    pair_diffs, signs = _sparse_difference(*pairs)
    pairs_by_feature = _group_by_column(pair_diffs.columns, pair_diffs.rows, features)
    signs_by_feature = _group_by_column(pair_diffs.columns, signs, features)

    base_rate = (example_weights @ labels + _PRIOR_LABEL) / (example_weights.sum() + 1)
    weights, bias = np.zeros(features), float(np.log(base_rate / (1 - base_rate)))
    linear_terms = np.zeros(len(labels))
    logit_gaps = np.zeros(len(pair_weights))

    def compute_loss_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        probs = sigmoid(bias + linear_terms[rows])
        row_weights = example_weights[rows]
        return row_weights @ (probs - labels[rows]), row_weights @ (probs * (1 - probs))

    for _ in range(_MAX_SWEEPS):
        residuals = example_weights * (sigmoid(bias + linear_terms) - labels)
        gradients = np.bincount(examples.columns, residuals[examples.rows], features)
        prev_weights = weights.copy()
        for feature in np.flatnonzero((weights > 0) | (gradients < -_L1)):
            rows, pair_ids, sign = (
                rows_by_feature[feature],
                pairs_by_feature[feature],
                signs_by_feature[feature],
            )
            gradient, hessian = compute_loss_derivatives(rows)
            gradient += (
                2 * pair_weights[pair_ids] @ (sign * logit_gaps[pair_ids])
                + _L1
                + _L2 * weights[feature]
            )
            hessian += 2 * pair_weights[pair_ids].sum() + _L2
            step = max(_newton_step(gradient, hessian), -weights[feature])
            weights[feature] += step
            linear_terms[rows] += step
            logit_gaps[pair_ids] += step * sign
        (gradient, hessian), bias_prob = compute_loss_derivatives(slice(None)), sigmoid(
            bias
        )
        bias += _newton_step(
            gradient + bias_prob - _PRIOR_LABEL, hessian + bias_prob * (1 - bias_prob)
        )
        if np.abs(weights - prev_weights).max(initial=0) < _TOLERANCE:
            break
    return weights, float(bias)
