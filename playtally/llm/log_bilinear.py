"""Log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

Each context embedding is multiplied by a position-specific matrix, and the results are summed into
a predicted vector. Its dot product with an output embedding scores that output relative to its
unigram probability. Symbols are binned into classes by frequency, and the model predicts the class
and then the symbol within it. This reduces exact normalisation to two small matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, sigmoid

# Sharing one draw of noise samples across tokens lets a single matrix product score them all.
_TOKENS_PER_DRAW = 32
_NUM_NOISE_SAMPLES = 8

# Each embedding's summed gradient is divided by its expected count in the batch plus this term.
_DAMPING = 20.0
_MAX_STEP = 0.2

_SCORE_BATCH_SIZE = 2**16
_LOGITS_PER_BATCH = 2**16


@dataclass(frozen=True)
class ModelShape:
    """Context length, embedding dimension (must be even) and number of frequency classes."""

    context: int = 3
    dimensions: int = 16
    classes: int = 64


class LogBilinear:
    """A log-bilinear model with a `unigram` prior and all parameters stored in `weights`.

    If `weights` is omitted, random input and zero output embeddings reproduce the unigram model.
    """

    def __init__(
        self, unigram: np.ndarray, shape: ModelShape, weights: np.ndarray | None = None
    ):
        self.shape, self._symbols = shape, len(unigram)
        self._cumulative = np.cumsum(unigram)[:-1]
        sqrt_probs = np.sqrt(unigram)
        bins = (
            (np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum() * shape.classes
        ).astype(int)
        self._class_of = np.unique(bins, return_inverse=True)[1]
        self._class_bounds = lengths_to_offsets(np.bincount(self._class_of))
        # Output rows are symbols, then classes. Input rows are symbols, then a start-of-text token.
        self._priors = np.concatenate([unigram, np.bincount(self._class_of, unigram)])
        self._input_uses = shape.context * np.append(unigram, unigram.max())

        sizes = [
            len(self._input_uses),
            len(self._priors),
            shape.context * shape.dimensions,
        ]
        is_new = weights is None
        self.weights = (
            np.zeros((sum(sizes), shape.dimensions), np.float32) if is_new else weights
        )
        self._inputs, self._outputs, self._positions = np.split(
            self.weights, np.cumsum(sizes[:2])
        )
        if is_new:
            self._inputs[:] = np.random.default_rng(0).normal(
                0, 0.2, self._inputs.shape
            )
            self._positions[:] = np.tile(np.eye(shape.dimensions), (shape.context, 1))
            self._positions /= np.sqrt(shape.context)

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's context, most recent first, within texts delimited by `offsets`."""
        contexts = np.empty((len(symbols), self.shape.context), np.int32)
        shifted = symbols
        for position in range(self.shape.context):
            shifted = np.roll(shifted, 1)
            shifted[offsets[:-1]] = self._symbols
            contexts[:, position] = shifted
        return contexts

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self._inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = embedded @ self._positions
        # Fix the last component at 1 so each output embedding's last component acts as its bias.
        predicted[:, -1] = 1
        return embedded, predicted

    def learn(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        batch_size: int,
        lr: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one epoch of stochastic gradient ascent over the shuffled tokens."""
        num_draws = -(-len(symbols) // _TOKENS_PER_DRAW)
        order = np.resize(rng.permutation(len(symbols)), (num_draws, _TOKENS_PER_DRAW))
        for batch in np.array_split(
            order, min(num_draws, max(1, len(symbols) // batch_size))
        ):
            noise = np.searchsorted(
                self._cumulative, rng.random((len(batch), _NUM_NOISE_SAMPLES))
            )
            indices = batch.ravel()
            self._step(contexts.take(indices, axis=0), symbols[indices], noise, lr)

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray, lr: float
    ) -> None:
        """Take one gradient step to separate `targets` and their classes from unigram `noise`."""
        batch_size = len(targets)
        dimensions = self.shape.dimensions
        embedded, predicted = self._predict(contexts)
        predicted_by_draw = predicted.reshape(len(noise), -1, dimensions)
        noise_log_odds = np.float32(np.log(noise.shape[1]))
        class_ids = [
            self._symbols + self._class_of[symbols] for symbols in (targets, noise)
        ]

        predicted_grad = np.zeros_like(predicted)
        input_grad = np.zeros_like(self._inputs)
        output_grad = np.zeros_like(self._outputs)
        for pos_ids, neg_ids in ((targets, noise), class_ids):
            pos_vectors, neg_vectors = (
                self._outputs.take(x, axis=0) for x in (pos_ids, neg_ids)
            )
            pos_grad = sigmoid(
                noise_log_odds - np.einsum("ij,ij->i", predicted, pos_vectors)
            )[:, None]
            neg_grad = -sigmoid(predicted_by_draw @ neg_vectors.mT - noise_log_odds)
            predicted_grad += np.multiply(pos_grad, pos_vectors, out=pos_vectors)
            predicted_grad += (neg_grad @ neg_vectors).reshape(batch_size, dimensions)
            _scatter_add(
                output_grad, pos_ids, np.multiply(pos_grad, predicted, out=pos_vectors)
            )
            _scatter_add(output_grad, neg_ids, neg_grad.mT @ predicted_by_draw)
        predicted_grad[:, -1] = 0
        for context_ids, matrix in zip(
            contexts.T, np.split(self._positions, self.shape.context)
        ):
            _scatter_add(input_grad, context_ids, predicted_grad @ matrix.T)

        _apply_gradient(self._outputs, output_grad, batch_size * self._priors, lr)
        _apply_gradient(self._inputs, input_grad, batch_size * self._input_uses, lr)
        self._positions += np.clip(
            embedded.T @ predicted_grad * (0.25 * lr / batch_size),
            -_MAX_STEP,
            _MAX_STEP,
        )

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural log probability of each symbol given its context."""
        result = np.empty(len(symbols))
        for start in range(0, len(symbols), _SCORE_BATCH_SIZE):
            batch = slice(start, start + _SCORE_BATCH_SIZE)
            classes = self._class_of[symbols[batch]]
            order = np.argsort(classes.astype(np.int16), kind="stable")
            predicted = self._predict(contexts[batch].take(order, axis=0))[1]
            targets = symbols[batch][order]
            class_rows = slice(self._symbols, len(self._priors))
            log_probs = self._log_softmax(
                class_rows, predicted, self._symbols + classes[order]
            )
            token_offsets = lengths_to_offsets(np.bincount(classes))
            class_offsets = self._class_bounds
            for i in range(len(token_offsets) - 1):
                rows = slice(*token_offsets[i : i + 2])
                bounds = class_offsets[i : i + 2]
                log_probs[rows] += self._log_softmax(
                    slice(*bounds), predicted[rows], targets[rows]
                )
            result[start + order] = log_probs
        return result

    def _log_softmax(
        self, outputs: slice, predicted: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        vectors = self._outputs[outputs].copy()
        vectors[:, -1] += np.log(self._priors[outputs])
        log_probs = np.empty(len(targets))
        batch_size = max(1, _LOGITS_PER_BATCH // len(vectors))
        for start in range(0, len(targets), batch_size):
            batch = slice(start, start + batch_size)
            logits = vectors @ predicted[batch].T
            logits -= logits.max(axis=0)
            target_logits = logits[
                targets[batch] - outputs.start, np.arange(logits.shape[1])
            ]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs


def _scatter_add(table: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Apply `table[rows] += vectors`, accumulating over duplicate row indices.

    `np.add.at` is only fast on a single column, so column pairs are viewed as complex numbers.
    """
    rows = rows.ravel().astype(np.intp)
    columns = table.view(np.complex64).T
    for column, values in zip(
        columns, vectors.reshape(len(rows), -1).view(np.complex64).T
    ):
        np.add.at(column, rows, values)


def _apply_gradient(
    table: np.ndarray, gradient: np.ndarray, expected_counts: np.ndarray, lr: float
) -> None:
    gradient *= (lr / (expected_counts + _DAMPING)).astype(np.float32)[:, None]
    table += np.clip(gradient, -_MAX_STEP, _MAX_STEP, out=gradient)
