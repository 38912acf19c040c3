"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and a cell is a pair of codewords, so two codebooks of
size K give K^2 cells. A vector is assigned to its nearest cell and probes other cells in order of
distance, up to `margin` farther than the nearest. The margin is calibrated to a target recall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playtally.llm.arrays import lengths_to_offsets

_LLOYD_STEPS = 12
_DISTANCES_PER_BATCH = 2**21
_CALIBRATION_PAIRS = 8192
_CALIBRATION_QUERIES = 1024


def _split_batches(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) * num_columns // _DISTANCES_PER_BATCH)


def _excess_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared point-to-codeword distances, minus each point's minimum."""
    distances = (codebook**2).sum(axis=1) - 2 * points @ codebook.T
    return distances - distances.min(axis=1, keepdims=True)


def _fit_codebook(
    points: np.ndarray, size: int, min_sq_distance: float, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids, dropping any within `min_sq_distance` of an earlier one.

    Such centroids would split a cluster of near-duplicates, forcing them to probe all of its cells.
    """
    centroids = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(_LLOYD_STEPS):
        batches = _split_batches(points, len(centroids))
        nearest = np.concatenate(
            [_excess_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = (sums[counts > 0] / counts[counts > 0, None]).astype(np.float32)
        sq_norms = (centroids**2).sum(axis=1)
        is_close = (
            sq_norms[:, None] + sq_norms - 2 * centroids @ centroids.T < min_sq_distance
        )
        centroids = centroids[~np.tril(is_close, -1).any(axis=1)]
    return centroids


def multi_sequence(
    first: np.ndarray, second: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(row, i, j)` where `first[row, i] + second[row, j] <= margin`, sorted by row and sum.

    Each row of both matrices must be sorted ascending. The frontier holds the next unvisited `j`
    for each `i`, and each iteration probes the nearest frontier cell of every active row.
    """
    first = first[:, : (first <= margin).sum(axis=1).max()]
    second = np.pad(second, [(0, 0), (0, 1)], constant_values=np.inf)
    frontier = np.zeros(first.shape, int)
    active = np.arange(len(first))
    probes = []
    while len(active):
        sums = first[active] + second[active[:, None], frontier[active]]
        within_margin = sums.min(axis=1) <= margin
        active = active[within_margin]
        nearest = sums.argmin(axis=1)[within_margin]
        probes.append(np.stack([active, nearest, frontier[active, nearest]]))
        frontier[active, nearest] += 1
    probes = np.hstack(probes)
    return tuple(probes[:, np.argsort(probes[0], kind="stable")])


@dataclass(frozen=True)
class MultiIndex:
    """One codebook per vector half, and the margin for probing beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def _excesses(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.array_split(unit_vectors, 2, axis=1)
        return [
            _excess_distances(half, codebook)
            for half, codebook in zip(halves, self.codebooks)
        ]

    def visits(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell ids each vector probes, nearest first, and the per-vector offsets."""
        cells, counts = [], []
        for batch in _split_batches(unit_vectors, len(self.codebooks[0])):
            distances = self._excesses(batch)
            orders = [
                np.argsort(half_distances, axis=1) for half_distances in distances
            ]
            sorted_distances = [
                np.take_along_axis(d, order, 1) for d, order in zip(distances, orders)
            ]
            rows, i, j = multi_sequence(*sorted_distances, self.margin)
            cells.append(
                orders[0][rows, i] * len(self.codebooks[1]) + orders[1][rows, j]
            )
            counts.append(np.bincount(rows))
        return np.concatenate(cells), lengths_to_offsets(np.concatenate(counts))

    def margins_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the smallest margin per pair at which either unit vector probes the other's cell."""

        def get_probe_margin(
            queries: list[np.ndarray], targets: list[np.ndarray]
        ) -> np.ndarray:
            rows = np.arange(len(targets[0]))
            return sum(
                query[rows, target.argmin(axis=1)]
                for query, target in zip(queries, targets)
            )

        margins = []
        for batch in _split_batches(np.arange(len(left)), len(self.codebooks[0])):
            left_dists = self._excesses(left[batch])
            right_dists = self._excesses(right[batch])
            margins.append(
                np.minimum(
                    get_probe_margin(left_dists, right_dists),
                    get_probe_margin(right_dists, left_dists),
                )
            )
        return np.concatenate(margins)


def _synthesize_threshold_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to cosine `threshold` along the data's variation."""
    anchors, starts, ends = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    tangents = ends - starts + rng.normal(0, 1e-4, anchors.shape)
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True) + 1e-30
    return anchors, (
        threshold * anchors + np.sqrt(1 - threshold**2) * tangents
    ).astype(np.float32)


def _sample_true_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with their least similar match in the sample, found by brute force."""
    query_ids, match_ids = [], []
    for queries in _split_batches(
        rng.permutation(len(sample))[:_CALIBRATION_QUERIES], len(sample)
    ):
        cosines = sample[queries] @ sample.T
        cosines[cosines < threshold] = cosines[np.arange(len(queries)), queries] = (
            np.inf
        )
        has_match = np.isfinite(cosines.min(axis=1))
        query_ids.append(queries[has_match])
        match_ids.append(cosines.argmin(axis=1)[has_match])
    return sample[np.concatenate(query_ids)], sample[np.concatenate(match_ids)]


def fit_multi_index(
    sample: np.ndarray, num_codewords: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Fit both codebooks on unit vectors and find the smallest margin that meets `target_recall`.

    The target must hold for true matches and for pairs exactly at the cosine `threshold`. Recall on
    the training points is optimistic, so it is measured on a held-out third of the sample.
    """
    rng = np.random.default_rng(0)
    sample = rng.permutation(sample)
    held_out = sample[: len(sample) // 3 + 1]
    training = sample[len(sample) // 3 :]
    halves = np.array_split(training, 2, axis=1)
    codebooks = tuple(
        _fit_codebook(half, num_codewords, 1 - threshold, rng) for half in halves
    )
    index, margin = MultiIndex(codebooks, 0.0), 0.0
    for find_pairs in (_synthesize_threshold_pairs, _sample_true_pairs):
        left, right = find_pairs(held_out, threshold, rng)
        if len(left):
            margins = index.margins_needed(left, right)
            margin = max(
                margin, float(np.quantile(margins, target_recall, method="higher"))
            )
    # Add a small tolerance for float32 rounding error.
    return MultiIndex(codebooks, margin + 1e-6)
