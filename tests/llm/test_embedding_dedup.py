"""Test embedding deduplication against brute force, plus multi-index traversal and recall."""

from __future__ import annotations

import numpy as np
import pytest

from playtally.llm import cell_tiles
from playtally.llm.embedding_dedup import measure_recall, find_near_duplicate_vectors
from playtally.llm.multi_index import fit_multi_index, multi_sequence
from tests.llm.helpers import (
    compute_degrees_and_components,
    collect_sorted_rows,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to `vectors`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors, labels):
    rows = [(n, vector.tolist(), int(labels[n])) for n, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS_SCHEMA)


def brute_force(vectors, labels):
    is_match = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    return compute_degrees_and_components(
        len(vectors), np.argwhere(np.triu(is_match, 1)).tolist()
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(1500, 32)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:750], 0.9801, rng),
            rotate_to_cosine(base[750:], 0.9799, rng),
        ]
    )
    df = table(spark, vectors, np.zeros(3000))
    result = find_near_duplicate_vectors(df, cell_size=8)
    degrees = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    true_degrees = np.array(brute_force(vectors, np.zeros(3000))[0])
    assert (degrees <= true_degrees).all() and degrees.sum() > 0.97 * true_degrees.sum()
    recall = measure_recall(df, result, every=2, tile_size=500)
    assert recall == degrees[::2].sum() / true_degrees[::2].sum()


def test_clusters_chains_and_duplicates_match_brute_force_across_tiles(cluster_like):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(200, 16)))
    cluster = rotate_to_cosine(
        np.tile(base[:1], (150, 1)), rng.choice([0.991, 0.9955], (150, 1)), rng
    )
    angles = np.arange(25)[:, None] * 0.11
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[9]
    vectors = np.vstack(
        [base, cluster, chain, cluster[:40], 7 * base[:20], base[20:40]]
    )
    labels = np.arange(len(vectors)) >= len(vectors) - 20
    result = find_near_duplicate_vectors(
        table(cluster_like, vectors, labels),
        target_recall=1.0,
        cell_size=8,
        tile_size=32,
    )
    degrees, components = brute_force(vectors, labels)
    expected = [
        (n, degrees[n], components[n], components[n] == n) for n in range(len(vectors))
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tile_row_counts = []
    original_tiles = cell_tiles._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(cell_tiles, "_tiles", tiles_spy)
    base = normalize_vectors(rng.normal(size=(100, 32)))
    vectors = np.vstack(
        [base, rotate_to_cosine(np.tile(base[:1], (4000, 1)), 0.997, rng)]
    )
    result = find_near_duplicate_vectors(
        table(spark, vectors, np.zeros(4100)), tile_size=64
    )
    assert dict(result.groupBy("n_links").count().collect()) == {0: 99, 4000: 4001}
    assert tile_row_counts[0] < 4 * len(vectors)


def test_invalid_rows_are_unmatched_and_duplicate_rows_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    matched = [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    result = find_near_duplicate_vectors(
        with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    assert collect_sorted_rows(result) == sorted(unmatched + matched, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA))
        )
        == []
    )


def test_multi_sequence_visits_exactly_cells_within_margin_nearest_first():
    first, second = np.sort(np.random.default_rng(2).random((2, 40, 9)), axis=2)
    rows, i, j = multi_sequence(first, second, 0.8)
    for row in range(40):
        sums = np.sort(np.add.outer(first[row], second[row]), axis=None)
        visited = first[row, i[rows == row]] + second[row, j[rows == row]]
        assert visited.tolist() == sums[sums <= 0.8].tolist()


@pytest.mark.parametrize("target", [0.9, 0.99])
def test_margin_meets_target_recall_on_held_out_vectors_with_few_probes(target):
    rng = np.random.default_rng(3)
    train, held_out = np.split(normalize_vectors(rng.normal(size=(8000, 64))), 2)
    index = fit_multi_index(train, 32, 0.98, target)
    required_margins = index.margins_needed(
        held_out, rotate_to_cosine(held_out, 0.98, rng)
    )
    assert np.mean(required_margins <= index.margin) == pytest.approx(target, abs=0.03)
    assert len(index.visits(held_out)[0]) / len(held_out) < 32 * 32 / 50
