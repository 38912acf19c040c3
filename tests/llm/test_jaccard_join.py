"""Test the Jaccard join against brute force, and candidate pruning on a near-duplicate cluster."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from playtally.llm import jaccard_join, set_families
from playtally.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from playtally.llm.plans import read_table, shingle_groups
from playtally.llm.skip_index import probe_posting_lists
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    compute_degrees_and_components,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
    words_of,
)


def brute_force(texts, width=5, percent=75):
    """Compute `(doc_id, n_shingles, component_id, n_links)` by comparing all pairs."""
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingles), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]
    degrees, components = compute_degrees_and_components(len(shingles), edges)
    return [
        (n, len(shingles[n]), components[n], degrees[n]) for n in range(len(shingles))
    ]


def apply_random_edits(text, num_edits, rng, vocabulary=10**6):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(vocabulary)}"
        ]
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled():
    """Generate borderline near-duplicate chains, a shared passage, duplicates and edge cases."""
    rng = random.Random(0)
    texts = [generate_text(seed, rng.choice([8, 40, 120])) for seed in range(12)]
    for _ in range(330):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.randrange(4), rng, vocabulary=3)
        )
    texts += [
        f"{generate_text(50, 60)} {generate_text(n, n % 30)}" for n in range(100, 190)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO\twords ", texts[0].upper()]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def tiny_limits(monkeypatch):
    """Force the paths for long posting lists, large families and failed leader selection."""
    monkeypatch.setattr(jaccard_join, "SEGMENT_ENTRIES", 3)
    monkeypatch.setattr(jaccard_join, "PACK_TOKENS", 600)
    monkeypatch.setattr(set_families, "_MAX_TURNED_DOWN", 8)


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_finds_all_near_duplicate_pairs(
    cluster_like, tangled, tiny_limits, width, percent
):
    docs = with_clashing_columns(documents(cluster_like, tangled))
    result = find_near_duplicate_groups(docs, width, percent, count_links=True)
    assert sorted(map(tuple, result.collect())) == brute_force(tangled, width, percent)


def test_groups_match_brute_force_without_link_counts(spark, tangled, tiny_limits):
    result = find_near_duplicate_groups(documents(spark, tangled))
    assert sorted(map(tuple, result.collect())) == [
        row[:3] for row in brute_force(tangled)
    ]


def test_shingle_groups_match_brute_force(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents").orderBy("doc_id").collect()
    expected = [row[:3] for row in brute_force([doc.text for doc in docs])]
    assert sorted(map(tuple, shingle_groups(spark, medium_dir).collect())) == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        long_text,
        long_text + " end",
        long_text + " " + generate_text(2, 70_000),
    ]
    result = (
        find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in result] == [0, 0, 2, 2, 4]


def test_near_duplicate_cluster_leaves_few_candidates_to_verify(spark, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(tiles, *args):
        candidate_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    docs = documents(
        spark, [apply_random_edits(generate_text(0, 200), 2, rng) for _ in range(3000)]
    )
    assert find_near_duplicate_groups(docs).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(candidate_counts) < 100


def test_probe_posting_lists_returns_exactly_size_compatible_pairs():
    list_ids, sizes, max_sizes = (
        np.random.default_rng(0).integers([-3, 20, 15], [3, 40, 45], (300, 3)).T
    )
    pairs = {
        frozenset(pair)
        for batch in probe_posting_lists(list_ids, sizes, max_sizes)
        for pair in zip(*batch)
    }
    within_bound = np.equal.outer(list_ids, list_ids) & np.greater_equal.outer(
        max_sizes, sizes
    )
    assert pairs == set(map(frozenset, np.argwhere(within_bound & within_bound.T)))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    unique_text = generate_text(3, 100)
    retained_rows = [
        (3, text + " x"),
        (None, other_text),
        (3, unique_text),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [(3, text + " x"), (5, text), (None, text), (None, other_text)]
    docs, expected = (
        with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string"))
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_no_matches(spark, texts):
    result = find_near_duplicate_groups(documents(spark, texts), count_links=True)
    assert collect_sorted_rows(result) == brute_force(texts)
