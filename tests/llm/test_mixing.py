"""Test source targets against a reference allocation, and proportions in every mix prefix."""

from __future__ import annotations

from collections import Counter

import pytest

from playtally.llm.mixing import assign_cyclic_weights, plan_mix
from playtally.llm.plans import plan_production_mix, read_table, source_mix
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
    words_of,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget, epochs):
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if weights[source] * per_weight > epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weights[source] * per_weight for source in uncapped
            }
        targets |= {source: epochs * sizes[source] for source in over_cap}
    return targets


def test_source_usage_is_within_one_document_of_target(spark, medium_dir):
    sizes = Counter()
    for doc in read_table(spark, medium_dir, "documents").collect():
        sizes[doc.source] += len(words_of(doc.text))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    usage = source_mix(spark, medium_dir).collect()
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in usage)
    assert sum(row.taken for row in usage) <= 1.5 * sum(sizes.values())
    for source, target in targets.items():
        rows = [row for row in usage if row.source == source]
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_every_prefix_matches_weights_and_order_is_deterministic(cluster_like):
    rows = [
        (n, generate_text(n, 1 + n % 9), "hot" if n % 3 else "cold") for n in range(900)
    ]
    docs = cluster_like.createDataFrame(rows, DOCS_SCHEMA)
    weights = cluster_like.createDataFrame(
        [("hot", 1.0), ("cold", 2.0)], WEIGHTS_SCHEMA
    )
    mixed = (
        plan_mix(docs, weights, budget_share=0.9, max_epochs=2).documents().collect()
    )
    word_counts = Counter()
    for doc in mixed:
        word_counts[doc.source] += len(words_of(doc.text))
        assert (
            abs(word_counts["hot"] - word_counts["cold"] / 2) <= 9
            or word_counts["cold"] == 2 * 1200
        )
    # The "cold" source reaches its two-epoch cap, so "hot" fills the remaining budget.
    assert word_counts["cold"] == 2 * 1200 and 0 <= 0.9 * 4500 - word_counts.total() < 9
    cold_ids = [doc.doc_id for doc in mixed if doc.source == "cold"]
    assert sorted(cold_ids[:300]) == list(range(0, 900, 3)) != cold_ids[:300]
    assert plan_mix(docs.repartition(5), weights, 0.9, 2).documents().collect() == mixed


def test_oversized_document_does_not_cause_other_sources_to_exceed_targets(spark):
    rows = [
        (0, generate_text(0, 100_000), "book"),
        *((n, generate_text(n, 100), "web") for n in range(1, 201)),
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    usage = plan_mix(docs, assign_cyclic_weights(docs, [1]), budget_share=0.125).usage()
    totals_df = usage.groupBy("source", "target").sum("taken")
    assert collect_sorted_rows(totals_df) == [
        ("book", 7500.0, 0),
        ("web", 7500.0, 7500),
    ]


def test_edge_case_rows_are_sized_and_returned_unchanged(spark):
    rows = [
        (doc_id, text, None) for doc_id in (None, 1, 1) for text in EDGE_CASE_TEXTS
    ] + [(2, "a b", "x")]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    weights = assign_cyclic_weights(docs, (3, 1))
    assert dict(weights.collect()) == {"x": 3.0, None: 1.0}
    mix = plan_mix(docs, weights, budget_share=5, max_epochs=2)
    expected = [(doc_id, len(words_of(text)), 2) for doc_id, text, _ in rows]
    assert collect_sorted_rows(
        mix.usage().select("doc_id", "size", "copies")
    ) == sorted(expected, key=repr)
    assert collect_sorted_rows(mix.documents()) == collect_sorted_rows(docs.union(docs))


def test_sources_with_zero_nan_or_missing_weight_are_not_sampled(spark):
    docs = spark.createDataFrame(
        [(n, "a b", source) for n, source in enumerate("abcd")], DOCS_SCHEMA
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("c", float("nan"))], WEIGHTS_SCHEMA
    )
    usage = plan_mix(docs, weights).usage().select("source", "target", "taken")
    assert collect_sorted_rows(usage) == [
        ("a", 2.0, 2),
        ("b", 0.0, 0),
        ("c", 0.0, 0),
        ("d", 0.0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = plan_production_mix(spark.createDataFrame([], DOCS_SCHEMA))
    assert (
        collect_sorted_rows(mix.usage()) == collect_sorted_rows(mix.documents()) == []
    )
