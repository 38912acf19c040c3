"""Test cloned profile detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from playtally.operators import clones, joins
from playtally.plans import insights, insights_sql
from tests.compare import assert_matches_sql, rows_of
from tests.samples import make_df


def test_detects_clones_among_profiles_with_common_stats(cluster_like, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_SIZE", 4)
    rng = random.Random(0)
    common_stats = {(f"kit{n}", 1) for n in range(18)}
    profiles = {
        f"p{n}": common_stats | {(f"own{k}", rng.randrange(1, 25)) for k in range(4)}
        for n in range(200)
    }
    profiles |= {f"copy{n}": profiles["p0"] for n in range(12)}
    profiles |= {f"near{n}": profiles["p0"] | {("extra", 1)} for n in range(6)}
    profiles |= {
        f"long{n}": {(f"k{k}", 1) for k in range(1000 + 40 * n)} for n in range(3)
    }
    profiles |= {"small1": common_stats, "small2": common_stats}
    rows = [
        (uuid, "mined", *stat) for uuid, stats in profiles.items() for stat in stats
    ]
    rows += [("copy0", "used", "x", 0), ("copy1", "used", "x", None)]
    eligible_profiles = sorted(
        (uuid, stats) for uuid, stats in profiles.items() if len(stats) >= 20
    )
    pairs = combinations(eligible_profiles, 2)
    scored_pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in pairs
    )
    expected = {pair for pair in scored_pairs if pair[3] >= 0.8}

    actual = rows_of(clones.cloned_accounts(make_df(cluster_like, "counters", rows)))
    missed = expected - set(actual)
    assert len(actual) == len(expected) - len(missed)
    assert len(missed) <= 0.01 * len(expected) and all(pair[3] < 1 for pair in missed)

    groups = rows_of(clones.clone_groups(make_df(cluster_like, "counters", rows)))
    components = []
    for pair in ({a, b} for a, b, *_ in actual):
        overlapping = [group for group in components if group & pair]
        components = [group for group in components if not group & pair] + [
            pair.union(*overlapping)
        ]
    assert groups == sorted(
        (u, min(group), len(group)) for group in components for u in group
    )


def test_near_duplicate_grouping_comparisons_scale_linearly(spark, monkeypatch):
    pair_counts = Counter()
    original_verified = clones._verified

    def spy_verified(pairs_df, *args):
        pair_counts[size] += pairs_df.count()
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(clones, "_verified", spy_verified)
    for size in (300, 600):
        values = {f"p{n:03d}": [1] * 40 + [n + 1] for n in range(size)}
        rows = [
            (u, "mined", f"k{k}", value)
            for u in values
            for k, value in enumerate(values[u])
        ]
        groups = rows_of(clones.clone_groups(make_df(spark, "counters", rows)))
        assert groups == [(uuid, "p000", size) for uuid in values]
    assert pair_counts[600] < 2.5 * pair_counts[300] < 25 * 300


def test_cloned_accounts_match_reference_sql(spark, medium_dir):
    actual = insights.cloned_accounts(spark, medium_dir).toArrow()
    assert actual.num_rows > 0
    assert_matches_sql(actual, insights_sql.CLONED_ACCOUNTS_SQL, medium_dir)
