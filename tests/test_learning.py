"""Test ML models against Python reference implementations, on held-out data, and on degenerate input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.learning import anomalies, forecasts, ratings, recommendations, styles
from playtally.plans import estimates
from playtally.plans.common import load_valid_snapshots, load_input_store
from playtally.plans.estimates_sql import RETURNED_PLAYERS_SQL
from tests.compare import assert_same_rows, query_duckdb
from tests.samples import NOW, make_df, make_store

DATA_DIR_FIXTURES = ["large_dir", "awkward_dir", "empty_dir"]


def read_positive_counters(data_dir):
    sql = (
        "SELECT uuid, section, stat_key, stat_value FROM counters WHERE stat_value > 0"
    )
    return query_duckdb(sql, data_dir)


def reference_ratings(counters, num_iterations):
    wins = Counter()
    losses = Counter()
    matchups = defaultdict(Counter)
    for uuid, section, key, value in counters:
        if section in ("killed", "killed_by"):
            pair = [("player", uuid), ("mob", key)]
            winner, loser = pair if section == "killed" else reversed(pair)
            wins[winner] += value
            losses[loser] += value
            matchups[winner][loser] += value
            matchups[loser][winner] += value
    strength = dict.fromkeys(matchups, 1.0)
    for _ in range(num_iterations):
        for fighter in sorted(matchups, reverse=True):
            current = strength[fighter]
            weighted_matches = sum(
                count / (current + strength[opponent])
                for opponent, count in matchups[fighter].items()
            )
            strength[fighter] = (wins[fighter] + 1) / (
                2 / (current + 1) + weighted_matches
            )
    return [
        (*fighter, wins[fighter], losses[fighter], strength[fighter])
        for fighter in matchups
    ]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_ratings_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_ratings(read_positive_counters(data_dir), 20)
    assert_same_rows(
        estimates.mob_strength_ratings(spark, data_dir).collect(), expected
    )


def test_ratings_match_reference_when_max_listed_mobs_is_exceeded(spark, awkward_dir):
    ratings_df = ratings.fit_strength_ratings(
        load_input_store(spark, awkward_dir).counters, 3, max_listed_mobs=2
    )
    assert_same_rows(
        ratings_df.collect(), reference_ratings(read_positive_counters(awkward_dir), 3)
    )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_play_style_clusters_are_compact_around_centroids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    section_totals = defaultdict(lambda: np.zeros(8, dtype=np.int64))
    for uuid, section, _, value in read_positive_counters(data_dir):
        if section in styles.STYLE_SECTIONS:
            section_totals[uuid][styles.STYLE_SECTIONS.index(section)] += value
    actual = estimates.play_style_clusters(spark, data_dir).toPandas()
    assert dict(zip(actual.uuid, actual.activity)) == {
        uuid: row.sum() for uuid, row in section_totals.items()
    }
    assert set(actual.cluster) == set(range(5))
    profiles = np.array(
        [section_totals[uuid] / section_totals[uuid].sum() for uuid in actual.uuid]
    )
    centroids = np.array([profiles[actual.cluster == n].mean(axis=0) for n in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(actual.distance, distances[actual.index, actual.cluster])
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    if len(actual) >= 1000:
        assert (actual.distance**2).mean() <= 0.4 * profiles.var(axis=0).sum()


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_few_distinct_profiles_get_one_cluster_each(spark, different):
    exponents = [0] * 200 + list(range(different)) if different else []
    rows = [(str(n), "mined", "x", 10**6) for n in range(len(exponents))]
    rows += [
        (str(n), "used", "x", 1000**exponent - 1)
        for n, exponent in enumerate(exponents)
    ]
    actual = styles.cluster_play_styles(make_df(spark, "counters", rows)).collect()
    assert {row.cluster for row in actual} == set(range(different))
    assert [row.distance for row in actual] == pytest.approx(
        [0] * len(exponents), abs=1e-12
    )


def test_return_forecast_meets_held_out_auc_threshold(spark, large_dir):
    predictions = estimates.return_forecast(spark, large_dir).toPandas()
    held_out = predictions[predictions.held_out]
    num_positives = held_out.returned.sum()
    num_negatives = (~held_out.returned).sum()
    rank_sum = held_out.probability.rank()[held_out.returned].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.75


def test_held_out_snapshots_do_not_leak_into_return_probabilities(spark, awkward_dir):
    store = load_input_store(spark, awkward_dir)
    snapshots = load_valid_snapshots(spark, awkward_dir)
    baseline = forecasts.predict_player_return(store, snapshots, NOW).collect()
    assert_same_rows(
        [row[:3] for row in baseline], query_duckdb(RETURNED_PLAYERS_SQL, awkward_dir)
    )
    assert all(0 <= row.probability <= 1 for row in baseline)
    without_held_out_df = forecasts.predict_player_return(
        store, snapshots.where("uuid NOT RLIKE '[012]$'"), NOW
    )
    expected = {row.uuid: pytest.approx(row.probability) for row in baseline}
    assert {
        row.uuid: row.probability for row in without_held_out_df.collect()
    } == expected


def test_play_time_estimates_beat_mean_baseline_on_held_out_players(spark, large_dir):
    predictions = estimates.play_time_estimate(spark, large_dir).toPandas().dropna()
    actual = np.log1p(predictions.hours_played)
    estimated = np.log1p(predictions.estimated_hours)
    baseline_mse = (
        (actual - actual[~predictions.held_out].mean())[predictions.held_out] ** 2
    ).mean()
    assert ((actual - estimated)[predictions.held_out] ** 2).mean() <= baseline_mse / 4


def test_held_out_play_time_does_not_leak_into_estimates(spark, awkward, awkward_dir):
    store = load_input_store(spark, awkward_dir)
    filtered_counters_df = store.counters.where(
        "section <> 'custom' OR uuid NOT RLIKE '[012]$'"
    )
    baseline, without_held_out = (
        dict(
            forecasts.estimate_play_time(input_store)
            .select("uuid", "estimated_hours")
            .collect()
        )
        for input_store in (store, replace(store, counters=filtered_counters_df))
    )
    assert without_held_out == pytest.approx(baseline)
    assert len(baseline) == len(awkward["players"])
    assert all(0 <= hours < float("inf") for hours in baseline.values())


def test_forecasts_handle_empty_training_set(spark, empty_dir):
    store = make_store(spark, [("held0",)])
    snapshots = load_valid_snapshots(spark, empty_dir)
    forecast_df = forecasts.predict_player_return(store, snapshots, NOW)
    assert forecast_df.collect() == [("held0", True, False, 0.5)]
    assert forecasts.estimate_play_time(store).collect() == [("held0", True, None, 0.0)]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_recommendations_are_eligible_complete_and_beat_popularity_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    train_items = defaultdict(list)
    recommended = defaultdict(list)
    for uuid, section, key, _ in sorted(
        read_positive_counters(data_dir), key=lambda c: (-c[3], c[2])
    ):
        if section == "crafted":
            train_items[uuid].append(key)
    held_out_items = {
        uuid: keys.pop(2) for uuid, keys in train_items.items() if len(keys) >= 5
    }
    crafter_counts = Counter(key for keys in train_items.values() for key in keys)
    popular_items = sorted(crafter_counts, key=lambda key: (-crafter_counts[key], key))
    rows = sorted(estimates.craft_recommendations(spark, data_dir).collect())
    for uuid, position, key, is_hidden in rows:
        assert (
            key in crafter_counts and key not in train_items[uuid] + recommended[uuid]
        )
        recommended[uuid].append(key)
        assert (position, is_hidden) == (
            len(recommended[uuid]),
            held_out_items.get(uuid) == key,
        )
    baseline_hits = 0
    for uuid, player_items in train_items.items():
        eligible = [
            key
            for key in popular_items[: len(player_items) + 10]
            if key not in player_items
        ][:10]
        assert len(recommended[uuid]) == len(eligible)
        baseline_hits += held_out_items.get(uuid) in eligible
    assert (
        len(held_out_items) < 1000
        or sum(row.is_hidden for row in rows) >= 1.5 * baseline_hits
    )


def test_anomaly_scores_flag_bot_and_exploit_but_not_veteran(spark):
    rng = random.Random(0)
    hours = {f"p{n}": rng.lognormvariate(2, 1) for n in range(300)}
    hours |= {"veteran": 3000, "bot": 5, "exploit": 5}
    rows = [
        (uuid, "custom", "game:play_time", int(72000 * h)) for uuid, h in hours.items()
    ]
    for uuid, hours_played in hours.items():
        for stat in range(8):
            multiplier = (
                30 if uuid == "bot" else 500 if (uuid, stat) == ("exploit", 3) else 1
            )
            value = int(hours_played * multiplier * rng.lognormvariate(4, 0.4))
            rows.append((uuid, "mined", f"k{stat}", value))
    rows += [("timeless", *row[1:]) for row in rows if row[:2] == ("p0", "mined")]
    rows += [
        ("idle", "custom", "game:play_time", 9),
        ("instant", "custom", "game:play_time", 0),
    ]
    rows += [(uuid, "mined", "k0", 10**9) for uuid in ("instant", "untimed")]
    players = [
        (uuid,) for uuid in [*hours, "timeless", "idle", "instant", "untimed", "blank"]
    ]
    store = make_store(spark, players, counters=rows)
    ranked = anomalies.score_player_anomalies(store).orderBy(F.desc("score")).collect()
    by_uuid = {row.uuid: row for row in ranked}
    top_anomalies = [row for row in ranked if row.uuid != "idle"][:4]
    assert {row.uuid for row in top_anomalies} == {
        "bot",
        "exploit",
        "instant",
        "untimed",
    }
    assert by_uuid["exploit"].stat_key == "k3"
    assert (
        max(by_uuid["veteran"].score, by_uuid["timeless"].score)
        < 4
        < 8
        < top_anomalies[-1].score
    )
    assert [row.uuid for row in ranked if row.score is None] == ["blank"]


def test_moderator_confirmed_cheaters_have_high_anomaly_ranks(spark, large_dir):
    scores = estimates.unusual_players(spark, large_dir).toPandas()
    reviews = spark.read.parquet(f"{large_dir}/moderator_reviews.parquet").toPandas()
    reviewed = scores.assign(rank=scores.score.rank(pct=True)).merge(reviews, on="uuid")
    median_ranks = reviewed.groupby("verdict")["rank"].median()
    assert (
        median_ranks["bot"] > 0.99
        and median_ranks["exploit"] > 0.9
        and median_ranks["clean"] < 0.6
    )


def test_low_count_items_still_influence_recommendations(spark):
    def make_crafted_rows(uuid, category, num_items):
        common_rows = [(uuid, f"plank{n}", 1000) for n in range(5)]
        return common_rows + [(uuid, f"{category}{n:02d}", 1) for n in range(num_items)]

    rows = [
        row
        for n in range(60)
        for row in make_crafted_rows(f"p{n}", "smith" if n % 3 else "baker", 40)
    ]
    crafted_df = spark.createDataFrame(
        [*rows, *make_crafted_rows("new", "baker", 30)], ["uuid", "stat_key", "n"]
    )
    recommended = (
        recommendations.recommend(crafted_df, tastes=2).where("uuid = 'new'").collect()
    )
    assert {row.stat_key for row in recommended} == {f"baker{n}" for n in range(30, 40)}
