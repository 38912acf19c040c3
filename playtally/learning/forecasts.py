"""Linear models that predict player return and estimate play time.

Counters are long-tailed, so features are log-transformed. A fixed fraction of players is held out
of training and flagged in the output, so that each run's model can be evaluated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.aggregates import is_stat, keys_in, value_in
from playtally.functions.time import elapsed, timestamp_literal
from playtally.learning.styles import STYLE_SECTIONS
from playtally.model import NAMESPACE, PLAY_TIME, TICKS_PER_HOUR, Store
from playtally.operators.snapshots import play_ticks
from playtally.session import materialize

# Players whose uuid ends in one of these form the holdout set (3/16 of all players).
HOLDOUT_UUID_SUFFIXES = ("0", "1", "2")

# A small ridge penalty keeps the fit stable with collinear features or few training rows.
_RIDGE_PENALTY = 1e-3


def _clamped_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _assemble_features(predictors: Iterable[Column]) -> Column:
    return array_to_vector(F.array(*(p.cast("double") for p in predictors))).alias(
        "features"
    )


def _build_player_features(store: Store, namespace: str) -> DataFrame:
    """Return players with `held_out`, `ticks`, and a sum and key count per non-`custom` section."""
    ticks = F.when(is_stat("custom", namespace + PLAY_TIME), F.col("stat_value"))
    player_stats = store.counters.groupBy("uuid").agg(
        F.max(ticks).alias("ticks"),
        *(
            F.sum(value_in(section).cast("double")).alias(section)
            for section in STYLE_SECTIONS
        ),
        *(keys_in(section).alias(f"{section}_keys") for section in STYLE_SECTIONS),
    )
    held_out = F.right("uuid", F.lit(1)).isin(*HOLDOUT_UUID_SUFFIXES)
    return store.players.join(player_stats, "uuid", "left").withColumn(
        "held_out", held_out
    )


def _sum_columns(columns: Sequence[str]) -> Column:
    return sum(F.zeroifnull(column) for column in columns)


def _get_constant_label(train_df: DataFrame, default: float) -> float | None:
    """Return the label if it is constant, `default` if there are no rows, or None if it varies."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return default
    return min_label if min_label == max_label else None


def predict_player_return(
    store: Store, snapshots: DataFrame, as_of: datetime, namespace: str = NAMESPACE
) -> DataFrame:
    """Return `(uuid, held_out, returned, probability)` for every player in the store at `as_of`.

    A player has returned if a later valid snapshot shows more play time than the store. The
    logistic regression uses only features from the store: recency, tenure, play time and activity.
    """
    later_ticks = (
        snapshots.filter(F.col("sync_ts") > timestamp_literal(as_of))
        .groupBy("uuid")
        .agg(F.max(play_ticks(namespace)).alias("later_ticks"))
    )
    returned = F.coalesce(F.col("later_ticks") > F.zeroifnull("ticks"), F.lit(False))
    predictors = [
        elapsed("HOUR", F.col("last_seen"), timestamp_literal(as_of)) / 24,
        elapsed("HOUR", F.col("first_seen"), F.col("last_seen")) / 24,
        F.col("ticks") / TICKS_PER_HOUR,
        _sum_columns(STYLE_SECTIONS),
    ]
    features = _assemble_features(
        [*map(_clamped_log1p, predictors), *map(F.isnull, predictors)]
    )
    players = materialize(
        _build_player_features(store, namespace)
        .join(later_ticks, "uuid", "left")
        .select("uuid", "held_out", returned.alias("returned"), features)
    )
    train_df = players.filter(~F.col("held_out")).withColumn(
        "label", F.expr("double(returned)")
    )
    constant = _get_constant_label(train_df, default=0.5)
    if constant is None:
        players = (
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
            .fit(train_df)
            .transform(players)
        )
    probability = (
        vector_to_array("probability")[1] if constant is None else F.lit(constant)
    )
    return players.select(
        "uuid", "held_out", "returned", probability.alias("probability")
    )


def estimate_play_time(store: Store, namespace: str = NAMESPACE) -> DataFrame:
    """Return `(uuid, held_out, hours_played, estimated_hours)` for every player.

    Fits a linear regression of ln(1 + hours) on the sums and key counts of the sections other than
    `custom`, so the estimate can be used to impute missing play time.
    """
    hours = F.when(F.col("ticks") > 0, F.col("ticks") / TICKS_PER_HOUR)
    key_counts = [f"{section}_keys" for section in STYLE_SECTIONS]
    predictors = [
        *map(F.col, (*STYLE_SECTIONS, *key_counts)),
        _sum_columns(STYLE_SECTIONS),
        _sum_columns(key_counts),
    ]
    features = _assemble_features(
        [*map(_clamped_log1p, predictors), *map(F.isnull, STYLE_SECTIONS)]
    )
    players = materialize(
        _build_player_features(store, namespace).select(
            "uuid",
            "held_out",
            hours.alias("hours_played"),
            F.log1p(hours).alias("label"),
            features,
        )
    )
    train_df = players.filter(~F.col("held_out") & F.isnotnull("label"))
    constant = _get_constant_label(train_df, default=0.0)
    if constant is None:
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df)
        players = model.transform(players)
    log_hours = F.col("prediction") if constant is None else F.lit(constant)
    estimate = F.expm1(F.greatest(log_hours, F.lit(0.0))).alias("estimated_hours")
    return players.select("uuid", "held_out", "hours_played", estimate)
