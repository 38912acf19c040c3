"""Crafting recommendations based on what similar players craft.

Players are clustered by their crafted items, with rare items weighted higher. Each player is
recommended the most popular items in their cluster, falling back to globally popular items. Every
counter contributes to cluster fitting and assignment, and cost is linear in the number of counters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import BLOCK_SIZE, explode_blocks
from playtally.operators.ranking import with_preceding_sum, top_per_group
from playtally.session import materialize

NUM_RECOMMENDATIONS = 10
NUM_CLUSTERS = 16

# Items are hashed to codes, and codes to feature dimensions, to bound profile and model size.
_CODES, _DIMENSIONS = 2**20, 2**13

# Fallback cluster that every player belongs to in addition to their own.
_GLOBAL_CLUSTER_ID = -1

# For evaluation, players with at least this many items have the one at this position held out.
MIN_ITEMS_FOR_HOLDOUT = 5
HOLDOUT_POSITION = 3

_PLAYER_ITEM_KEY = ["uuid", "stat_key"]


def _get_top_items(crafted: DataFrame, limit: int) -> DataFrame:
    return top_per_group(crafted, ["uuid"], [F.desc("stat_value"), "stat_key"], limit)


def get_crafted_items(counters: DataFrame) -> DataFrame:
    """Return `(uuid, stat_key, stat_value)` for every item a player crafted at least once."""
    crafted = counters.filter(
        (F.col("section") == "crafted") & (F.col("stat_value") > 0)
    )
    return crafted.select(*_PLAYER_ITEM_KEY, "stat_value")


def _cluster_players(crafted: DataFrame, tastes: int) -> DataFrame:
    """Run k-means on L2-normalized TF-IDF vectors and return assignments as `(uuid, taste)`."""
    codes = F.collect_set(F.pmod(F.hash("stat_key"), _CODES)).alias("codes")
    # Sort the rows so that the random k-means initialization is reproducible.
    players = materialize(
        crafted.groupBy("uuid").agg(codes).sortWithinPartitions("uuid")
    )
    if players.isEmpty():
        return players.select("uuid", F.lit(0).alias("taste"))
    stages = [
        HashingTF(numFeatures=_DIMENSIONS, inputCol="codes", outputCol="items"),
        IDF(inputCol="items", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(k=tastes, maxIter=15, seed=0, predictionCol="taste"),
    ]
    model = Pipeline(stages=stages).fit(players)
    return materialize(model.transform(players).select("uuid", "taste"))


def _get_popular_candidates(crafted: DataFrame, size: int) -> DataFrame:
    """Return enough popular items per player and cluster to include `size` they haven't crafted."""
    item_counts = crafted.groupBy("taste", "stat_key").count()
    ranked_items = with_preceding_sum(
        item_counts, "taste", [F.desc("count"), "stat_key"], F.lit(1), "rank"
    )
    candidate_counts = crafted.groupBy("uuid", "taste").agg(
        (F.count("*") + size).alias("needed")
    )
    # Generate ranks in blocks to avoid task skew from players who have crafted very many items.
    blocks = candidate_counts.withColumn("block", explode_blocks("needed")).repartition(
        "uuid", "block"
    )
    start = F.col("block").cast("long") * BLOCK_SIZE
    ranks = F.explode(
        F.sequence(start, F.least(start + BLOCK_SIZE, "needed") - 1)
    ).alias("rank")
    return blocks.select("uuid", "taste", ranks).join(
        ranked_items.drop("count"), ["taste", "rank"]
    )


def recommend(
    crafted: DataFrame, size: int = NUM_RECOMMENDATIONS, tastes: int = NUM_CLUSTERS
) -> DataFrame:
    """Return `(uuid, position, stat_key)` for the top `size` items each player hasn't crafted."""
    cluster_ids = F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER_ID))).alias("taste")
    clustered = crafted.join(_cluster_players(crafted, tastes), "uuid").select(
        *_PLAYER_ITEM_KEY, cluster_ids
    )
    sort_key = F.min(F.struct(F.col("taste") == _GLOBAL_CLUSTER_ID, "rank")).alias(
        "place"
    )
    candidates = _get_popular_candidates(clustered, size).join(
        crafted, _PLAYER_ITEM_KEY, "left_anti"
    )
    top_items = top_per_group(
        candidates.groupBy(*_PLAYER_ITEM_KEY).agg(sort_key), ["uuid"], ["place"], size
    )
    return top_items.select("uuid", "position", "stat_key")


def evaluate_recommendations(
    counters: DataFrame, size: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Run `recommend` with one item held out per eligible player; `is_hidden` flags the hits."""
    crafted = get_crafted_items(counters)
    position = F.col("position")
    holdout_df = materialize(
        _get_top_items(crafted, MIN_ITEMS_FOR_HOLDOUT)
        .groupBy("uuid")
        .agg(
            F.max(F.when(position == HOLDOUT_POSITION, F.col("stat_key"))).alias(
                "stat_key"
            ),
            (F.max(position) == MIN_ITEMS_FOR_HOLDOUT).alias("is_hidden"),
        )
        .filter(F.col("is_hidden"))
    )
    train_df = materialize(crafted.join(holdout_df, _PLAYER_ITEM_KEY, "left_anti"))
    labeled = (
        recommend(train_df, size)
        .join(holdout_df, _PLAYER_ITEM_KEY, "left")
        .fillna(False)
    )
    return labeled.select("uuid", "position", "stat_key", "is_hidden")
