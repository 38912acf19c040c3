"""Cluster linked distinct items into duplicate groups identified by their minimum id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.frames import SaveFn
from playtally.operators.graphs import connected_components
from playtally.operators.joins import join_aggregate


def with_component_id(items: DataFrame, edges: DataFrame, save: SaveFn) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each connected component of the `(a, b)` edges.

    Multiple items may share a `node`. `label` distinguishes components even when ids are null.
    """
    labelled = items.join(connected_components(edges), "node", "left")
    labelled = save(labelled.withColumn("label", F.coalesce("label", "node")))
    component_ids = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    return join_aggregate(labelled, component_ids, ["label"])
