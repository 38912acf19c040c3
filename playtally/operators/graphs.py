"""Graph algorithms as iterative joins, with an iteration count logarithmic in the longest path.

Each iteration is checkpointed to shared storage to truncate lineage and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import union_all
from playtally.session import materialize, materialize_to_parquet

_JUMPS_PER_PASS = 3


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve `(source, target)` edges, one per source, to terminal nodes by pointer jumping.

    Returns `(source, target, hops, ends)`, where `ends` is false for paths in or leading into a
    cycle. Each iteration quadruples the distance covered by every unresolved path. The unresolved
    path closest to its terminal node always resolves, so if none resolves, only cycles remain.
    """
    paths = materialize_to_parquet(
        edges.withColumns({"hops": F.lit(1).cast("long"), "ends": F.lit(False)})
    )
    resolved = []
    unresolved_count = paths.count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        next_hops = union_all([*resolved, paths]).toDF(
            "target", "next", "more_hops", "next_ends"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = paths.join(next_hops, "target", "left").select(
                "source",
                F.coalesce("next", "target").alias("target"),
                (F.col("hops") + F.zeroifnull("more_hops")).alias("hops"),
                F.coalesce("next_ends", F.lit(True)).alias("ends"),
            )
        extended_paths = materialize_to_parquet(paths)
        resolved.append(extended_paths.filter(F.col("ends")))
        paths = extended_paths.filter(~F.col("ends"))
        previous_count = unresolved_count
        unresolved_count = paths.count()
    return union_all([*resolved, paths])


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map `column` through the `(node, label)` lookup, leaving unmatched values unchanged."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's merge target as `(node, label)`.

    The target is the node's lowest-hash neighbour or that neighbour's own lowest-hash neighbour,
    whichever has the lower hash.
    """

    def build_directed_edge(source_col: str, target_col: str) -> Column:
        neighbour = F.struct(
            F.xxhash64(F.lit(seed), target_col), F.col(target_col).alias("node")
        )
        return F.struct(F.col(source_col).alias("node"), neighbour.alias("near"))

    min_neighbours = materialize(
        edges.select(
            F.inline(
                F.array(build_directed_edge("a", "b"), build_directed_edge("b", "a"))
            )
        )
        .groupBy("node")
        .agg(F.min("near").alias("near"))
    )
    next_hops = min_neighbours.toDF("via", "far")
    two_hop_paths = min_neighbours.withColumn("via", F.col("near.node")).join(
        next_hops, "via"
    )
    return two_hop_paths.select("node", F.least("near", "far")["node"].alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, label)` for `(a, b)` edges, labelling each component with one of its nodes.

    Each iteration contracts nodes into nearby nodes selected by hash and rewrites the edges
    between the remaining nodes. A path shrinks to under half its length and a star to one node.
    High-degree nodes only need a minimum over their edges, which is partially aggregated map-side.
    """
    edges = materialize_to_parquet(edges.filter(F.col("a") != F.col("b")))
    contractions = []
    while not edges.isEmpty():
        contractions.append(_select_merge_targets(edges, seed=len(contractions)))
        edges = materialize_to_parquet(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
    labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "label", labels)
    return labels
