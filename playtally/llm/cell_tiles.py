"""Compare each index cell's indexed vectors with its query vectors, in tiles of bounded size.

A node has `node, copies, topic, vector` and the `cells` it probes, starting with the primary cell
in which it is indexed. Large groups of near-duplicates skew a cell. Nodes within half the threshold
angle of the cell's centre form a clique: by the triangle inequality every pair is linked, so their
links are counted by aggregation instead of pairwise comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.vectors import cosine_similarities, normalize_vectors
from playtally.operators.joins import sized_for_join
from playtally.operators.ranking import top_per_group

_CELL_KEY = ["topic", "length", "cell"]
_RESIDENTS_PER_CENTRE = 64

# Exceeds the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-5


def _explode_probes(nodes: DataFrame) -> DataFrame:
    probed_cells = F.posexplode("cells").alias("step", "cell")
    probes = nodes.select("*", F.size("vector").alias("length"), probed_cells)
    return probes.withColumn("at_home", F.col("step") == 0)


def _compute_cell_centre(members: pa.Table) -> pa.Table:
    median = np.median(normalize_vectors(members["vector"]), axis=0).astype(float)
    return members.select(_CELL_KEY)[:1].append_column("centre", pa.array([median]))


def with_cliques(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Add `clique`: the lowest id among probed oversized cells whose centre is near the node."""
    probes = _explode_probes(nodes)
    indexed = probes.filter("at_home")
    oversized_cells = sized_for_join(
        indexed.groupBy(*_CELL_KEY).count().filter(F.col("count") > tile_size)
    )
    if oversized_cells.isEmpty():
        return nodes.withColumn("clique", F.lit(None).cast("long"))

    @F.arrow_udf("float")
    def cosine(vectors: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            (normalize_vectors(vectors) * normalize_vectors(others)).sum(axis=1)
        )

    members = indexed.join(oversized_cells, _CELL_KEY)
    sample = top_per_group(
        members, _CELL_KEY, [F.xxhash64("node")], _RESIDENTS_PER_CENTRE
    )
    schema = oversized_cells.select(
        *_CELL_KEY, F.lit(None).cast("array<double>").alias("centre")
    ).schema
    centres = sample.groupBy(*_CELL_KEY).applyInArrow(_compute_cell_centre, schema)
    centres = sized_for_join(centres.filter(F.exists("centre", lambda x: x != 0)))
    is_near = (
        cosine("vector", "centre")
        >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    )
    cliques = (
        probes.join(centres, _CELL_KEY).filter(is_near).groupBy("node").min("cell")
    )
    return nodes.join(sized_for_join(cliques.toDF("node", "clique")), "node", "left")


def _tiles(nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return a row per node and cell tile `(x, y)` in which it is indexed, a query or both.

    Indexed nodes (`is_resident`) are split into blocks along x and queries (`is_visitor`) along y.
    The blocks of a cell's largest clique come last on both axes, and tiles that would pair two of
    those blocks are skipped.
    """
    probes = _explode_probes(nodes)
    clique_counts = probes.groupBy(*_CELL_KEY, "clique").agg(
        F.count_if("at_home").alias("x"), F.count("*").alias("y")
    )
    largest_clique = F.max(F.when(F.isnotnull("clique"), F.struct("x", "y", "clique")))

    def count_blocks(axis: str) -> Column:
        clique_size = F.zeroifnull(largest_clique[axis])
        sizes = {"others": F.sum(axis) - clique_size, "clique": clique_size}
        return F.struct(
            *(F.ceil(n / tile_size).alias(k) for k, n in sizes.items())
        ).alias(axis)

    cells = clique_counts.groupBy(*_CELL_KEY).agg(
        largest_clique["clique"].alias("largest"),
        count_blocks("x"),
        count_blocks("y"),
        F.sum("y").alias("visitors"),
    )
    probes = probes.join(
        sized_for_join(cells.filter(F.col("visitors") > tile_size)), _CELL_KEY, "left"
    )
    in_largest = F.col("clique") == F.col("largest")
    node_hash = F.xxhash64("node")

    def get_block(axis: str) -> Column:
        other_blocks = F.col(axis)["others"]
        clique_blocks = F.col(axis)["clique"]
        block = F.when(
            in_largest, other_blocks + F.pmod(node_hash, clique_blocks)
        ).otherwise(F.pmod(node_hash, other_blocks))
        return F.zeroifnull(block)

    def get_candidate_blocks(axis: str) -> Column:
        count = F.col(axis)["others"] + F.when(in_largest, 0).otherwise(
            F.col(axis)["clique"]
        )
        return F.array_remove(F.sequence(F.lit(-1), F.zeroifnull(count - 1)), -1)

    def build_tile(x: Column, y: Column) -> Column:
        return F.struct(
            F.struct(*_CELL_KEY, x.alias("x"), y.alias("y")).alias("tile"),
            (F.col("at_home") & (x == get_block("x"))).alias("is_resident"),
            (y == get_block("y")).alias("is_visitor"),
        )

    query_tiles = F.transform(
        get_candidate_blocks("x"), lambda x: build_tile(x, get_block("y"))
    )
    indexed_tiles = F.transform(
        F.array_remove(get_candidate_blocks("y"), get_block("y")),
        lambda y: build_tile(get_block("x"), y),
    )
    all_tiles = F.concat(query_tiles, indexed_tiles)
    tiles = F.inline(F.when(F.col("at_home"), all_tiles).otherwise(query_tiles))
    return probes.select(tiles, "node", "copies", "clique", "vector", "cells")


def _owned_pair_mask(indexed: pa.Table, queries: pa.Table) -> np.ndarray:
    """Return a mask of the pairs this tile counts, excluding pairs within a clique.

    If two nodes probe each other's cells, the pair is counted where the smaller node id is indexed.
    """
    primary_cells, primary_indices = np.unique(
        pc.list_element(queries["cells"], 0), return_inverse=True
    )
    cells = pc.list_flatten(indexed["cells"]).to_numpy()
    row_indices = pc.list_parent_indices(indexed["cells"]).to_numpy()
    is_probed = np.zeros((len(indexed), len(primary_cells)), bool)
    is_primary = np.isin(cells, primary_cells)
    is_probed[
        row_indices[is_primary], np.searchsorted(primary_cells, cells[is_primary])
    ] = True
    has_smaller_id = np.less.outer(indexed["node"], queries["node"])
    cliques = indexed["clique"].fill_null(-1), queries["clique"].fill_null(-2)
    return (has_smaller_id | ~is_probed[:, primary_indices]) & np.not_equal.outer(
        *cliques
    )


def _connected_components(
    vertices: np.ndarray, others: np.ndarray, count: int
) -> np.ndarray:
    """Label each of `count` vertices with the smallest vertex in its connected component."""
    labels = np.arange(count)
    while (unmerged := labels[vertices] != labels[others]).any():
        vertices = vertices[unmerged]
        others = others[unmerged]
        roots = labels[vertices], labels[others]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def find_tile_links(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return `(node, n_links, anchor)` for each tile in which a node has links outside its clique.

    Pairs are not emitted: `anchor` is the smallest node in the tile-local connected component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        indexed = tile.filter(tile["is_resident"])
        queries = tile.filter(tile["is_visitor"])
        ids = np.unique(tile["node"])
        counts = np.zeros(len(ids), np.int64)
        anchors = ids
        if len(indexed) and len(queries):
            is_similar = (
                cosine_similarities(indexed["vector"], queries["vector"]) >= threshold
            )
            links = is_similar & _owned_pair_mask(indexed, queries)
            indexed_pos, query_pos = (
                np.searchsorted(ids, side["node"]) for side in (indexed, queries)
            )
            counts[indexed_pos] += links @ queries["copies"].to_numpy()
            counts[query_pos] += indexed["copies"].to_numpy() @ links
            link_rows, link_cols = np.nonzero(links)
            anchors = ids[
                _connected_components(
                    indexed_pos[link_rows], query_pos[link_cols], len(ids)
                )
            ]
        return pa.table({"node": ids, "n_links": counts, "anchor": anchors}).filter(
            counts > 0
        )

    tiles = _tiles(nodes, tile_size).groupBy("tile")
    return tiles.applyInArrow(verify_tile, "node long, n_links long, anchor long")


def find_clique_links(nodes: DataFrame) -> DataFrame:
    """Return `(node, n_links, anchor)` for the links within each clique."""
    clique_key = ["topic", "length", "clique"]
    members = nodes.filter(F.isnotnull("clique")).withColumn("length", F.size("vector"))
    totals = members.groupBy(*clique_key).agg(
        F.sum("copies").alias("rows"), F.min("node").alias("anchor")
    )
    n_links = (F.col("rows") - F.col("copies")).alias("n_links")
    return members.join(sized_for_join(totals), clique_key).select(
        "node", n_links, "anchor"
    )
