"""Near-duplicate embedding detection using an inverted multi-index and exact verification.

Identical vectors are deduplicated first. Each distinct vector is indexed in one cell and probes a
few nearby cells; within a label, a cell's indexed and query vectors are compared in one matrix
product. Oversized cells are split into tiles and their cliques counted in bulk; see `cell_tiles`.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.cell_tiles import find_clique_links, find_tile_links, with_cliques
from playtally.llm.frames import row_digest, save_table, working_tables
from playtally.llm.groups import with_component_id
from playtally.llm.multi_index import MultiIndex, fit_multi_index
from playtally.llm.vectors import cosine_similarities, normalize_vectors
from playtally.operators.joins import join_aggregate

_SAMPLES_PER_CODEWORD = 8


def _prepare_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    """Return `(vec_id, topic, vector, digest)`, with a null digest for rows that can't link."""
    rows = vectors.select(
        F.col(id_col).alias("vec_id"),
        F.col(label_col).alias("topic"),
        F.col(vector_col).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = F.isnotnull("topic") & is_finite & F.exists("vector", lambda x: x != 0)
    return rows.withColumn(
        "digest", F.when(is_valid, row_digest(F.struct("topic", "vector")))
    )


def _fit_index(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    cell_size: int,
    sample_size: int,
) -> MultiIndex:
    """Fit an index sized so that the largest label has about `cell_size` vectors per cell."""
    total, max_label_count = (
        nodes.groupBy("topic").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total:
        return MultiIndex((np.zeros((1, 1), np.float32),) * 2, 0.0)
    sampled_nodes = nodes.filter(
        F.xxhash64("digest") / 2.0**64 + 0.5 <= 2 * sample_size / total
    )
    sample = (
        sampled_nodes.orderBy("digest")
        .select("vector")
        .limit(sample_size)
        .toArrow()["vector"]
    )
    dimensions = max(2, pc.mode(pc.list_value_length(sample))[0]["mode"].as_py())
    target_codewords = math.ceil(math.sqrt(max_label_count / cell_size))
    num_codewords = max(2, min(target_codewords, len(sample) // _SAMPLES_PER_CODEWORD))
    return fit_multi_index(
        normalize_vectors(sample, dimensions), num_codewords, threshold, target_recall
    )


def _probe_cells(index: MultiIndex) -> Column:
    @F.arrow_udf("array<long>")
    def probe(vectors: pa.Array) -> pa.Array:
        cells, offsets = index.visits(normalize_vectors(vectors, index.dimensions))
        return pa.ListArray.from_arrays(offsets, cells)

    return probe("vector")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.99,
    cell_size: int = 64,
    tile_size: int = 512,
    sample_size: int = 32_768,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link near-duplicates within a label and return `(vec_id, n_links, component_id, kept)`.

    The output has one row per input row. Every link has a cosine similarity of at least `threshold`
    in double precision, and about `target_recall` or more of all such pairs are found. The index is
    fitted on at most `sample_size` vectors and covers every row. `component_id` is the smallest id
    in the connected component, and the row with that id is `kept`.

    A row has no links if its label or vector is null, or the vector is empty, zero or has a null or
    non-finite element. Vectors of different lengths never link. Duplicate rows link with each
    other. A row with a null id is linked as usual, but kept only if its component has no non-null
    ids. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    rows = _prepare_vectors(vectors, id_col, vector_col, label_col)
    deduplicated = (
        rows.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            F.first("topic").alias("topic"),
            F.first("vector").alias("vector"),
        )
    )
    with working_tables(vectors.sparkSession) as save:
        nodes = save(deduplicated.withColumn("node", F.monotonically_increasing_id()))
        index = _fit_index(nodes, threshold, target_recall, cell_size, sample_size)
        nodes = save(nodes.withColumn("cells", _probe_cells(index)))
        nodes_with_cliques = with_cliques(nodes, threshold, tile_size)
        links = save(
            find_tile_links(nodes_with_cliques, threshold, tile_size).union(
                find_clique_links(nodes_with_cliques)
            )
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
        vertices = nodes.join(link_counts, "node", "left").select(
            "digest", "node", "first_id", n_links
        )
        edges = links.select(
            F.col("node").alias("a"), F.col("anchor").alias("b")
        ).distinct()
        components = save_table(
            with_component_id(vertices, edges, save).drop("node", "first_id")
        )

    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(components, "digest", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float = 0.98,
    every: int = 100,
    tile_size: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> float:
    """Return the fraction of true links found in `result` for rows with ids divisible by `every`.

    These query rows are compared with all rows of the same label by brute force, in tiles. Ids must
    be unique. Recall is 1 if there are no true links.
    """
    rows = _prepare_vectors(vectors, id_col, vector_col, label_col).filter(
        F.isnotnull("digest")
    )
    rows = rows.withColumns(
        {"length": F.size("vector"), "asks": F.col("vec_id") % every == 0}
    )
    block_counts = rows.groupBy("topic", "length").agg(
        F.ceil(F.count_if("asks") / tile_size).alias("x"),
        F.ceil(F.count("*") / tile_size).alias("y"),
    )
    rows = join_aggregate(rows, block_counts.filter("x > 0"), ["length", "topic"])

    def assign_tiles(df: DataFrame, hash_axis: str, explode_axis: str) -> DataFrame:
        df = df.withColumn(hash_axis, F.pmod(F.xxhash64("vec_id"), hash_axis))
        return df.withColumn(
            explode_axis, F.explode(F.sequence(F.lit(0), F.col(explode_axis) - 1))
        )

    def count_links(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        candidates = tile.filter(pc.invert(tile["asks"]))
        if not len(queries) or not len(candidates):
            return pa.table({"links": [0]})
        is_similar = (
            cosine_similarities(queries["vector"], candidates["vector"]) >= threshold
        )
        ids_differ = (
            queries["vec_id"].to_numpy()[:, None] != candidates["vec_id"].to_numpy()
        )
        return pa.table({"links": [int((is_similar & ids_differ).sum())]})

    candidate_tiles = assign_tiles(rows.withColumn("asks", F.lit(False)), "y", "x")
    tiles = assign_tiles(rows.filter("asks"), "x", "y").unionByName(candidate_tiles)
    links = tiles.groupBy("topic", "length", "x", "y").applyInArrow(
        count_links, "links long"
    )
    true_links = links.agg(F.sum("links")).first()[0]
    found_links = (
        result.filter(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return found_links / true_links if true_links else 1.0
