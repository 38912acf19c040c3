"""Exact n-gram Jaccard self-join using set-relation skipping (Wang et al., 2017).

1. Deduplicate identical texts into one shingle set each (`distinct_texts`, `shingles`).
2. Assign sets that match a pivot to its family, stored as deltas from the pivot (`set_families`).
3. Generate candidate family pairs from a prefix index with one entry per family and token, skipping
   posting list blocks by size and position (`skip_index`). Prune the candidates with bitmaps.
4. Intersect each candidate pair's pivots once and derive all member overlaps from the result.

No capping or sampling is applied. A family is connected through its pivot, so a cluster of
near-duplicates costs one comparison per member. Shingles are compared by 58-bit hashes. The corpus
is shuffled once, in step 1; later steps shuffle only the texts that need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.distinct_texts import DistinctTexts, deduplicate_texts, text_digest
from playtally.llm.frames import SaveFn, save_table, working_folder, working_tables
from playtally.llm.groups import with_component_id
from playtally.llm.parity_bitmaps import allowed_difference, filter_pairs_by_bitmap
from playtally.llm.set_families import (
    TOKEN_LIST,
    PivotDeltas,
    compute_intersection_sizes,
    compute_set_signatures,
    assign_to_pivots,
)
from playtally.llm.shingles import Shingling, fit_shingling
from playtally.llm.skip_index import (
    find_candidate_pairs,
    build_index_entries,
    merge_entries,
)
from playtally.llm.texts import WORD_PATTERN, split_batches, text_or_empty
from playtally.operators.joins import (
    join_aggregate,
    sized_for_join,
    prepare_skew_join,
    union_all,
)
from playtally.session import new_temp_path

# Posting lists longer than this are split across tasks.
SEGMENT_ENTRIES = 2048

# Families are split into packs of about this many delta tokens, including a per-member overhead.
PACK_TOKENS = 2**16
_TOKENS_PER_MEMBER = 128


def _compute_prefixes(texts: DataFrame, shingling: Shingling) -> DataFrame:
    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = list(shingling.sets(chunk["text"]))
            prefixes = pa.array(
                [shingling.prefix(tokens) for tokens in shingle_sets], TOKEN_LIST
            )
            sizes = [len(tokens) for tokens in shingle_sets]
            yield pa.record_batch(
                {"family": chunk["set_id"], "size": sizes, "prefix": prefixes}
            )

    return texts.mapInArrow(
        extract_prefixes, "family long, size long, prefix array<long>"
    )


def _find_candidates(
    texts: DistinctTexts, members: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return the family pairs `(a, b)` that pass both the prefix index and pivot bitmap filters."""
    non_pivots = members.filter(F.col("set_id") != F.col("family"))
    remaining_texts = texts.without(non_pivots).all()
    entries = merge_entries(
        build_index_entries(non_pivots, shingling.percent)
    ).unionByName(
        build_index_entries(
            _compute_prefixes(remaining_texts, shingling), shingling.percent
        )
    )
    skewed_tokens = (
        members.select("family", F.explode("common_prefix").alias("token"))
        .groupBy("token")
        .agg(F.ceil(F.count_distinct("family") / SEGMENT_ENTRIES).alias("segments"))
        .filter(F.col("segments") > 1)
    )
    slack = F.size("added") + F.size("removed") + allowed_difference(shingling.percent)
    family_slack = members.groupBy("family").agg(F.max(slack))
    bitmaps = members.select(F.col("set_id").alias("family"), "bitmap").join(
        family_slack, "family"
    )
    return filter_pairs_by_bitmap(
        find_candidate_pairs(entries, skewed_tokens),
        prepare_skew_join(bitmaps, "family"),
    )


def _pack_families(
    texts: DistinctTexts, members: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return `(family, pack, members, text)` for the families in `pairs`, with the pivot's text."""
    candidate_families = sized_for_join(
        pairs.select(F.explode(F.array("a", "b")).alias("family")).distinct()
    )
    members = members.join(candidate_families, "family")
    total_tokens = F.sum(F.size("added") + F.size("removed") + _TOKENS_PER_MEMBER)
    pack_counts = members.groupBy("family").agg(
        F.ceil(total_tokens / PACK_TOKENS).alias("packs")
    )
    is_pivot = F.col("set_id") == F.col("family")
    pack_id = F.when(is_pivot, 0).otherwise(F.pmod(F.xxhash64("set_id"), "packs"))
    member = F.struct("set_id", "size", "copies", "added", "removed")
    return (
        join_aggregate(members, pack_counts, ["family"])
        # Group by a struct to force a shuffle; otherwise a family stays in its join partition.
        .groupBy(F.struct("family", pack_id.alias("pack")).alias("key"))
        .agg(F.collect_list(member).alias("members"))
        .select("key.*", "members")
        .join(texts.of(candidate_families), "family")
    )


def _verify(tiles: DataFrame, packs: DataFrame, shingling: Shingling) -> DataFrame:
    """Return `(a, b, set_id, n_links)` for linked members in each `(a, a_pack, b, b_pack)` tile."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            results = []
            pivot_pairs = zip(
                shingling.sets(chunk["text"]), shingling.sets(chunk["b_text"])
            )
            tile_keys = zip(
                *chunk.select(["a", "a_pack", "b", "b_pack"]).to_pydict().values()
            )
            for row_index, (pivots, key) in enumerate(zip(pivot_pairs, tile_keys)):
                sides = (
                    chunk["a_members"][row_index].values,
                    chunk["b_members"][row_index].values,
                )
                for set_ids, counts in _count_tile_links(
                    pivots, sides, key[:2] == key[2:], shingling
                ):
                    columns = np.broadcast_arrays(key[0], key[2], set_ids, counts)
                    results.append(np.stack(columns)[:, counts > 0])
            yield pa.record_batch(
                list(np.hstack(results)), names=["a", "b", "set_id", "n_links"]
            )

    return (
        tiles.join(packs.toDF("a", "a_pack", "a_members", "text"), ["a", "a_pack"])
        .join(packs.toDF("b", "b_pack", "b_members", "b_text"), ["b", "b_pack"])
        .mapInArrow(count_links, "a long, b long, set_id long, n_links long")
    )


def _count_tile_links(
    pivots: tuple[np.ndarray, np.ndarray],
    sides: tuple[pa.StructArray, pa.StructArray],
    is_same_pack: bool,
    shingling: Shingling,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pack's set ids and the number of rows each set matches in the other pack."""
    set_ids, sizes, copies = (
        [side.field(name).to_numpy() for side in sides]
        for name in ("set_id", "size", "copies")
    )
    left_deltas, right_deltas = (
        PivotDeltas.of(pivot, side.field("added"), side.field("removed"))
        for pivot, side in zip(pivots, sides)
    )
    links = shingling.links(
        compute_intersection_sizes(left_deltas, right_deltas), np.add.outer(*sizes)
    )
    if is_same_pack:
        np.fill_diagonal(links, False)
    else:
        yield set_ids[1], copies[0] @ links
    yield set_ids[0], links @ copies[1]


def _find_links(
    texts: DistinctTexts,
    members: DataFrame,
    shingling: Shingling,
    find_all: bool,
    save: SaveFn,
) -> DataFrame:
    """Return all verified links if `find_all`, otherwise at least one per linked family pair."""
    pairs = _find_candidates(texts, members, shingling)
    if find_all:
        self_join_families = (
            members.filter(F.col("set_id") != F.col("family"))
            .select("family")
            .distinct()
        )
        pairs = pairs.union(self_join_families.select("family", "family"))
    pairs = save(pairs)
    packs = save(_pack_families(texts, members, pairs))

    zero = F.lit(0).cast("long")
    initial_links = save(
        _verify(pairs.withColumns({"a_pack": zero, "b_pack": zero}), packs, shingling)
    )
    if packs.filter(F.col("pack") > 0).isEmpty():
        return initial_links
    if not find_all:
        pairs = pairs.join(initial_links, ["a", "b"], "left_anti")
    pack_ids = packs.select("family", "pack")
    tiles = pairs.join(pack_ids.toDF("a", "a_pack"), "a").join(
        pack_ids.toDF("b", "b_pack"), "b"
    )
    remaining_tiles = tiles.filter(F.col("a_pack") + F.col("b_pack") > 0).filter(
        "a < b or a_pack <= b_pack"
    )
    return union_all([initial_links, save(_verify(remaining_tiles, packs, shingling))])


def _validate_settings(width: int, percent: int) -> None:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")


def _group_texts(
    texts: DistinctTexts, width: int, percent: int, count_links: bool
) -> DataFrame:
    """Return the group assignment of each distinct text that contains words, keyed by `digest`."""
    with working_tables(texts.table.sparkSession) as save:
        shingling = fit_shingling(texts.all(), width, percent, save)
        signatures = save(compute_set_signatures(texts.all(), shingling))
        assignments = assign_to_pivots(texts, signatures, shingling, save)
        empty_array = F.array().cast("array<long>")
        members = save(
            signatures.select("set_id", "size", "bitmap", "common_prefix")
            .join(texts.table.drop("text", "rest"), "set_id")
            .join(assignments, "set_id", "left")
            .withColumn("family", F.coalesce("family", "set_id"))
            .withColumns(
                {name: F.coalesce(name, empty_array) for name in ("added", "removed")}
            )
        )
        links = _find_links(texts, members, shingling, count_links, save)

        # A pivot that is itself assigned to another pivot connects the two families.
        pivot_edges = assignments.select(
            F.col("set_id").alias("a"), F.col("family").alias("b")
        )
        chained_edges = pivot_edges.join(
            pivot_edges.select(F.col("b").alias("a")).distinct(), "a"
        )
        edges = links.select("a", "b").distinct().unionByName(chained_edges)

        output_cols = [
            "digest",
            "first_id",
            "copies",
            "size",
            F.col("family").alias("node"),
        ]
        if count_links:
            link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
            members = members.join(link_counts, "set_id", "left")
            output_cols.append(
                (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
            )
        return save_table(with_component_id(members.select(*output_cols), edges, save))


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates and return `(doc_id, n_shingles, component_id)` for each row.

    Each full text is converted to its set of `width`-word shingles, with A-Z lowercased; a shorter
    text is a single shingle. Two rows are linked if their Jaccard similarity is at least `percent`,
    and `component_id` is the minimum id in the connected component. `count_links` adds `n_links`,
    the number of other rows directly linked to each row. This requires matrix products over all
    pairs in a family, so the cost is quadratic in the size of a near-duplicate cluster.

    Null texts and texts without words have no shingles and no links. Duplicate rows are linked to
    each other and are all returned. A row with a null id gets its group's id, or null if there is
    none. Other columns are ignored. Empty input produces empty output.
    """
    _validate_settings(width, percent)
    with working_folder(docs.sparkSession) as temp_dir:
        projected_docs = docs.select(
            F.col(key).alias("doc_id"), F.col(text).alias("text")
        )
        texts = deduplicate_texts(projected_docs, "doc_id", "text", temp_dir)
        groups = _group_texts(texts, width, percent, count_links)
    doc_digests = projected_docs.select("doc_id", text_digest("text").alias("digest"))
    return doc_digests.join(groups, "digest", "left").select(
        "doc_id",
        F.zeroifnull("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per group from `find_near_duplicate_groups`.

    Ties between duplicate rows or equal or null ids are broken by row content. Rows without words
    belong to no group and are all kept. Columns pass through unchanged, regardless of their names.
    """
    _validate_settings(width, percent)
    texts = deduplicate_texts(
        docs, key, text, new_temp_path(docs.sparkSession, "texts")
    )
    groups = _group_texts(texts, width, percent, count_links=False)
    min_record = F.min(F.struct(F.isnull("first_id"), "first_id", "digest"))
    representatives = texts.at(
        groups.groupBy("label").agg(min_record["digest"].alias("digest"))
    )

    def restore_column(name: str) -> Column:
        return (
            F.col("text") if name.lower() == text.lower() else F.col("rest")[name]
        ).alias(name)

    docs_without_words = docs.filter(~text_or_empty(text).rlike(WORD_PATTERN))
    return representatives.select(*map(restore_column, docs.columns)).union(
        docs_without_words
    )
