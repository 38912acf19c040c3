"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per allowed epoch. An entry's virtual
finish time is the source's cumulative word count through that entry, divided by the source's
weight. Entries are range-sorted by finish time and truncated at the budget. Every prefix of the mix
then has the target proportions, and an exhausted source's share is redistributed by weight.

The queue holds no document text, and no step processes an entire source in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.frames import row_digest, save_table, row_struct
from playtally.llm.texts import word_count
from playtally.operators.joins import sized_for_join
from playtally.operators.ranking import with_row_number, with_preceding_sum


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return `(source, weight)` rows, assigning `weights` round-robin by source, nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    numbered = with_row_number(sources, [F.asc_nulls_last("source")], "number")
    index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit([float(w) for w in weights])[index].alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the input rows, their sizes and targets, and the scheduled queue entries."""

    _rows: DataFrame
    _sizes: DataFrame
    _served: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, copies, source` for each input row.

        `target` is the source's exact share in words, and `taken` is `copies` times `size`.
        """
        copy_counts = self._served.groupBy("row_id").agg(F.count("*").alias("copies"))
        return self._sizes.join(copy_counts, "row_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.zeroifnull("copies") * F.col("size")).alias("taken"),
            F.zeroifnull("copies").alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the selected input rows, unchanged and in schedule order, once per selection."""
        deduplicated = self._rows.withColumn(
            "digest", row_digest("row")
        ).dropDuplicates(["digest"])
        sort_cols = ["words_ahead", "size", "draw"]
        scheduled = self._served.select("digest", *sort_cols)
        return (
            deduplicated.join(scheduled, "digest").orderBy(*sort_cols).select("row.*")
        )


def _solve_virtual_time(sources: DataFrame, budget: float) -> float:
    """Find the virtual time at which the sources, each capped at `supply`, yield `budget` words."""
    virtual_time = 0.0
    while True:
        is_exhausted = F.col("supply") <= F.col("weight") * virtual_time
        exhausted_supply, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, F.col("supply"))),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if not active_weight:
            return virtual_time
        next_time = (budget - (exhausted_supply or 0)) / active_weight
        if next_time <= virtual_time or math.isclose(
            next_time, virtual_time, rel_tol=1e-14
        ):
            return virtual_time
        virtual_time = next_time


def _join_source_weights(
    sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    """Return `(queue, listed, source_size, weight, supply)` per source; `listed` is the source."""
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    valid_weights = valid_weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return totals.join(
        valid_weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
    ).select(
        F.to_json(F.struct("source")).alias("queue"),
        F.col("source").alias("listed"),
        "source_size",
        F.zeroifnull("weight").cast("double").alias("weight"),
        (F.col("source_size") * max_epochs).alias("supply"),
    )


def _schedule_documents(
    sizes: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return the queue entries that fit the budget, with their word offsets in `words_ahead`.

    Each source stops at its target, so it cannot use budget left by another's oversized document.
    """
    epochs = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    entries = (
        sizes.filter(F.col("weight") > 0)
        .select(
            "row_id", "doc_id", "digest", "size", "queue", "weight", "target", epochs
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .drop("doc_id")
    )
    sort_cols = ["epoch", "draw", "size", "digest", "row_id"]
    queued = with_preceding_sum(
        entries, "queue", sort_cols, F.col("size"), "queued_ahead"
    )
    start = F.col("queued_ahead")
    end = F.col("queued_ahead") + F.col("size")
    eligible = queued.filter(
        (start < F.col("target")) | (end <= F.col("target"))
    ).select(
        "queue",
        *sort_cols,
        (end / F.col("weight")).alias("finish"),
        F.lit(0).alias("mix"),
    )
    merged = with_preceding_sum(
        eligible, "mix", ["finish", "queue", *sort_cols], F.col("size"), "words_ahead"
    )
    return merged.filter(F.col("words_ahead") + F.col("size") <= budget)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of `docs` from `(source, weight)` rows, up to `budget_share` of their total words.

    Documents are never split or selected more than `max_epochs` times, and the mix never exceeds
    the budget. Each source ends up within one of its own documents of its target. The result
    depends on the rows and `seed`, not on row order or partitioning.

    Null or empty text has size 0, and null is a valid source or id. Sources without a positive,
    finite weight are excluded; if a source has several weights, the largest is used. Duplicate rows
    are queued separately. Ties in finish time are broken by source. Other columns are preserved
    regardless of their names. Empty input produces an empty mix.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1, and budget_share not negative")
    sizes = save_table(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            row_digest(row_struct(docs)).alias("digest"),
        )
    )
    sources = save_table(_join_source_weights(sizes, weights, max_epochs))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least(
        F.col("weight") * _solve_virtual_time(sources, budget), F.col("supply")
    )
    sources = sized_for_join(sources.withColumn("target", target))
    sizes = sizes.join(sources, F.col("source").eqNullSafe(F.col("listed")))
    rows = docs.select(row_struct(docs).alias("row"))
    return MixPlan(rows, sizes, _schedule_documents(sizes, budget, max_epochs, seed))
