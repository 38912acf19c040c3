"""Main-text extraction from web pages by minimum-cut labelling.

A logistic classifier scores each block of a page with its log odds of being content. The score
becomes the capacity of an edge from the source or, if negative, to the sink. Smoothness edges
connect each block to the preceding block, weighted by DOM proximity, and to its previous sibling.
The minimum cut minimizes the cost of contradicting the classifier plus the cost of giving
neighbours different labels.

Pages are processed within their partitions; only the training sample is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playtally.llm.arrays import sigmoid
from playtally.llm.frames import row_struct
from playtally.llm.min_cut import find_source_side
from playtally.llm.page_blocks import BLOCK_SCHEMA, TEXT_FEATURES, page_blocks
from playtally.llm.texts import text_or_empty, text_slices

# Each feature's contribution to a block's log odds before training.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "in_content": 6.0,
    "in_boilerplate": -16.0,
    "outside_content": -4.5,
    "in_densest": 3.5,
    "headline": 6.5,
    "length": 2.0,
    "sentence": 0.5,
    "linked": -4.0,
    "link_item": -6.0,
    "notice": -4.0,
}

# L2 regularization towards the prior weights, to avoid overfitting to one site's template.
_PRIOR_STRENGTH = 0.3
_NEWTON_STEPS = 8

# Scale factor from log odds to integer edge capacities.
_CAPACITY_UNIT = 100


def _segment_html(html: Column | str) -> Column:
    spark_type = DataType.fromDDL(f"array<{BLOCK_SCHEMA}>")
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def segment(pages: pa.Array) -> pa.Array:
        chunks = (pages[page_slice].to_pylist() for page_slice in text_slices(pages))
        return pa.concat_arrays(
            [pa.array(list(map(page_blocks, chunk)), arrow_type) for chunk in chunks]
        )

    return segment(text_or_empty(html))


def train_block_classifier(
    pages: DataFrame,
    html: str = "html",
    sample_pages: int = 2000,
    max_blocks: int = 100_000,
) -> dict[str, float]:
    """Fit the text feature weights to a corpus, for use on pages that lack semantic markup.

    Trains on at most `max_blocks` blocks from about `sample_pages` pages, with labels derived from
    explicit markup such as `article` or `nav`. Returns the prior weights if no block is labelled.
    """
    fraction = sample_pages / max(1, pages.count())
    sampled_html = pages.where(F.xxhash64(html) / 2.0**64 + 0.5 <= fraction).select(
        F.col(html).alias("html")
    )
    blocks = sampled_html.distinct().select(F.inline_outer(_segment_html("html")))
    labelled = blocks.where(F.col("in_content") + F.col("in_boilerplate") > 0)
    columns = ["in_content", *TEXT_FEATURES]
    sample = labelled.select(F.xxhash64("text").alias("draw"), *columns).orderBy(
        "draw", *columns
    )
    sample = sample.limit(max_blocks).toArrow()

    feature_names = ["bias", *TEXT_FEATURES]
    features = np.column_stack(
        [np.ones(len(sample)), *(sample[name] for name in TEXT_FEATURES)]
    )
    labels = sample["in_content"].to_numpy()
    n_samples = max(1, len(sample))
    weights = prior = np.array([PRIOR_WEIGHTS[name] for name in feature_names])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) / n_samples + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * probs * (1 - probs)) @ features / n_samples
        weights = weights - np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(feature_names)), gradient
        )
    return {**PRIOR_WEIGHTS, **dict(zip(feature_names, weights.round(3).tolist()))}


def _smoothness_edges(
    distances: list[int], siblings: list[int], strength: int
) -> Iterator[tuple[int, int, int]]:
    for block, (distance, sibling) in enumerate(zip(distances, siblings)):
        if block:
            yield block - 1, block, strength // max(1, distance - 1)
        if 0 <= sibling < block - 1:
            yield sibling, block, strength // 2


def _classify_blocks(
    blocks: Column, weights: Mapping[str, float], smoothness: float
) -> Column:
    strength = round(smoothness * _CAPACITY_UNIT)

    def compute_capacity(block: Column) -> Column:
        terms = (
            weight * block[name] for name, weight in weights.items() if name != "bias"
        )
        return (sum(terms, F.lit(weights["bias"])) * _CAPACITY_UNIT).cast("int")

    @F.arrow_udf("array<boolean>")
    def solve_min_cut(
        capacities: pa.Array, distances: pa.Array, siblings: pa.Array
    ) -> pa.Array:
        graphs = zip(
            capacities.to_pylist(), distances.to_pylist(), siblings.to_pylist()
        )
        masks = [
            find_source_side(scores, _smoothness_edges(*layout, strength))
            for scores, *layout in graphs
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    return solve_min_cut(
        F.transform(blocks, compute_capacity),
        blocks["dom_distance"],
        blocks["previous_sibling"],
    )


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    smoothness: float = 1.5,
    html: str = "html",
) -> DataFrame:
    """Replace the `html` column with `text`: the content blocks in order, joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Higher `smoothness` makes neighbouring blocks more likely to share a label. Ties are broken in
    favour of keeping less content.

    Null, empty and content-free pages produce an empty text. Each row is processed independently,
    with no limit on page length or depth. Other columns pass through unchanged, but an existing
    `text` column is overwritten. Empty input produces empty output.
    """
    passthrough = row_struct(pages, html.lower(), "text")
    segmented = pages.select(
        passthrough.alias("row"), _segment_html(html).alias("blocks")
    )
    content_mask = _classify_blocks(F.col("blocks"), weights, smoothness)
    content = F.zip_with(
        "blocks.text", content_mask, lambda text, is_content: F.when(is_content, text)
    )
    return segmented.select("row.*", F.array_join(content, "\n\n").alias("text"))
