"""Shared test helpers: synthetic text, small DataFrames and pure-Python reference code."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "ÄRGER über 𝄞 <|endoftext|>",
    "x" * 5000,
]

# Intermediate and output column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "digest",
    "size",
    "count",
    "score",
    "label",
    "position",
    "a.b`c",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def documents(spark, texts: Iterable[str | None]):
    """Create a `(doc_id, text)` DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(df):
    """Add columns whose names collide with those used by the operators."""
    extra_cols = (
        F.lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_cols)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect all rows as tuples, sorted by `repr` for a null-safe ordering."""
    return sorted(map(tuple, df.collect()), key=repr)


def compute_degrees_and_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> tuple[list, list]:
    """Return the degree and component ID (smallest reachable node) of nodes numbered from 0."""
    degrees = [0] * num_nodes
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        roots = find_root(src), find_root(dst)
        parents[max(roots)] = min(roots)
    return degrees, [find_root(node) for node in range(num_nodes)]
