"""Test language model counts against pure Python, plus normalisation and held-out quality."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.llm.language_model import train_language_model
from playtally.llm.log_bilinear import LogBilinear, ModelShape
from playtally.llm.plans import language_model_scores
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_clashing_columns,
    words_of,
)


def tokenize(text):
    return [*words_of(text), None]


@pytest.mark.parametrize("listed_words", [0, 2**19])
def test_counts_and_base_scores_are_exact_regardless_of_broadcast_size(
    cluster_like, listed_words
):
    train_texts = [
        generate_text(seed, 80, vocabulary=300) for seed in range(30)
    ] + EDGE_CASE_TEXTS * 2
    eval_texts = [*train_texts, "W1 never seen w2", generate_text(99, 150_000)]
    model = train_language_model(
        documents(cluster_like, train_texts),
        word_vectors=20,
        listed_words=listed_words,
        phases=1,
    )
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = sum(counts.values())
    rows = model.score(
        with_clashing_columns(documents(cluster_like, eval_texts))
    ).collect()
    assert len(rows) == len(eval_texts)
    for row in rows:
        frequencies = [counts[token] for token in tokenize(eval_texts[row.doc_id])]
        expected = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        assert row[1:4] == (
            len(frequencies),
            sum(count > 0 for count in frequencies),
            total,
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row.score < 0


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    unigram = 1 / np.arange(1, 301)
    model = LogBilinear(unigram / unigram.sum(), ModelShape(classes=12))
    model.weights += rng.normal(0, 0.5, model.weights.shape)
    for context in rng.integers(301, size=(5, 3)):
        log_probs = model.log_probabilities(np.tile(context, (300, 1)), np.arange(300))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_model_learns_word_order(spark):
    rng = random.Random(0)

    def generate_sequence():
        start = rng.randrange(12)
        return [f"n{(start + step) % 12}" for step in range(30)]

    model = train_language_model(
        documents(spark, [" ".join(generate_sequence()) for _ in range(1500)])
    )
    words = generate_sequence()
    eval_df = documents(spark, [" ".join(words), " ".join(reversed(words))])
    forward, backward = model.score(eval_df).orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < backward.base_score < 2 * forward.score


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = language_model_scores(spark, medium_dir).filter("held_out")
    gain = held_out.agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert gain > 0.05


def test_scores_each_row_with_null_or_duplicate_id(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (1, "c")]
    docs = spark.createDataFrame(rows, ["doc_id", "text"])
    model = train_language_model(docs, word_vectors=0, listed_words=0, phases=1)
    assert sorted(row.n_known for row in model.score(docs).collect()) == [2, 3, 3, 3]


def test_empty_corpus_yields_model_with_only_unknown_token(spark):
    model = train_language_model(documents(spark, []), phases=1)
    assert collect_sorted_rows(model.score(documents(spark, ["any thing"]))) == [
        (0, 3, 0, 0, 0.0, 0.0)
    ]
    assert collect_sorted_rows(model.score(documents(spark, []))) == []
