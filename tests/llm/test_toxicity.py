"""Test held-out accuracy and false positive reduction on neutral identity mentions. All texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playtally.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from playtally.llm.plans import read_table, toxicity_scores
from playtally.llm.toxicity import train_toxicity
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def train_model(spark, examples, **train_kwargs):
    texts = [text for text, _ in examples]
    labels = [label for _, label in examples]
    docs_df = with_clashing_columns(documents(spark, texts))
    return train_toxicity(
        docs_df,
        spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA),
        **train_kwargs,
    )


def score_texts(spark, model, texts):
    return [
        row[0] for row in documents(spark, texts).select(model.score("text")).collect()
    ]


@pytest.fixture(scope="module")
def biased():
    """Return examples where one identity term appears only in toxic texts, some with no recurring insult."""
    clean = [(f"my christian neighbour {generate_text(n, 8)}", 0) for n in range(40)]
    clean += [(generate_text(n, 10), 0) for n in range(40, 400)]
    insults = [(f"you blockhead {generate_text(n, 8)}", 1) for n in range(400, 440)]
    attacks = [
        (f"muslim {'blockhead' * (n % 2)} {generate_text(n, 8)}", 1)
        for n in range(440, 480)
    ]
    return clean + insults + attacks


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    spark, biased
):
    texts = ["I am a proud Muslim.", "I am a proud Christian.", "What a “BLOCKHEAD”!"]
    baseline_scores = score_texts(spark, train_model(spark, biased, pairing=0), texts)
    paired_scores = score_texts(spark, train_model(spark, biased), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert paired_scores[0] < 0.15 and abs(paired_scores[0] - paired_scores[1]) < 0.05
    assert min(baseline_scores[2], paired_scores[2]) > 0.8


def test_detects_insult_at_end_of_long_text_and_scores_edge_cases_low(spark, biased):
    model = train_model(
        spark, [*biased, (None, 0), ("you blockhead", None), *biased[:50]]
    )
    long_text = generate_text(7, 300_000)
    *clean_scores, insult_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, long_text, long_text + " blockhead"]
    )
    assert max(clean_scores) < 0.3 < insult_score


def test_downsampled_training_gives_similar_scores(spark, biased):
    texts = ["hello", "blockhead"]
    sampled_scores = score_texts(
        spark, train_model(spark, biased, max_per_class=60), texts
    )
    assert sampled_scores == pytest.approx(
        score_texts(spark, train_model(spark, biased), texts), abs=0.1
    )


@pytest.mark.parametrize("examples", [[], [("fine", 0)], [("unlabelled", None)]])
def test_scores_are_low_without_toxic_training_examples(spark, examples):
    assert (
        max(score_texts(spark, train_model(spark, examples), ["anything", None])) < 0.3
    )


def test_counterfactuals_swap_terms_within_their_group_only():
    swapper = TermSwapper(IDENTITY_TERMS)
    variants = swapper.counterfactuals(b"the women and the menu", 3)
    assert sorted(variants) == [
        b"the %b and the menu" % w for w in (b"boys", b"girls", b"men")
    ]
    assert swapper.counterfactuals(b"nobody is named", 3) == []


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_dir):
    held_out_df = toxicity_scores(spark, large_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    # Adjust recall because 5% of the texts labelled toxic contain no offensive word.
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / (0.95 * actual_positives) > 0.95
    )
