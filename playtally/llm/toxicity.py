"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on binary features for the presence and repetition of words and
stems. Weights are non-negative, so adding benign text cannot mask an insult. Each labelled text
that mentions an identity group is paired with counterfactuals that mention another group, and
training penalises the squared logit difference. This keeps a mere mention of a frequently targeted
group from being scored as toxic.

Spark samples the labelled texts, generates counterfactuals and selects features. The weights are
fitted on that bounded sample, and scoring is a map over all rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    offsets_to_segment_ids,
    run_starts,
    sigmoid,
)
from playtally.llm.frames import working_tables
from playtally.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from playtally.llm.paired_regression import SparseBinaryMatrix, fit_paired_logistic
from playtally.llm.texts import (
    split_batches,
    build_folding_table,
    split_words,
    text_or_empty,
    text_slices,
    to_utf8,
)

_PUNCTUATION_FOLDING_TABLE = build_folding_table(string.whitespace + string.punctuation)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_STEM_BYTES = (4, 6)
_COUNT_CHUNK_BYTES = 2**22

# A feature is a term hash whose two low bits hold the index of a count threshold the term reaches.
_TERM_COUNT_THRESHOLDS = (1, 2, 3, 5)
_TERM_HASH_MASK = ~3

# Critical value at p = 0.001 for the G-test of independence between a feature and the label.
_MIN_CHI_SQUARED = 10.83

# A feature must also be this many times as frequent in toxic texts, which filters out common words.
_MIN_LIFT = 2


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and replace punctuation with spaces."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return [text.translate(_PUNCTUATION_FOLDING_TABLE) for text in to_utf8(cleaned)]


def _hash_terms(normalized_texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, and each text's offsets into that array."""
    words = split_words(normalized_texts)
    terms = np.zeros((len(words.starts), 1 + len(_STEM_BYTES)), np.uint64)
    terms[:, 0] = words.hashes()
    for column, size in enumerate(_STEM_BYTES, 1):
        eligible = np.flatnonzero(words.lengths >= size)
        terms[eligible, column] = ~hash_spans(
            words.data, words.starts[eligible], np.full(len(eligible), size)
        )
    nonzero = np.flatnonzero(terms)
    offsets = np.searchsorted(nonzero, words.bounds * terms.shape[1])
    return terms.ravel()[nonzero].view(np.int64) & _TERM_HASH_MASK, offsets


def _extract_features(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `(text index, feature)` for each count threshold a term reaches, ordered by text."""
    text_ids = offsets_to_segment_ids(offsets)
    terms = np.concatenate(
        [np.sort(text_terms) for text_terms in np.split(terms, offsets[1:-1])]
    )
    positions = np.arange(len(terms))
    counts = (
        1 + positions - np.maximum.accumulate(positions * run_starts(text_ids, terms))
    )
    at_threshold = np.flatnonzero(np.isin(counts, _TERM_COUNT_THRESHOLDS))
    return text_ids[at_threshold], terms[at_threshold] | np.searchsorted(
        _TERM_COUNT_THRESHOLDS, counts[at_threshold]
    )


def _match_features(
    normalized_texts: Sequence[bytes], features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return `(text index, feature index)` for each of `features` in a text, ordered by text."""
    terms, offsets = _hash_terms(normalized_texts)
    in_vocab = np.flatnonzero(
        pd.Index(terms).isin(features.to_numpy() & _TERM_HASH_MASK)
    )
    text_ids, hashes = _extract_features(
        terms[in_vocab], np.searchsorted(in_vocab, offsets)
    )
    feature_ids = features.get_indexer(hashes)
    return text_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: selected feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, without truncating it.

        The score depends only on the text. Null or empty text gets the lowest possible score.
        """
        hashes = self.features
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            features = pd.Index(hashes)
            logits = np.full(len(texts), bias)
            for chunk in text_slices(texts):
                text_ids, feature_ids = _match_features(
                    _normalize_texts(texts[chunk]), features
                )
                np.add.at(logits, chunk.start + text_ids, weights[feature_ids])
            return pa.array(sigmoid(logits))

        return probability(text_or_empty(text))


def _sample_per_class(
    texts: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return up to `max_per_class` distinct `(text, toxic)` rows per class, and sampling rates."""
    texts = texts.withColumn("draw", F.xxhash64("text"))
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    labelled = (
        texts.join(doc_labels, "doc_id")
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"))
    )
    with working_tables(texts.sparkSession) as save:
        labelled = save(labelled)
        class_counts = dict(labelled.groupBy("toxic").count().collect())
        rates = {
            toxic: min(1.0, max_per_class / class_counts.get(toxic, 1))
            for toxic in (False, True)
        }
        threshold = F.when(F.col("toxic"), rates[True]).otherwise(rates[False])
        candidates = (
            labelled.where(F.col("draw") / 2.0**64 + 0.5 <= threshold)
            .toArrow()
            .sort_by("draw")
        )
    by_class = [
        candidates.filter(pc.field("toxic") == toxic)[:max_per_class] for toxic in rates
    ]
    sampled_labels = texts.sparkSession.createDataFrame(
        pa.concat_tables(by_class).combine_chunks()
    )
    sample = texts.join(F.broadcast(sampled_labels), "draw").dropDuplicates(["draw"])
    return sample.select("text", "toxic"), rates


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
        parts = []
        for batch in split_batches([chunk]):
            text_ids, hashes = _extract_features(
                *_hash_terms(_normalize_texts(batch["text"]))
            )
            parts.append((hashes, np.array(batch["toxic"])[text_ids]))
        hashes, is_toxic = map(np.concatenate, zip(*parts))
        feature_ids, features = pd.factorize(hashes)
        toxic_counts = np.bincount(feature_ids[is_toxic], minlength=len(features))
        yield pa.record_batch(
            {
                "feature": features,
                "in_toxic": toxic_counts,
                "in_all": np.bincount(feature_ids),
            }
        )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select features significantly more frequent in toxic texts, by descending G statistic."""
    n_toxic, n_total = sample.agg(F.count_if("toxic"), F.count("*")).first()
    if n_toxic in (0, n_total):
        return np.empty(0, np.int64)
    counts = (
        sample.mapInArrow(_count_features, "feature long, in_toxic long, in_all long")
        .groupBy("feature")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all"))
    )

    def log_likelihood(positives: Column, total: Column) -> Column:
        terms = [
            n * F.log(F.try_divide(n, total)) for n in (positives, total - positives)
        ]
        return F.zeroifnull(terms[0]) + F.zeroifnull(terms[1])

    toxic_freq = F.col("in_toxic")
    doc_freq = F.col("in_all")
    split_ll = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    significant = (
        counts.where(
            (toxic_freq > 1)
            & (
                toxic_freq * (n_total - n_toxic)
                >= _MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
            )
        )
        .withColumn(
            "evidence", 2 * (split_ll - log_likelihood(F.lit(n_toxic), F.lit(n_total)))
        )
        .where(F.col("evidence") >= _MIN_CHI_SQUARED)
        .orderBy(F.desc("evidence"), "feature")
    )
    return significant.limit(max_features).toArrow()["feature"].to_numpy()


def _augment_with_counterfactuals(
    sample: DataFrame, hashes: np.ndarray, swapper: TermSwapper, swaps: int
) -> pa.Table:
    """Return `(version, toxic, features)` for each text (version 0), then its counterfactuals."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = pd.Index(hashes)
        for chunk in split_batches(batches):
            groups = [
                [t, *swapper.counterfactuals(t, swaps)]
                for t in _normalize_texts(chunk["text"])
            ]
            group_offsets = lengths_to_offsets([len(group) for group in groups])
            text_ids, feature_ids = _match_features(
                [text for group in groups for text in group], features
            )
            rows = offsets_to_segment_ids(group_offsets)
            offsets = np.searchsorted(text_ids, np.arange(group_offsets[-1] + 1))
            yield pa.record_batch(
                {
                    "draw": chunk["draw"].take(rows),
                    "version": np.arange(group_offsets[-1]) - group_offsets[rows],
                    "toxic": chunk["toxic"].take(rows),
                    "features": pa.ListArray.from_arrays(
                        offsets, feature_ids.astype(np.int32)
                    ),
                }
            )

    versions = sample.withColumn("draw", F.xxhash64("text")).mapInArrow(
        featurize, "draw long, version long, toxic boolean, features array<int>"
    )
    return versions.toArrow().sort_by([("draw", "ascending"), ("version", "ascending")])


def _to_sparse_rows(versions: pa.Table, rows: np.ndarray) -> SparseBinaryMatrix:
    features = versions["features"].take(rows).combine_chunks()
    return SparseBinaryMatrix(
        features.value_parent_indices().to_numpy(), features.flatten().to_numpy()
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 2.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    swaps: int = 3,
    max_per_class: int = 25_000,
    max_features: int = 10_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on `docs` joined to `labels` on `key`. A non-zero `label` means toxic.

    Training uses at most `max_features` features and `max_per_class` full texts per class, weighted
    by inverse sampling rate. Each text with identity terms gets `swaps` counterfactuals. `pairing`
    weights their mean squared logit difference relative to the text's loss; 0 disables the penalty.

    Rows with a null label or key are skipped, and null text is treated as empty. Identical texts
    are deduplicated and count as toxic if any of their labels is toxic. Other columns are ignored.
    With a single class, every text scores the smoothed class prior. With no labels, every text
    scores as non-toxic.
    """
    texts = docs.select(F.col(key).alias("doc_id"), text_or_empty(text).alias("text"))
    labels = labels.select(
        F.col(key).alias("doc_id"), F.col(label).cast("boolean").alias("toxic")
    )
    sample, sampling_rates = _sample_per_class(texts, labels, max_per_class)
    with working_tables(docs.sparkSession) as save:
        sample = save(sample)
        hashes = _select_features(sample, max_features)
        versions = _augment_with_counterfactuals(
            sample, hashes, TermSwapper(identity_terms), swaps
        )

    version = versions["version"].to_numpy()
    originals = np.flatnonzero(version == 0)
    swapped = np.flatnonzero(version)
    is_toxic = versions["toxic"].to_numpy().astype(bool)
    sample_weights = np.where(
        is_toxic, 1 / sampling_rates[True], 1 / sampling_rates[False]
    )
    weights, bias = fit_paired_logistic(
        _to_sparse_rows(versions, originals),
        is_toxic[originals],
        sample_weights[originals],
        pairs=(
            _to_sparse_rows(versions, swapped - version[swapped]),
            _to_sparse_rows(versions, swapped),
        ),
        pair_weights=sample_weights[swapped] * pairing / max(1, swaps),
        features=len(hashes),
    )
    return ToxicityModel(hashes[weights > 0], weights[weights > 0], bias)
