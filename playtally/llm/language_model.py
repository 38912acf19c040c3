"""Document scoring with a log-bilinear language model trained on the full corpus.

Texts are tokenized into words, with A-Z lowercased, followed by an end token. Every training token
is counted and trained on. The most frequent words have their own embeddings. All others, including
unseen words, share a "rare" symbol whose probability is split by their exact counts with add-one
smoothing.

Training runs in phases: each task runs stochastic gradient ascent on its partition of the phase's
documents, and the resulting weights are averaged in a shuffle. Only fixed-size vocabularies and
weights are broadcast; counts for the remaining words stay in a table and are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import lengths_to_offsets
from playtally.llm.frames import collect_most_frequent, save_table, get_column_type
from playtally.llm.log_bilinear import LogBilinear, ModelShape
from playtally.llm.texts import (
    split_batches,
    split_words,
    text_or_empty,
    text_slices,
    to_utf8,
)

_END_TOKEN = 0
_RARE_SYMBOL = 0

_COUNT_CHUNK_BYTES = 2**25
_SHUFFLE_CHUNK_BYTES = 2**22
_SCORE_CHUNK_BYTES = 2**20

# Approximate minimum tokens per task, since averaging many short training runs converges poorly.
_TOKENS_PER_RUN = 10**6
_LEARNING_RATE = 0.8
_WEIGHT_BLOCKS = 64


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offsets into it."""
    tokens, lengths = [], []
    for text_slice in text_slices(texts):
        words = split_words(to_utf8(texts[text_slice]))
        tokens.append(
            np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
        )
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
        tokens, counts = np.unique(_hash_tokens(chunk["text"])[0], return_counts=True)
        yield pa.record_batch({"token": tokens, "count": counts})


def _symbols(ranks: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    """Map token frequency ranks to model symbols. Rank -1 means out of vocabulary (OOV)."""
    return np.where(ranks + 1 < len(unigram), ranks + 1, _RARE_SYMBOL)


def _average_weights(task_weights: DataFrame) -> np.ndarray | None:
    """Average `(block, tokens, weights)` rows, weighted by token count. Return None if empty."""

    def average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, token_counts = {}, {}
        for batch in batches:
            for block, count, weights in zip(*batch.to_pydict().values()):
                weighted = count * np.frombuffer(weights, np.float32).astype(float)
                sums[block] = sums.get(block, 0) + weighted
                token_counts[block] = token_counts.get(block, 0) + count
        if sums:
            means = [
                (sums[block] / token_counts[block]).astype(np.float32).tobytes()
                for block in sums
            ]
            yield pa.record_batch({"block": list(sums), "weights": means})

    blocks = (
        task_weights.repartition("block")
        .mapInArrow(average_blocks, "block long, weights binary")
        .collect()
    )
    weight_bytes = b"".join(row.weights for row in sorted(blocks))
    return np.frombuffer(weight_bytes, np.float32) if blocks else None


def _train_phase(
    texts: DataFrame,
    vocabulary: Broadcast,
    shape: ModelShape,
    weights: np.ndarray,
    batch_size: int,
    phase: int,
) -> np.ndarray:
    """Train a copy of the model on each partition and return the averaged weights."""
    initial_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_index, _, unigram = vocabulary.value
        model = LogBilinear(unigram, shape, initial_weights.value.copy())
        n_tokens = 0
        rng = np.random.default_rng([phase, TaskContext.get().partitionId()])
        for chunk in split_batches(batches, _SHUFFLE_CHUNK_BYTES):
            tokens, offsets = _hash_tokens(chunk["text"])
            symbols = _symbols(token_index.get_indexer(tokens), unigram)
            learning_rate = _LEARNING_RATE / (1 + phase)
            model.learn(
                model.contexts(symbols, offsets),
                symbols,
                batch_size,
                learning_rate,
                rng,
            )
            n_tokens += len(tokens)
        if n_tokens:
            blocks = [
                block.tobytes()
                for block in np.array_split(model.weights, _WEIGHT_BLOCKS)
            ]
            block_ids = np.arange(_WEIGHT_BLOCKS)
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "tokens": np.full_like(block_ids, n_tokens),
                    "weights": blocks,
                }
            )

    averaged = _average_weights(
        texts.mapInArrow(train_partition, "block long, tokens long, weights binary")
    )
    initial_weights.unpersist()
    return weights if averaged is None else averaged.reshape(weights.shape)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with the `(token, count)` table of its training tokens."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    shape: ModelShape
    weights: np.ndarray
    _vocabulary: Broadcast

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, train_tokens, base_score, score)` for each row.

        `score` is the log10 probability of the full text under this model, and `base_score` under
        an add-one smoothed unigram model. `n_known` counts the tokens seen in training. A null or
        empty text consists of only the end token. Rows are scored independently, even with null or
        duplicate keys. Other columns are ignored. Empty input produces empty output.
        """
        texts = docs.select(
            F.col(key).alias("doc_id"), text_or_empty(text).alias("text")
        )
        partial_scores = self._score_listed(texts).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
        partial_scores = save_table(partial_scores)
        oov_stats = (
            partial_scores.select("row_id", F.explode("unlisted").alias("token"))
            .join(self.counts, "token")
            .groupBy("row_id")
            .agg(
                F.count("*").alias("more"),
                F.sum(F.log10(F.col("count") + 1)).alias("more_logs"),
            )
        )
        smoothed_total = self.train_tokens + self.distinct_tokens + 1
        log_counts = F.col("log_counts") + F.zeroifnull("more_logs")
        base_score = log_counts - F.col("n_tokens") * math.log10(smoothed_total)
        return partial_scores.join(oov_stats, "row_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.zeroifnull("more")).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + F.col("gain")).alias("score"),
        )

    def _score_listed(self, texts: DataFrame) -> DataFrame:
        """Compute each text's `gain` over the unigram model and the statistics that need no join."""
        vocabulary, shape = self._vocabulary, self.shape
        weights = texts.sparkSession.sparkContext.broadcast(self.weights)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_index, log_counts, unigram = vocabulary.value
            model = LogBilinear(unigram, shape, weights.value)
            log_unigram = np.log(unigram)
            for chunk in split_batches(batches, _SCORE_CHUNK_BYTES):
                tokens, offsets = _hash_tokens(chunk["text"])
                ranks = token_index.get_indexer(tokens)
                symbols = _symbols(ranks, unigram)
                oov_indices = np.flatnonzero(ranks < 0)
                log_probs = model.log_probabilities(
                    model.contexts(symbols, offsets), symbols
                )
                gain = np.add.reduceat(
                    log_probs - log_unigram[symbols], offsets[:-1]
                ) / math.log(10)
                oov_offsets = np.searchsorted(oov_indices, offsets)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_listed": np.diff(offsets - oov_offsets),
                        "log_counts": np.add.reduceat(
                            log_counts[ranks + 1], offsets[:-1]
                        ),
                        "gain": gain,
                        "unlisted": pa.ListArray.from_arrays(
                            oov_offsets, tokens[oov_indices]
                        ),
                    }
                )

        return texts.mapInArrow(
            score_partition,
            f"doc_id {get_column_type(texts, 'doc_id')}, n_tokens long, n_listed long, log_counts double,"
            " gain double, unlisted array<long>",
        )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    shape: ModelShape = ModelShape(),
    word_vectors: int = 8192,
    min_count: int = 10,
    listed_words: int = 2**19,
    phases: int = 4,
) -> LanguageModel:
    """Count tokens and train a language model on the full text of every row in `docs`.

    Null is treated as empty, and duplicate rows are counted each time. Up to `word_vectors` words
    with at least `min_count` occurrences get embeddings, with ties broken by word hash. Counts for
    up to `listed_words` words are broadcast, purely to avoid a join for those words. A large corpus
    is sharded across the `phases`; a small one is read in full in each phase. With empty input,
    every token is treated as the unseen word and has probability 1.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = save_table(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    top_tokens = collect_most_frequent(counts, max(listed_words, word_vectors))
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    smoothed_counts = top_tokens["count"].to_numpy() + 1
    embedded_counts = smoothed_counts[smoothed_counts > min_count][:word_vectors]
    unigram = np.append(
        n_tokens + n_distinct + 1 - embedded_counts.sum(), embedded_counts
    ) / (n_tokens + n_distinct + 1)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(top_tokens["token"].to_numpy()),
            np.log10(np.append(1, smoothed_counts)),
            unigram,
        )
    )

    n_shards = min(phases, max(1, n_tokens // _TOKENS_PER_RUN))
    n_partitions = max(1, n_tokens // n_shards // _TOKENS_PER_RUN)
    batch_size = min(4096, max(64, n_tokens // 256))
    weights = LogBilinear(unigram, shape).weights
    for phase in range(phases):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), n_shards) == phase % n_shards
        ).coalesce(n_partitions)
        weights = _train_phase(shard, vocabulary, shape, weights, batch_size, phase)
    return LanguageModel(counts, n_tokens, n_distinct, shape, weights, vocabulary)
