"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is represented by the mean
of its rows, and a softmax layer maps that to the probability of good quality. Case and punctuation are preserved
because they are strong signals of low-quality text.

Training uses stochastic gradient descent (SGD) with model averaging: in each epoch, a separate task per shard of the
labelled sample runs SGD from the current model, and the resulting parameters are averaged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from matchlake.llm.arrays import (
    from_binary_array,
    reduce_segments,
    concat_ranges,
    to_binary_array,
    as_contiguous_array,
)
from matchlake.llm.labels import sample_labelled_docs
from matchlake.llm.text import (
    Words,
    rebatch_by_bytes,
    hash_char_ngrams,
    hash_strings,
    make_text_udf,
    hash_to_bucket,
)

HASH_BITS = 17
EMBEDDING_DIM = 8
NGRAM_SIZES = (2, 3, 4)
# Each word has three equally weighted parts: its unigram, its bigram with the previous word, and its n-gram mean.
NUM_PARTS = 3
# Shard models are averaged in this many slices, so that no process has to hold them all in memory.
PARAMETER_SLICES = 8


class _SubwordFeatures:
    """Hashed features (embedding row indices) for a block of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        hashes = hash_strings(words.vocabulary)
        self.word_rows = hash_to_bucket(hashes, HASH_BITS)
        self.ngram_rows, self.ngram_offsets = hash_char_ngrams(
            words.vocabulary, NGRAM_SIZES, HASH_BITS
        )
        self.ngram_counts = reduce_segments(
            (self.ngram_rows < 2**HASH_BITS).sum(axis=0), self.ngram_offsets
        )
        # Hashing a bigram by its difference maps all doubled words to one row, which generalizes to unseen words.
        current_hashes = hashes[words.index]
        previous_hashes = np.roll(current_hashes, 1)
        previous_hashes[words.offsets[:-1][words.counts > 0]] = 1
        self.pair_rows = hash_to_bucket(current_hashes - previous_hashes, HASH_BITS)

    def average(self, row_values: np.ndarray) -> np.ndarray:
        """Return each text's weighted mean of ``row_values``, which holds one value per embedding row."""
        ngram_sums = reduce_segments(
            np.append(row_values, 0)[self.ngram_rows].sum(axis=0), self.ngram_offsets
        )
        total = self.words.total(
            row_values[self.word_rows] + ngram_sums / self.ngram_counts
        )
        total += reduce_segments(row_values[self.pair_rows], self.words.offsets)
        return total / (NUM_PARTS * np.maximum(self.words.counts, 1))

    def bag(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct embedding rows and their weights in its mean embedding."""
        span = slice(*self.words.offsets[text_idx : text_idx + 2])
        word_ids, word_counts = np.unique(self.words.index[span], return_counts=True)
        sizes = self.ngram_offsets[word_ids + 1] - self.ngram_offsets[word_ids]
        ngrams = self.ngram_rows[:, concat_ranges(self.ngram_offsets[word_ids], sizes)]
        ngram_weights = np.broadcast_to(
            np.repeat(word_counts / self.ngram_counts[word_ids], sizes), ngrams.shape
        )
        is_valid = ngrams < 2**HASH_BITS
        bigrams = self.pair_rows[span]
        rows, inverse = np.unique(
            np.concatenate([self.word_rows[word_ids], bigrams, ngrams[is_valid]]),
            return_inverse=True,
        )
        weights = np.bincount(
            inverse,
            np.concatenate(
                [word_counts, np.ones(len(bigrams)), ngram_weights[is_valid]]
            ),
        )
        return rows, (weights / (NUM_PARTS * max(len(bigrams), 1))).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax probability of label 1. The output layer is linear, so it is applied before averaging."""
        row_margins = self.embeddings.astype(np.float64) @ (
            self.output[:, 1] - self.output[:, 0]
        )
        margin = _SubwordFeatures(texts).average(row_margins) + (
            self.bias[1] - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -margin))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good quality. Null or empty text is scored by the bias alone."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double"
        )(text)


def _model_from_parameters(parameters: np.ndarray) -> QualityModel:
    """Build a model whose arrays are views into a flat parameter vector."""
    embeddings, output, bias = np.split(
        parameters, [2**HASH_BITS * EMBEDDING_DIM, len(parameters) - 2]
    )
    return QualityModel(
        embeddings.reshape(-1, EMBEDDING_DIM), output.reshape(EMBEDDING_DIM, 2), bias
    )


def _run_sgd(
    model: QualityModel, shard: pa.Table, learning_rates: np.ndarray, seed: int
) -> None:
    """Update ``model`` in place with one single-example step per learning rate, reshuffling the shard on each pass."""
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    feature_bags = []
    for block in rebatch_by_bytes(shard.to_batches()):
        features = _SubwordFeatures(block["text"])
        feature_bags += map(features.bag, range(len(block)))
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng(seed)
    order = np.concatenate(
        [
            rng.permutation(len(feature_bags))
            for _ in range(0, len(learning_rates), len(feature_bags))
        ]
    )
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    for example_idx, learning_rate in zip(order, learning_rates):
        rows, weights = feature_bags[example_idx]
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_idx]] -= 1
        # Averaging shrinks each row's gradient by the text length; divide by the weights' squared norm to compensate.
        step = learning_rate / max(float(weights @ weights), 0.01) * (output @ error)
        embeddings[rows] = vectors - np.outer(weights, step)
        output -= learning_rate * np.outer(hidden, error) / (1 + hidden @ hidden)
        bias -= learning_rate * error


def _average_shard_parameters(copies: pa.Table) -> pa.Table:
    values, _ = from_binary_array(
        as_contiguous_array(copies.sort_by("shard")["parameters"]), "f4"
    )
    mean = values.reshape(len(copies), -1).mean(axis=0)
    return pa.table({"slice": copies["slice"][:1], "parameters": [mean.tobytes()]})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 16_000,
    num_shards: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.2,
    min_steps: int = 1000,
) -> QualityModel:
    """Train on up to ``max_training_rows`` documents that have a row in ``labels`` (``doc_id``, ``label``).

    In each epoch, every shard makes one full pass over its texts and repeats them if needed to reach ``min_steps``.
    See ``sample_labelled_docs`` for null and duplicate handling. With no labelled rows, every text scores 0.5.
    """
    by_shard = sample_labelled_docs(docs, labels, max_training_rows).groupBy(
        pmod("draw", lit(num_shards)).alias("shard")
    )
    parameters = np.zeros((2**HASH_BITS + 2) * EMBEDDING_DIM + 2, np.float32)
    _model_from_parameters(parameters).output[:] = np.random.default_rng(0).normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)
    )

    def run_epoch(initial_parameters: np.ndarray, epoch: int) -> np.ndarray:
        def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
            progress = (
                epoch + np.linspace(0, 1, max(len(shard), min_steps), endpoint=False)
            ) / epochs
            shard_parameters = initial_parameters.copy()
            _run_sgd(
                _model_from_parameters(shard_parameters),
                shard,
                (learning_rate * (1 - progress)).astype(np.float32),
                seed=epoch,
            )
            slices = to_binary_array(
                shard_parameters,
                np.arange(PARAMETER_SLICES + 1)
                * len(shard_parameters)
                // PARAMETER_SLICES,
            )
            return pa.table(
                {
                    "shard": pa.repeat(key[0], PARAMETER_SLICES),
                    "slice": np.arange(PARAMETER_SLICES),
                    "parameters": slices,
                }
            )

        shard_models = by_shard.applyInArrow(
            train_shard, "shard long, slice long, parameters binary"
        )
        averaged_slices = sorted(
            shard_models.groupBy("slice")
            .applyInArrow(_average_shard_parameters, "slice long, parameters binary")
            .collect()
        )
        return np.concatenate(
            [np.frombuffer(row.parameters, np.float32) for row in averaged_slices]
            or [initial_parameters]
        )

    for epoch in range(epochs):
        parameters = run_epoch(parameters, epoch)
    return _model_from_parameters(parameters)
