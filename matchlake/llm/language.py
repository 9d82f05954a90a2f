"""Language identification with support for multilingual texts (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed character n-grams, counted over all its training texts. A text is modelled
as a mixture: each word is drawn from one language, with the likelihood of its n-grams. Expectation-maximisation (EM)
estimates the mixture weights, and a language is kept only if it improves the likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    sizes_to_offsets,
    reduce_segments,
    concat_ranges,
    to_list_array,
)
from matchlake.llm.text import (
    BLOCK_BYTES,
    Words,
    as_utf8,
    rebatch_by_bytes,
    hash_char_ngrams,
    matches_regex,
    make_text_udf,
)

UNDETERMINED = "und"
HASH_BITS = 17
NGRAM_SIZES = (1, 2, 3, 4)
MAX_LANGUAGES = 500
# Interpolation weight for smoothing each language's n-gram distribution towards the mean of all languages.
SMOOTHING = 0.01
# Floor on a word's relative likelihood, so that a single name or loanword does not add a language to the mixture.
MIN_LIKELIHOOD = 1e-4
TOLERANCE = 1e-3
RESULT_TYPE = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


def _extract_words_with_letters(texts: pa.Array) -> Words:
    words = Words.of(texts).normalized()
    return words.only(matches_regex(words.vocabulary, r"\pL"))


@dataclass(frozen=True)
class _Evidence:
    """The likelihood of each word (column) under each language (row), for texts with at least one word."""

    likelihoods: np.ndarray
    sizes: np.ndarray

    def of(self, text_selector: np.ndarray) -> "_Evidence":
        columns = concat_ranges(
            sizes_to_offsets(self.sizes)[:-1][text_selector], self.sizes[text_selector]
        )
        return _Evidence(
            self.likelihoods.take(columns, axis=1), self.sizes[text_selector]
        )

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(weights, self.sizes, axis=1)

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return its mixture weights and log-likelihood."""
        weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
        unconverged = np.flatnonzero(language_mask.sum(axis=0) > 1)
        evidence = self.of(unconverged)
        while len(unconverged):
            joint = evidence._joint(weights[:, unconverged])
            new_weights = (
                reduce_segments(
                    joint / joint.sum(axis=0), sizes_to_offsets(evidence.sizes)
                )
                / evidence.sizes
            )
            changed = (
                np.abs(new_weights - weights[:, unconverged]).max(axis=0) > TOLERANCE
            )
            weights[:, unconverged] = new_weights
            unconverged = unconverged[changed]
            evidence = evidence.of(changed)
        return weights, reduce_segments(
            np.log(self._joint(weights).sum(axis=0)), sizes_to_offsets(self.sizes)
        )


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Return each text's mixture weights, greedily adding languages by weight while the gain exceeds the penalty."""
    full_weights, max_log_likelihood = evidence.fit(
        np.ones((len(evidence.likelihoods), len(evidence.sizes)), bool)
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    min_gain = penalty * np.log1p(evidence.sizes)
    weights, log_likelihood = evidence.fit(ranks == 0)
    active = np.arange(len(min_gain))
    for num_languages in range(2, len(ranks) + 1):
        active = active[(max_log_likelihood - log_likelihood > min_gain)[active]]
        if not len(active):
            break
        new_weights, new_log_likelihood = evidence.of(active).fit(
            ranks[:, active] < num_languages
        )
        improved = new_log_likelihood - log_likelihood[active] > min_gain[active]
        active = active[improved]
        weights[:, active], log_likelihood[active] = (
            new_weights[:, improved],
            new_log_likelihood[improved],
        )
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with one ``log_probabilities`` row per language, in descending order of training data size."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, text: Column | str = "text", penalty: float = 2.0) -> Column:
        """Return a struct of the text's primary ``lang``, its ``score``, and the ``mixture`` of (``lang``, ``share``).

        The score is the primary language's share of the words, smoothed with one pseudo-word spread evenly over all
        languages, so very short texts score lower. Each additional language must raise the log-likelihood by
        ``penalty * log(1 + words)``. Ties go to the language with more training text. Texts that are null or have
        no letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        block_bytes = BLOCK_BYTES * 4 // max(len(self.languages), 4)
        return make_text_udf(
            lambda texts: self._results(texts, penalty), RESULT_TYPE, block_bytes
        )(text)

    def _shares(self, words: Words, penalty: float) -> np.ndarray:
        weights = np.zeros((len(words.counts), len(self.languages)))
        has_words = words.counts > 0
        if self.languages and has_words.any():
            ngrams, offsets = hash_char_ngrams(words.vocabulary, NGRAM_SIZES, HASH_BITS)
            # All n-gram sizes cover the same characters, so average their log-probabilities rather than summing them.
            log_likelihoods = np.stack(
                [
                    reduce_segments(row[ngrams].mean(axis=0), offsets)
                    for row in self.log_probabilities
                ]
            )
            relative_likelihoods = np.maximum(
                np.exp(log_likelihoods - log_likelihoods.max(axis=0)), MIN_LIKELIHOOD
            )
            evidence = _Evidence(
                relative_likelihoods.take(words.index, axis=1), words.counts[has_words]
            )
            weights[has_words] = _select_languages(evidence, penalty).T
        return weights

    def _results(self, texts: pa.Array, penalty: float) -> pa.Array:
        words = _extract_words_with_letters(texts)
        lang_codes = pa.array([UNDETERMINED, *self.languages])
        weights = np.column_stack([np.zeros(len(texts)), self._shares(words, penalty)])
        primary = weights.argmax(axis=1)
        score = (
            weights.max(axis=1) * words.counts + 1 / max(len(self.languages), 1)
        ) / (words.counts + 1)
        text_indices, lang_indices = np.nonzero(weights)
        order = np.lexsort((-weights[text_indices, lang_indices], text_indices))
        components = pa.StructArray.from_arrays(
            [lang_codes.take(lang_indices), weights[text_indices, lang_indices]],
            ["lang", "share"],
        )
        mixture = to_list_array(
            components.take(order), sizes_to_offsets((weights > 0).sum(axis=1))
        )
        return pa.StructArray.from_arrays(
            [lang_codes.take(primary), score * (primary > 0), mixture],
            ["lang", "score", "mixture"],
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(2**HASH_BITS + 1))
    for batch in rebatch_by_bytes(batches):
        for lang in batch["lang"].unique():
            words = _extract_words_with_letters(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            ngrams, offsets = hash_char_ngrams(words.vocabulary, NGRAM_SIZES, HASH_BITS)
            word_freqs = np.repeat(
                np.bincount(words.index, minlength=len(words.vocabulary)),
                np.diff(offsets),
            )
            counts_by_lang[lang.as_py()] += sum(
                np.bincount(row, word_freqs, minlength=2**HASH_BITS + 1)
                for row in ngrams
            )
    for lang, counts in counts_by_lang.items():
        observed = np.flatnonzero(counts[:-1])
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(observed)),
                "ngram": observed,
                "uses": counts[observed],
            }
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on all rows that have a ``lang`` and a ``text`` containing letters. Rows are not deduplicated.

    The model uses half a megabyte per language. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.dropna(subset=["lang", "text"]).select("lang", as_utf8())
    if docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    table = (
        labelled.mapInArrow(_count_ngrams, "lang string, ngram long, uses double")
        .groupBy("lang", "ngram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    if not len(table):
        return LanguageModel((), np.zeros((0, 2**HASH_BITS + 1), np.float32))
    totals = table.group_by("lang").aggregate([("uses", "sum")])
    languages = totals.sort_by([("uses_sum", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    counts = np.zeros((len(languages), 2**HASH_BITS + 1))
    counts[
        pc.index_in(table["lang"], languages).to_numpy(), table["ngram"].to_numpy()
    ] = table["uses"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - SMOOTHING) * probs + SMOOTHING * (
        probs.mean(axis=0) + 2.0**-HASH_BITS
    ) / 2
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed).astype(np.float32)
    )
