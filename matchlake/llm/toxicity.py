"""Toxicity scores from gradient-boosted trees over a few dense features, with isotonic calibration."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from matchlake.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    reduce_segments,
    to_list_array,
)
from matchlake.llm.boosting import Tree, fit_boosted_trees, fit_isotonic, probabilities
from matchlake.llm.labels import sample_labelled_docs
from matchlake.llm.lexicon import (
    ALL_FOLDS,
    FIXED_LEXICONS,
    NUM_FOLDS,
    SECOND_PERSON_WORDS,
    MinedLexicon,
    mine_lexicon,
)
from matchlake.llm.text import (
    Words,
    rebatch_by_bytes,
    matches_regex,
    make_text_udf,
    normalize_strings,
)

# Minimum weight for a word in the mined lexicon to count as a hit. Words in the fixed lexicons always count.
MIN_HIT_WEIGHT = 0.1
SECOND_PERSON_WINDOW = 3
PASSAGE_WORDS = 100
# Minimum fraction of the sample per leaf, so that a few mislabelled rows cannot form their own leaf.
MIN_LEAF_FRACTION = 0.005

# Matches leetspeak (1d10t), separated letters (i.d.i.o.t) and repeated letters (idiooot).
_OBFUSCATION_PATTERN = "|".join(
    [
        r"(?i)\pL[0-9@$!*]+\pL",
        r"^[0-9@$]\pL{3}",
        r"^(\pL[._-]){2,}\pL",
        *(c * 3 for c in string.ascii_lowercase),
    ]
)
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")


def _deobfuscate(words: pa.Array, is_obfuscated: np.ndarray) -> pa.Array:
    """Deobfuscate the flagged words, then normalize all words."""
    restored = [
        re.sub(
            r"(.)\1\1+",
            r"\1",
            word.lower().rstrip(string.punctuation).translate(_LEETSPEAK_TABLE),
        )
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    return normalize_strings(
        pc.replace_with_mask(
            words, pa.array(is_obfuscated), pa.array(restored, pa.string())
        )
    )


def _in_lexicon(words: pa.Array, lexicon: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(lexicon)).to_numpy(zero_copy_only=False)


def _count_nearby_flags(
    flags: np.ndarray, positions: np.ndarray, radius: int, offsets: np.ndarray
) -> np.ndarray:
    """Count the flagged words within ``radius`` words of each position, without crossing text boundaries."""
    text_index = np.searchsorted(offsets, positions, "right") - 1
    prefix_sums = sizes_to_offsets(flags)
    start = np.maximum(positions - radius, offsets[text_index])
    stop = np.minimum(positions + radius + 1, offsets[text_index + 1])
    return prefix_sums[stop] - prefix_sums[start]


def extract_features(
    texts: pa.Array, lexicon: MinedLexicon, folds: np.ndarray | int = ALL_FOLDS
) -> dict[str, np.ndarray]:
    """Compute named features over each full text. ``folds`` selects the lexicon weights used for each text."""
    words = Words.of(texts)
    raw_vocab = words.vocabulary
    word_counts = np.maximum(words.counts, 1)
    is_obfuscated = matches_regex(raw_vocab, _OBFUSCATION_PATTERN)
    clean_vocab = _deobfuscate(raw_vocab, is_obfuscated)

    lexicon_masks = {
        category: _in_lexicon(clean_vocab, terms)
        for category, terms in FIXED_LEXICONS.items()
    }
    weights = lexicon.weigh(clean_vocab)
    weights[is_obfuscated] = np.maximum(
        weights[is_obfuscated],
        lexicon.weigh(normalize_strings(raw_vocab.filter(is_obfuscated))),
    )
    mined_weights = weights[
        words.index, np.repeat(np.broadcast_to(folds, len(texts)), words.counts)
    ]

    is_hit = np.any(list(lexicon_masks.values()), axis=0)[words.index] | (
        mined_weights >= MIN_HIT_WEIGHT
    )
    hit_positions = np.flatnonzero(is_hit)
    hit_counts = reduce_segments(is_hit, words.offsets)
    is_second_person = _in_lexicon(clean_vocab, SECOND_PERSON_WORDS)[words.index]
    near_second_person = (
        _count_nearby_flags(
            is_second_person, hit_positions, SECOND_PERSON_WINDOW, words.offsets
        )
        > 0
    )
    passage_hits = _count_nearby_flags(
        is_hit, hit_positions, PASSAGE_WORDS // 2, words.offsets
    )
    return {
        **{
            f"{category}_density": words.total(mask) / word_counts
            for category, mask in lexicon_masks.items()
        },
        "mined_density": reduce_segments(mined_weights, words.offsets) / word_counts,
        "mined_peak": reduce_segments(mined_weights, words.offsets, np.maximum),
        "hits": hit_counts,
        "hit_density": hit_counts / word_counts,
        "damped_hit_density": hit_counts / (word_counts + PASSAGE_WORDS),
        "worst_passage": reduce_segments(
            passage_hits, sizes_to_offsets(hit_counts), np.maximum
        ),
        "second_person_rate": reduce_segments(is_second_person, words.offsets)
        / word_counts,
        "second_person_proximity": reduce_segments(
            near_second_person, sizes_to_offsets(hit_counts)
        )
        / np.maximum(hit_counts, 1),
        "capitals_rate": words.total(matches_regex(raw_vocab, r"\p{Lu}{2}"))
        / word_counts,
        "exclamation_rate": words.total(matches_regex(raw_vocab, r"[!?]"))
        / word_counts,
        "punctuation_rate": words.total(matches_regex(raw_vocab, r"[\pP\pS]"))
        / word_counts,
        "obfuscation_rate": words.total(is_obfuscated) / word_counts,
    }


def _build_feature_matrix(
    texts: pa.Array, lexicon: MinedLexicon, folds: np.ndarray | int = ALL_FOLDS
) -> np.ndarray:
    return np.column_stack(list(extract_features(texts, lexicon, folds).values()))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: MinedLexicon
    ensembles: list[list[Tree]]
    calibration: tuple[np.ndarray, np.ndarray]

    def _calibrated(self, texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(texts, self.lexicon)
        raw_scores = np.mean(
            [probabilities(trees, features) for trees in self.ensembles], axis=0
        )
        return pa.array(np.interp(raw_scores, *self.calibration))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null and empty texts have all-zero features."""
        return make_text_udf(self._calibrated, "double")(text)


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts the base rate when the training data lacks one of the classes."""

    toxic_share: float

    def score(self, text: Column | str = "text") -> Column:
        return lit(self.toxic_share)


def _collect_training_data(
    examples: DataFrame, lexicon: MinedLexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, labels and folds to the driver in a deterministic order (about 150 bytes per text)."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = _build_feature_matrix(
                batch["text"], lexicon, batch["fold"].to_numpy()
            )
            feature_lists = to_list_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
            yield batch.select(["label", "draw", "fold"]).append_column(
                "features", feature_lists
            )

    table = examples.mapInArrow(
        featurize, "label int, draw long, fold long, features array<double>"
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    features = from_list_array(table["features"])[0].reshape(len(table), -1)
    return features, table["label"].to_numpy(), table["fold"].to_numpy()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_terms: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 3,
) -> ToxicityModel | ConstantModel:
    """Fit a model on at most ``max_training_rows`` documents that appear in ``labels`` (``doc_id``, ``label``).

    One ensemble is trained with each of the four folds held out, and the out-of-fold scores calibrate the mean of the
    ensembles. See ``sample_labelled_docs`` for how nulls and duplicates are handled. If no training split contains
    both classes, every text is scored with the sample's toxic rate, or 0 if the sample is empty.
    """
    examples = sample_labelled_docs(docs, labels, max_training_rows).withColumn(
        "fold", pmod("draw", lit(NUM_FOLDS))
    )
    counts = np.zeros((NUM_FOLDS, 2))
    for fold, label, count in examples.groupBy("fold", "label").count().collect():
        counts[fold, label] = count
    base_rate = float(counts[:, 1].sum() / max(counts.sum(), 1))
    holdout_folds = [
        fold for fold in range(NUM_FOLDS) if (counts.sum(axis=0) > counts[fold]).all()
    ]
    if not holdout_folds:
        return ConstantModel(base_rate)

    lexicon = mine_lexicon(examples, base_rate, max_terms)
    features, targets, folds = _collect_training_data(examples, lexicon)
    min_leaf_size = max(int(MIN_LEAF_FRACTION * len(features)), 3)
    ensembles = [
        fit_boosted_trees(
            features[folds != fold],
            targets[folds != fold],
            num_trees,
            max_depth,
            min_leaf_size,
        )
        for fold in holdout_folds
    ]
    holdout_scores = [
        probabilities(ensemble, features[folds == fold])
        for ensemble, fold in zip(ensembles, holdout_folds)
    ]
    holdout_targets = [targets[folds == fold] for fold in holdout_folds]
    # Adding the endpoints (0, 0) and (1, 1) keeps the calibration curve defined and increasing even with very few rows.
    calibration = fit_isotonic(
        np.concatenate([*holdout_scores, [0, 1]]),
        np.concatenate([*holdout_targets, [0, 1]]),
    )
    return ToxicityModel(lexicon, ensembles, calibration)
