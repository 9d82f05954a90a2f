"""Toxicity lexicons: short fixed word lists, plus a lexicon mined from labelled texts.

No fixed list covers every language and community, so words and prefixes associated with toxic texts are mined
from term counts. Training a model on texts whose labels contributed to the lexicon would leak the target and make
the model over-rely on it. The mined lexicon therefore has out-of-fold weights for each fold, plus one set of
weights computed from all folds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from matchlake.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    as_contiguous_array,
)
from matchlake.llm.text import Words, rebatch_by_bytes

# Common abusive words in English, German, French and Spanish, by category.
FIXED_LEXICONS = {
    "insult": """
        clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron morons
        pathetic scum stupid trash ugly useless worthless abschaum depp dummkopf trottel versager abruti crétin
        débile imbécile minable estúpido gilipollas idiota imbécil inútil
    """.split(),
    "profanity": """
        asshole bastard bitch bullshit crap damn fuck fucking shit arschloch scheiße wichser connard merde putain
        salope cabrón joder mierda puta
    """.split(),
    "threat": "hurt kill murder shoot stab strangle töten umbringen verrecke crève tuer matar muérete".split(),
}
# Second-person forms in the same languages.
SECOND_PERSON_WORDS = """
    you your youre yours yourself u ur du dich dir dein deine euch tu toi ton ta vous votre tú usted vosotros eres
""".split()

NUM_FOLDS = 4
ALL_FOLDS = NUM_FOLDS
STEM_LENGTHS = (4, 5, 6, 7, 8)
# A text's vote for a term is its length-normalised term frequency, capped at 1. A full vote takes two occurrences,
# plus one per this many words. An isolated occurrence in a long text is weak evidence, so it gets a fractional vote.
WORDS_PER_OCCURRENCE = 100
MIN_TOXIC_VOTES = 1.5
WILSON_Z_SCORE = 2.0


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return each word's prefixes, plus the full word with a trailing space as an end-of-word marker."""
    terminated_words = pc.binary_join_element_wise(words, " ", "")
    return [
        *(
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in STEM_LENGTHS
        ),
        terminated_words,
    ]


@dataclass(frozen=True)
class MinedLexicon:
    """Mined terms and their ``weights``: one row per term, one column per held-out fold plus ``ALL_FOLDS``."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum term weight for each normalised word and fold column, from 0 (harmless) to 1."""
        result = np.zeros((len(words), NUM_FOLDS + 1))
        for terms in _extract_terms(words):
            term_indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            matched = np.flatnonzero(term_indices >= 0)
            result[matched] = np.maximum(
                result[matched], self.weights[term_indices[matched]]
            )
        return result


_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = Words.of(batch["text"]).normalized()
        terms = pa.concat_arrays(_extract_terms(words.vocabulary)).dictionary_encode()
        term_ids = (
            terms.indices.to_numpy().astype(np.int64).reshape(len(STEM_LENGTHS) + 1, -1)
        )
        is_distinct = np.diff(term_ids, axis=0, prepend=-1) != 0
        pair_keys = np.sort(
            (
                term_ids[:, words.index] * len(batch)
                + offsets_to_segment_ids(words.offsets)
            )[is_distinct[:, words.index]]
        )
        run_offsets = find_run_offsets(pair_keys)
        term_index, text_index = np.divmod(pair_keys[run_offsets[:-1]], len(batch))
        votes = np.minimum(
            np.diff(run_offsets)
            / (2 + words.counts[text_index] / WORDS_PER_OCCURRENCE),
            1,
        )
        # Round to multiples of a power of two so that floating-point sums do not depend on aggregation order.
        votes = np.round(votes * 1024) / 1024
        column_index = (
            batch["label"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy()
        )[text_index]
        num_terms = len(terms.dictionary)
        counts = np.bincount(
            column_index * num_terms + term_index,
            votes,
            minlength=2 * NUM_FOLDS * num_terms,
        ).reshape(2 * NUM_FOLDS, num_terms)
        yield pa.record_batch(
            {"term": terms.dictionary, **dict(zip(_COUNT_COLUMNS, counts))}
        )


def _term_weight(toxic_votes: Column, clean_votes: Column, base_rate: float) -> Column:
    """Return the amount by which the Wilson lower bound of a term's toxic vote fraction exceeds ``base_rate``."""
    z = WILSON_Z_SCORE
    total_votes = toxic_votes + clean_votes
    lower_bound = (
        toxic_votes
        + z**2 / 2
        - z * sqrt(try_divide(toxic_votes * clean_votes, total_votes) + z**2 / 4)
    ) / (total_votes + z**2)
    return when(
        toxic_votes >= MIN_TOXIC_VOTES, greatest(lower_bound - base_rate, lit(0.0))
    ).otherwise(0.0)


def mine_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> MinedLexicon:
    """Mine the highest-weighted terms from (``text``, ``label``, ``fold``) rows with toxic fraction ``base_rate``."""
    schema = ", ".join(["term string", *(f"{name} double" for name in _COUNT_COLUMNS)])

    def sum_votes(label: str, held_out_fold: int) -> Column:
        return sum(
            F.sum(f"{label}_{fold}")
            for fold in range(NUM_FOLDS)
            if fold != held_out_fold
        )

    weights = [
        _term_weight(sum_votes("toxic", fold), sum_votes("clean", fold), base_rate)
        for fold in range(NUM_FOLDS + 1)
    ]
    top_terms = (
        examples.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(array(*weights).alias("weights"))
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return MinedLexicon(
        as_contiguous_array(top_terms["term"]),
        from_list_array(top_terms["weights"])[0].reshape(-1, NUM_FOLDS + 1),
    )
