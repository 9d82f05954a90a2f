"""Toxicity tests on synthetic abusive text. The fictional slur "grob..." can only be learned from the labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from matchlake.llm.boosting import fit_boosted_trees, fit_isotonic, probabilities
from matchlake.llm.lexicon import ALL_FOLDS, NUM_FOLDS, MinedLexicon, mine_lexicon
from matchlake.llm.toxicity import extract_features, fit_toxicity_model
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, generate_text, words

EMPTY_LEXICON = MinedLexicon(pa.array([], pa.string()), np.zeros((0, NUM_FOLDS + 1)))


def example(number):
    rng = random.Random(number)
    tokens = words(number, 40 + number % 100)
    if number % 5:
        return " ".join(tokens), 0
    for _ in range(3):
        toxic_term = (
            rng.choice(["idiot", "loser"])
            if number % 2
            else f"grob{rng.choice(tokens)}"
        )
        tokens.insert(rng.randrange(len(tokens)), toxic_term)
    return " ".join(tokens), 1


@pytest.fixture(scope="module")
def model(spark):
    texts, targets = zip(*map(example, range(600)))
    return fit_toxicity_model(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        labels(spark, enumerate([*targets, 0, 0, 0, None])),
    )


def collect_scores(model, docs_df):
    return [
        score
        for _, score in collect_tuples(
            docs_df.select("doc_id", model.score().alias("score"))
        )
    ]


def test_extracts_expected_feature_values():
    features = extract_features(
        pa.array(["You are an 1d10t, STOP!", "one idiot went home today", "you", None]),
        EMPTY_LEXICON,
    )
    assert features["insult_density"].tolist() == [0.2, 0.2, 0, 0]
    assert features["second_person_proximity"].tolist() == [1, 0, 0, 0]
    assert features["second_person_rate"].tolist() == [0.2, 0, 1, 0]
    assert [
        features[f"{name}_rate"][0]
        for name in ("obfuscation", "capitals", "punctuation")
    ] == [0.2, 0.2, 0.4]


@pytest.mark.parametrize(
    "disguise", ["1d10t", "i.d.i.o.t", "idiooooot", "ID!OT!", "$tupid"]
)
def test_detects_obfuscated_insults(disguise):
    features = extract_features(pa.array([disguise]), EMPTY_LEXICON)
    assert features["insult_density"] == features["obfuscation_rate"] == 1


def test_proximity_does_not_cross_document_boundaries():
    assert extract_features(pa.array(["idiot", "you"]), EMPTY_LEXICON)[
        "second_person_proximity"
    ].tolist() == [0, 0]


def test_lexicon_weights_are_computed_out_of_fold(spark):
    rows = [("grobka", 1, 0)] * 20 + [
        ("kakiki", 0, fold) for fold in range(NUM_FOLDS)
    ] * 20
    lexicon = mine_lexicon(
        spark.createDataFrame(rows, "text string, label int, fold long"),
        0.2,
        max_terms=100,
    )
    variant_weights, benign_weights = lexicon.weigh(pa.array(["grobto", "kakiki"]))
    assert (
        variant_weights[0] == 0 < variant_weights[1] == variant_weights[ALL_FOLDS]
        and not benign_weights.any()
    )


def test_classifies_unseen_texts_with_calibrated_scores(spark, model):
    texts, targets = zip(*map(example, range(1000, 1300)))
    scores = np.array(collect_scores(model, documents(spark, texts)))
    assert (
        (scores >= 0.3) == targets
    ).mean() >= 0.99 and scores.mean() == pytest.approx(np.mean(targets), abs=0.02)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    prefix = generate_text(1, 30_000)
    toxic_suffix = " ".join(example(number)[0] for number in range(0, 5000, 5))
    clean_score, toxic_score = collect_scores(
        model, documents(spark, [prefix, f"{prefix} {toxic_suffix}"])
    )
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_and_duplicate_rows_with_column_name_collisions_are_not_toxic(
    spark, model
):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {name: lit(name) for name in ("features", "label", "score")}
    )
    scores = collect_scores(model, docs_df.union(docs_df))
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.3 for score in scores
    )
    assert collect_scores(model, docs_df.limit(0)) == []


def test_boosted_trees_learn_interaction_and_ignore_constant_feature():
    features = np.column_stack(
        [np.random.default_rng(0).random((4000, 3)), np.ones(4000)]
    )
    targets = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    trees = fit_boosted_trees(
        features[:3000], targets[:3000], count=30, depth=3, least_leaf=5
    )
    assert (
        (probabilities(trees, features[3000:]) > 0.5) == targets[3000:]
    ).mean() >= 0.98


def test_isotonic_calibration_pools_ties_and_adjacent_violators():
    scores, positive_rates = fit_isotonic(
        np.array([0.1, 0.2, 0.4, 0.6, 0.6, 0.6, 0.9]), np.array([0, 1, 0, 1, 0, 1, 1])
    )
    assert scores == pytest.approx(
        [0.1, 0.3, 0.6, 0.9]
    ) and positive_rates == pytest.approx([0, 1 / 2, 2 / 3, 1])


@pytest.mark.parametrize(
    "marks, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    docs_df = documents(spark, ["a", "b"])
    assert collect_scores(
        fit_toxicity_model(docs_df, labels(spark, marks)), docs_df
    ) == [score, score]
