import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.labels import sample_labelled_docs
from matchlake.llm.quality import HASH_BITS, _SubwordFeatures, fit_quality_model
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, generate_text, words


def example(number):
    """Return a synthetic (text, label) pair: prose (1) or, for every fourth number, one of three kinds of junk (0)."""
    if number % 4:
        return generate_text(number, 20 + number % 90), 1
    tokens = words(number, 40)
    junk_texts = [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        f"{tokens[0]}{number} " * 40,
    ]
    return junk_texts[number % 3], 0


@pytest.fixture(scope="module")
def training(spark):
    texts, targets = zip(*map(example, range(400)))
    return documents(spark, [*texts, *EDGE_CASE_TEXTS]), labels(
        spark, enumerate([*targets, 0, 0, 0])
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_classifies_unseen_junk_and_prose(spark, model):
    texts, targets = zip(*map(example, range(1000, 1200)))
    scores = collect_tuples(
        documents(spark, texts).select("doc_id", model.score().alias("score"))
    )
    assert (
        np.mean(
            [(score >= 0.5) == target for (_, score), target in zip(scores, targets)]
        )
        >= 0.99
    )


def test_scoring_and_training_use_same_embedding_rows():
    features = _SubwordFeatures(pa.array([generate_text(1), "", "a a b"]))
    row_values = np.random.default_rng(0).normal(size=2**HASH_BITS)
    bags = [features.bag(i) for i in range(3)]
    assert features.average(row_values) == pytest.approx(
        [row_values[indices] @ weights for indices, weights in bags], abs=1e-6
    )
    assert [weights.sum() for _, weights in bags] == pytest.approx([1, 0, 1])


def test_long_text_is_scored_without_truncation(model):
    prefix = generate_text(1, 5000)
    junk = example(0)[0]
    clean_score, junk_score = model.probabilities(
        pa.array([prefix, " ".join([prefix, *[junk] * 2000])])
    )
    assert junk_score < 0.3 < clean_score


def test_edge_case_scores_are_valid_and_null_is_treated_as_empty(spark, model):
    scores = [
        score
        for _, score in collect_tuples(
            documents(spark, EDGE_CASE_TEXTS).select(
                "doc_id", model.score().alias("score")
            )
        )
    ]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )


def test_model_is_independent_of_partitioning_and_duplicate_rows(training, model):
    docs_df, labels_df = training
    retrained = fit_quality_model(
        docs_df.union(docs_df).repartition(5).withColumn("label", docs_df.doc_id),
        labels_df.union(labels_df),
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_scores_default_to_one_half_without_usable_labels(spark):
    model = fit_quality_model(
        documents(spark, ["a"]), labels(spark, [(0, None), (None, 1), (7, 1)])
    )
    assert model.probabilities(pa.array(["a", None])).tolist() == [0.5, 0.5]


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs_df = spark.range(3000).selectExpr(
        "least(id, 100) AS doc_id", "string(id) AS text"
    )
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(500)])
    assert [
        sample_labelled_docs(docs_df, labels_df, limit).count() for limit in (50, 500)
    ] == [50, 101]
