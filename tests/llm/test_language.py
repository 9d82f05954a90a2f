import numpy as np
import pytest

from matchlake.llm.language import MAX_LANGUAGES, _Evidence, fit_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


def fitted(spark, rows):
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, lang=lang))
        for lang in SYLLABLES
        for seed in range(40)
    ]
    return fitted(
        spark, [*rows, (None, generate_text(1)), ("aa", None), ("digits", "123")]
    )


def predict_languages(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts)
        .orderBy("doc_id")
        .select(model.identify())
        .collect()
    ]


def test_identifies_unseen_monolingual_texts(spark, model):
    cases = [
        (lang, generate_text(seed, seed - 99, lang))
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    for (lang, _), prediction in zip(
        cases, predict_languages(spark, model, [text for _, text in cases])
    ):
        assert (
            prediction.lang == lang
            and prediction.mixture == [(lang, 1.0)]
            and 0.5 < prediction.score < 1
        )


def test_estimates_language_proportions_of_multilingual_texts(spark, model):
    bilingual, trilingual, loan_word = predict_languages(
        spark,
        model,
        [
            f"{generate_text(1, 30_000, 'aa')} {generate_text(2, 70_000, 'bb')}",
            f"{generate_text(3, 20, 'aa')} {generate_text(4, 30, 'bb')} {generate_text(5, 50, 'cc')}",
            f"{generate_text(6, 200, 'aa')} {generate_text(7, 1, 'bb')}",
        ],
    )
    assert bilingual.lang == "bb" and dict(bilingual.mixture) == pytest.approx(
        {"bb": 0.7, "aa": 0.3}, abs=0.01
    )
    assert [component.lang for component in trilingual.mixture] == [
        "cc",
        "bb",
        "aa",
    ] and trilingual.score == pytest.approx(0.5, abs=0.01)
    assert loan_word.mixture == [("aa", 1.0)]


def test_mixture_proportions_match_grid_search():
    likelihoods = (
        np.random.default_rng(1).beta([[0.6], [0.4]], 1, (2, 400)).astype(np.float32)
    )
    proportions, log_likelihoods = _Evidence(likelihoods, np.array([400])).fit(
        np.ones((2, 1), bool)
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    grid_log_likelihoods = np.log(
        grid * likelihoods[0] + (1 - grid) * likelihoods[1]
    ).sum(axis=1)
    assert proportions[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax(), 0], abs=0.01
    )
    assert log_likelihoods[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.05)


def test_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0.0, [])


def test_breaks_ties_by_amount_of_training_text(spark):
    model = fitted(spark, [("rare", "abc"), ("usual", "abc"), ("usual", "abc")])
    assert [
        prediction.lang for prediction in predict_languages(spark, model, ["abc", "ж"])
    ] == ["usual", "usual"]


def test_empty_training_set_predicts_undetermined(spark):
    assert predict_languages(spark, fitted(spark, []), ["abc"]) == [("und", 0.0, [])]


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="distinct values"):
        fitted(spark, [(str(i), "a") for i in range(MAX_LANGUAGES + 1)])
