import random

import numpy as np
import pytest

from shoptrail.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.helpers import collect_tuples
from tests.llm.samples import (
    assert_clashing_columns_kept,
    documents,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi ra su ne".split(),
    "bb": "sch ung ein ber ach ra".split(),
    "cc": "eau qué oi lle ment ne".split(),
}


def generate_sentence(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_labelled_documents(spark, wrong_share: float = 0.0):
    rng = random.Random(0)
    languages = ["aa"] * 400 + ["bb"] * 400 + ["cc"] * (400 if wrong_share else 12)
    rows = [
        (
            n,
            generate_sentence(lang, 40, n),
            rng.choice([*SYLLABLES]) if rng.random() < wrong_share else lang,
        )
        for n, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (None, "123", "dd"),
        (None, "no label", None),
        rows[0],
    ]
    return documents(spark, rows + edge_case_rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return fit_language_model(
        with_clashing_columns(make_labelled_documents(spark), "draw"), max_examples=150
    )


def test_identifies_unseen_texts_including_rare_language(spark, model):
    assert model.languages == tuple(SYLLABLES)
    rows = [
        (n, generate_sentence(lang, 30, -n), lang)
        for n in range(1, 30)
        for lang in SYLLABLES
    ]
    predictions = identify_languages(
        documents(spark, rows, ", lang string"), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and not row.rejected and row.score <= 1
        for row in predictions
    )


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            f"{generate_sentence('aa', 5000, 1)} {generate_sentence('bb', 50_000, 2)}"
        )[0]
        == "bb"
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ 🙂"),
        (3, "12 + ½ 🙂"),
        (None, "世界 こんにちは мир " * 9),
    ]
    result = identify_languages(
        with_clashing_columns(documents(spark, rows), "score"), model
    )
    predictions = collect_tuples(
        result.orderBy("doc_id").select("lang_pred", "score", "rejected")
    )
    assert predictions[1:] == [("und", 0.0, True)] * 4
    assert predictions[0][0] in SYLLABLES and predictions[0][2]
    assert_clashing_columns_kept(result)


def test_scores_are_calibrated_to_noisy_labels(spark):
    noisy_model = fit_language_model(make_labelled_documents(spark, wrong_share=0.3))
    scores = [
        noisy_model.predict(generate_sentence(lang, 40, -n))[1]
        for n in range(50)
        for lang in SYLLABLES
    ]
    assert np.mean(scores) == pytest.approx(0.8, abs=0.08)


def test_model_does_not_depend_on_partitioning(spark, model):
    refitted_model = fit_language_model(
        make_labelled_documents(spark).repartition(7), max_examples=150
    )
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


def test_predicts_undetermined_without_training_labels(spark):
    unlabelled_df = documents(spark, [(1, "some text", None)], ", lang string")
    result = identify_languages(unlabelled_df, fit_language_model(unlabelled_df))
    assert collect_tuples(result.select("lang_pred", "score", "rejected")) == [
        ("und", 0.0, True)
    ]
