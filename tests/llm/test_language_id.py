import math
from collections import Counter

import pytest

from starwake.llm import language_id
from starwake.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.support import get_physical_plan

LANGUAGES = ("de", "en", "es")
TRAINING_ROWS = [
    (seed, generate_text(seed, 60, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
    for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*TRAINING_ROWS, (50, None, "fr"), (51, "texte", None), (52, "x", "und")],
        )
    )


def predictions(spark, model, texts):
    predictions_df = with_language(
        documents(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return [tuple(row) for row in predictions_df.select("lang_pred", "score").collect()]


def test_classifies_held_out_documents_using_full_text(spark, model):
    cases = [
        (generate_text(seed, 8, lang), lang)
        for seed in range(100, 130)
        for lang in LANGUAGES
    ]
    cases += [
        (generate_text(1, 40, "de").upper(), "de"),
        (generate_text(1, 3000) + generate_text(2, 9000, "es"), "es"),
    ]
    assert [
        lang for lang, _ in predictions(spark, model, [text for text, _ in cases])
    ] == [lang for _, lang in cases]


def test_scores_match_naive_bayes_without_feature_hashing(spark, model):
    def extract_ngrams(text):
        normalized = (
            "  "
            + "".join(char if char.isalpha() else " " for char in text.lower())
            + "  "
        )
        return [
            ngram
            for n in (1, 2, 3)
            for start in range(len(normalized) - n + 1)
            if (ngram := normalized[start : start + n]).strip()
        ]

    counts_by_lang = {lang: Counter() for lang in LANGUAGES}
    for _, text, lang in TRAINING_ROWS:
        counts_by_lang[lang].update(extract_ngrams(text))
    vocabulary = set().union(*counts_by_lang.values())
    texts = ["e", "an", "en", "de", "n"]
    for text, (lang, score) in zip(texts, predictions(spark, model, texts)):
        known_ngrams = [ngram for ngram in extract_ngrams(text) if ngram in vocabulary]
        raw_scores = {
            label: sum(row[2] == label for row in TRAINING_ROWS)
            * math.prod(
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
                for ngram in known_ngrams
            )
            ** (1 / 3)
            for label, counts in counts_by_lang.items()
        }
        assert lang == max(raw_scores, key=raw_scores.get)
        assert score == pytest.approx(
            raw_scores[lang]
            / sum(raw_scores.values())
            * len(known_ngrams)
            / len(extract_ngrams(text)),
            abs=0.01,
        )


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_low(
    spark, model
):
    *non_alphabetic, unseen_script = predictions(
        spark, model, [None, "", " \n", "12 + 3 😀 \u0301", "Привет, мир"]
    )
    assert non_alphabetic == [("und", 0.0)] * 4
    assert unseen_script[0] in LANGUAGES and unseen_script[1] < 0.2


def test_filter_scores_once_without_shuffle_and_preserves_columns(spark, model):
    docs_df = documents(spark, edge_case_documents())
    filtered_df = filter_by_language_score(docs_df, model)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        9004: 1,
        9010: 2,
        9011: 1,
        None: 1,
    }


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = documents(spark, [(1, "words", None), (2, "42", None)])
    model = fit_language_model(docs_df)
    assert predictions(spark, model, ["words"]) == [("und", 0.0)]
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ] == [1]


def test_breaks_ties_alphabetically_and_rejects_oversized_model(spark, monkeypatch):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    assert predictions(spark, fit_language_model(docs_df), ["same"]) == [("a", 0.5)]
    monkeypatch.setattr(language_id, "MOST_WEIGHTS", 1 << 17)
    with pytest.raises(ValueError, match="bucket_bits"):
        fit_language_model(docs_df)
