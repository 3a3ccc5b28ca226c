"""Tests for language identification, using three synthetic languages."""

import math

import pytest

from reliefgrid.llm.language_id import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_corpus_df,
    make_edge_case_rows,
    prose,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(n, 60, language), language) for n in range(30) for language in SYLLABLES
    ]
    rows += [(None, "aa"), ("", "bb"), ("123", "zz"), (prose(1), None), rows[0]]
    return LanguageIdentifier.fit(spark.createDataFrame(rows, LABELLED_SCHEMA))


def predict_languages(spark, identifier, texts):
    predictions = collect_by_id(identifier.predict(documents(spark, texts)))
    return [predictions[doc_id].lang_pred for doc_id in range(len(texts))]


def test_held_out_texts_are_identified(spark, identifier):
    texts = [prose(n, 6, language) for n in range(100, 130) for language in SYLLABLES]
    assert predict_languages(spark, identifier, texts) == [*SYLLABLES] * 30
    assert identifier.languages == ("aa", "bb", "cc")


def test_unseen_words_back_off_to_shorter_ngrams(spark, identifier):
    texts = ["SCHUNGKEITBERZUGEIN", "qkalq", "qжq"]
    assert predict_languages(spark, identifier, texts) == ["bb", "aa", "cc"]


def test_known_words_are_scored_by_frequency_and_ties_pick_first_language(spark):
    rows = [("to to to be", "yy"), ("to tot toto be", "xx")]
    model = LanguageIdentifier.fit(spark.createDataFrame(rows, LABELLED_SCHEMA))
    predictions = collect_by_id(
        model.predict(documents(spark, ["To", "be", "to be", "ω"]))
    )
    assert [predictions[n].lang_pred for n in range(4)] == ["yy", "xx", "yy", "xx"]
    expected = [0.75, 0.5, math.sqrt(3) / (1 + math.sqrt(3)), 0.5]
    assert [predictions[n].score for n in range(4)] == pytest.approx(expected)


def test_prediction_uses_the_full_text(spark, identifier):
    text = prose(1, 5000, "aa") + " " + prose(2, 20_000, "cc")
    assert predict_languages(spark, identifier, [text]) == ["cc"]


def test_edge_case_rows(spark, identifier):
    result = identifier.predict(make_corpus_df(spark, make_edge_case_rows())).collect()
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (
            row.score > 0
        ) and row.score <= 1


def test_empty_inputs(spark):
    empty_model = LanguageIdentifier.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["words"]) == ["und"]
    assert empty_model.predict(make_corpus_df(spark, [])).collect() == []
