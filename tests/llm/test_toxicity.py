"""Tests for ordinal regression of toxicity severity. The insults are made up for these tests."""

import numpy as np
import pytest

from reliefgrid.llm.toxicity import OrdinalRegression, ToxicityModel
from reliefgrid.llm.training import SparseRows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_corpus_df,
    make_edge_case_rows,
    prose,
)

INSULTS = ["", "dimbulb", "dimbulb Grubface!", "dimbulb grubface ROTWORM"]
LABEL_SCHEMA = "doc_id bigint, grade int"


def toxicity_grade(doc_id: int) -> int:
    return max(doc_id % 8 - 4, 0)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [f"{prose(n, 40)} {INSULTS[toxicity_grade(n)]}" for n in range(400)]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(n, toxicity_grade(n)) for n in range(300)] + [
        (7, 0),
        (None, 3),
        (0, None),
        (1, -1),
    ]
    return ToxicityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = (rng.random((20_000, 3)) < 0.4).astype(float)
    weights = [0.5, 1.5, 3.0]
    thresholds = [0.5, 2.0, 4.0]
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    rows = SparseRows.of_entries(*np.nonzero(dense), dense[dense > 0], len(dense))
    fitted = OrdinalRegression.fit(rows, grades, 3)
    assert fitted.weights == pytest.approx(weights, abs=0.1)
    assert fitted.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_grades_of_held_out_documents(docs, model):
    for row in model.score(docs.filter("doc_id >= 300")).collect():
        assert (row.grade, row.toxic) == (
            toxicity_grade(row.doc_id),
            toxicity_grade(row.doc_id) > 0,
        )
        assert row.expected_severity == pytest.approx(row.grade, abs=0.2)


def test_splits_binary_labels_into_increasing_grades(spark, docs):
    flags_df = spark.createDataFrame(
        [(n, min(toxicity_grade(n), 1)) for n in range(300)], LABEL_SCHEMA
    )
    scored = collect_by_id(
        ToxicityModel.fit(docs, flags_df, split_flags_into=3).score(docs)
    )
    severities = [scored[doc_id].expected_severity for doc_id in range(324, 328)]
    assert severities == sorted(severities) and severities[-1] > 1.5


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = prose(5, 30_000)
    scored = collect_by_id(
        model.score(documents(spark, [long_text, f"{long_text} {INSULTS[3]}"]))
    )
    assert (scored[0].grade, scored[1].grade) == (0, 3)


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(
    spark, docs, model
):
    benign_text = "the lighthouse keeper polished his telescope before breakfast on every quiet sunday"
    duplicates = [f"{benign_text} {INSULTS[3]} {n % 2}" for n in range(150)]
    texts = [row.text for row in docs.orderBy("doc_id").take(300)] + duplicates
    labels = [(n, toxicity_grade(n) if n < 300 else 3) for n in range(len(texts))]
    retrained = ToxicityModel.fit(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert retrained.terms.tolist() == model.terms.tolist()
    scored = collect_by_id(
        retrained.score(documents(spark, ["", benign_text, duplicates[0]]))
    )
    assert scored[1].expected_severity == scored[0].expected_severity
    assert (scored[1].grade, scored[2].grade) == (0, 3)


def test_edge_case_rows_are_not_toxic(spark, model):
    scored = (
        model.score(make_corpus_df(spark, make_edge_case_rows())).drop("text").collect()
    )
    assert [(row.toxic, row["_result"]) for row in scored] == [(False, "mine")] * len(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, docs, labels):
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.score(docs).filter("toxic").count() == 0
    assert model.score(make_corpus_df(spark, [])).collect() == []
