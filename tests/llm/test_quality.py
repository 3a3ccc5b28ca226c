"""Tests for the factorisation-machine quality classifier."""

from itertools import combinations

import numpy as np
import pytest

from reliefgrid.llm.quality import FactorisationMachine, QualityClassifier
from reliefgrid.llm.training import SparseRows
from tests.llm.corpus import documents, make_corpus_df, make_edge_case_rows, prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def corrupted_text(seed: int) -> str:
    """Return deliberately corrupted text to use as a low-quality example."""
    words = prose(seed).split()
    variants = ["!! ".join(words).upper(), " ".join(words[:2] * 40), "### ".join(words)]
    return variants[seed % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    docs = documents(
        spark, [prose(n) if n % 4 else corrupted_text(n) for n in range(300)]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    return docs, spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def classifier(corpus):
    return QualityClassifier.fit(*corpus)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(3, 9)))
    dense = rng.normal(size=(6, 9)) * (rng.random((6, 9)) < 0.5)
    dense[[0, 5]] = 0
    rows = SparseRows.of_entries(*np.nonzero(dense), dense[dense != 0], 6)
    gram = model.factors.T @ model.factors
    interactions = [
        sum(gram[i, j] * x[i] * x[j] for i, j in combinations(range(9), 2))
        for x in dense
    ]
    assert model.logits(rows) == pytest.approx(
        0.3 + dense @ model.weights + interactions, abs=1e-5
    )


def test_feature_interactions_learn_xor():
    indices = np.array([0, 2, 0, 3, 1, 2, 1, 3])
    rows = SparseRows.of_entries(np.arange(8) // 2, indices, np.ones(8), 4)
    xor_labels = np.array([0, 1, 1, 0])
    logits = FactorisationMachine.fit(rows, xor_labels, width=4, rank=8).logits(rows)
    assert (logits > 0).tolist() == xor_labels.tolist() and abs(logits).min() > 1


def test_classifies_held_out_documents(corpus, classifier):
    filtered_df = classifier.keep_good(corpus[0].filter("doc_id >= 200"), 0.7)
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n in range(200, 300) if n % 4
    }


def test_end_of_long_text_affects_score(spark, classifier):
    clean = prose(1, 3000)
    corrupted = clean + " " + " ".join(corrupted_text(3 * n) for n in range(400))
    scores = dict(
        classifier.score(documents(spark, [clean, corrupted])).drop("text").collect()
    )
    assert scores[0] > 0.7 > scores[1]


def test_classifies_by_metadata_when_texts_are_identical(spark):
    rows = [(n, "same words", ["forum", None][n % 2], n % 2) for n in range(40)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, site string, quality int"
    )
    scored = QualityClassifier.fit(docs, docs, metadata=["site"]).score(docs).collect()
    assert all((row.score > 0.5) == row.quality for row in scored)


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    docs, labels = corpus
    baseline = QualityClassifier.fit(docs, labels, max_rows=50)
    refitted = QualityClassifier.fit(
        docs.union(docs).repartition(5), labels, max_rows=50
    )
    assert baseline.examples == 50 and np.array_equal(
        baseline.machine.factors, refitted.machine.factors
    )
    assert 0 < QualityClassifier.fit(docs, labels, max_entries=1000).examples < 30


def test_scores_all_edge_case_rows(spark, classifier):
    docs = make_corpus_df(spark, make_edge_case_rows())
    scored = classifier.score(docs).select("doc_id", "score", "label").collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored)
    assert len({row.score for row in scored if row.doc_id in (1000, 1001)}) == 1
    assert classifier.keep_good(docs, 0).filter("score = 'mine'").count() == len(scored)


def test_handles_empty_tables(spark, corpus):
    untrained = QualityClassifier.fit(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert untrained.score(make_corpus_df(spark, [])).collect() == []
    assert {row.score for row in untrained.score(corpus[0]).collect()} == {0.5}
