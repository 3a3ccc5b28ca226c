"""Tests for the deleted-interpolation language model against a Counter-based reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefgrid.llm import language_model
from reliefgrid.llm.language_model import fit_interpolation_weights, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_corpus_df,
    make_edge_case_rows,
    prose,
)
from tests.support import get_executed_plan

ORDER = 3


def extract_ngrams(text):
    tokens = ["start"] * (ORDER - 1) + (text or "").encode().lower().split() + ["end"]
    return [
        tuple(tokens[start : start + ORDER]) for start in range(len(tokens) - ORDER + 1)
    ]


class NgramReferenceModel:
    def __init__(self, texts):
        ngrams = [
            ngram[-n:]
            for text in texts
            for ngram in extract_ngrams(text)
            for n in range(1, ORDER + 1)
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.kinds = sum(len(ngram) == 1 for ngram in self.ngrams)

    def estimate(self, ngram):
        context_count = self.contexts[ngram[:-1]]
        return context_count.bit_length(), self.ngrams[ngram] / max(context_count, 1)

    def probability(self, ngram, weights):
        interpolated = 1 / (self.kinds + 1)
        for n, bucket_weights in enumerate(weights, 1):
            bucket, estimate = self.estimate(ngram[-n:])
            interpolated = (
                bucket_weights[bucket] * estimate
                + (1 - bucket_weights[bucket]) * interpolated
            )
        return interpolated


def train_reference_model(texts):
    held_out = [text for text in texts if zlib.crc32((text or "").encode()) % 10 == 0]
    model = NgramReferenceModel(text for text in texts if text not in held_out)
    weights = []
    held_out_ngrams = [ngram for text in held_out for ngram in extract_ngrams(text)]
    for n in range(1, ORDER + 1):
        buckets, estimates = map(
            np.array, zip(*(model.estimate(ngram[-n:]) for ngram in held_out_ngrams))
        )
        lower_order = [model.probability(ngram, weights) for ngram in held_out_ngrams]
        weights.append(
            fit_interpolation_weights(
                buckets, estimates / lower_order, np.ones(len(held_out_ngrams))
            )
        )
    return NgramReferenceModel(texts), weights


def test_scores_match_brute_force(spark):
    rows = [(n, f"{prose(n)} {prose(n % 7, 20)}") for n in range(200)]
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), rows[2], (None, prose(-1))]
    scores = score_documents(
        make_corpus_df(spark, rows), F.col("doc_id") % 5 != 1
    ).collect()
    model, weights = train_reference_model(
        [text for n, text in rows if n is not None and n % 5 != 1]
    )
    train_tokens = model.contexts[()]
    texts = dict(rows)
    assert Counter(row.doc_id for row in scores) == Counter(n for n, _ in rows)
    for row in scores:
        ngrams = extract_ngrams(texts[row.doc_id])
        unigram_counts = np.array([model.ngrams[ngram[-1:]] for ngram in ngrams])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            sum(unigram_counts > 0),
            train_tokens,
        )
        base_score = np.log10(
            (unigram_counts + 0.5) / (train_tokens + 0.5 * (model.kinds + 1))
        ).sum()
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        score = sum(math.log10(model.probability(ngram, weights)) for ngram in ngrams)
        assert row.score == pytest.approx(score, rel=2e-3)
    unseen = [row for row in scores if not row.trained_on]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_scores_are_independent_of_hop_shard_and_block_sizes(spark, monkeypatch):
    docs = documents(spark, [prose(n % 90) for n in range(100)])
    baseline = score_documents(docs, F.col("doc_id") > 20, order=2).collect()
    monkeypatch.setattr(language_model, "_BITS_PER_HOP", 2)
    monkeypatch.setattr(language_model, "_TOKENS_PER_SHARD", 300)
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 3000)
    assert sorted(
        score_documents(docs, F.col("doc_id") > 20, order=2).collect()
    ) == sorted(baseline)


def test_scoring_shuffles_blocks_and_lookup_results_once_each(spark):
    plan = get_executed_plan(
        score_documents(documents(spark, [prose(1)]), F.lit(True), order=2)
    )
    assert plan.count("Exchange") == 2 and "hashpartitioning" not in plan


def test_expectation_maximisation_recovers_per_bucket_weights():
    higher_order = np.array([0.9, 0.1, 0.0])
    lower_order = np.full(3, 1 / 3)
    counts = [
        1e6 * (weight * higher_order + (1 - weight) * lower_order)
        for weight in (0.2, 0.7)
    ]
    weights = fit_interpolation_weights(
        np.repeat([1, 4], 3),
        np.tile(higher_order / lower_order, 2),
        np.concatenate(counts),
    )
    assert weights[:6] == pytest.approx([0, 0.2, 0.2, 0.2, 0.7, 0.7], abs=1e-3)


def test_long_texts_and_duplicate_ids_are_fully_scored(spark):
    scores = score_documents(
        make_corpus_df(spark, make_edge_case_rows()), F.lit(True), order=2
    ).collect()
    expected = Counter(
        (n, len(extract_ngrams(text))) for n, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.n_known) for row in scores) == expected
    assert all(math.isfinite(row.score) and row.perplexity >= 1 for row in scores)


def test_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(documents(spark, ["a b"]), F.lit(False)).collect()
    assert (
        row.n_tokens == 3
        and row.n_known == row.train_tokens == row.base_score == row.score == 0
    )
    assert score_documents(make_corpus_df(spark, []), F.lit(True)).collect() == []
