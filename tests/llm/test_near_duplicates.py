"""Tests for ProbMinHash and for near-duplicate clustering against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from reliefgrid.llm import near_duplicates
from reliefgrid.llm.near_duplicates import NearDuplicateDetector
from reliefgrid.llm.probminhash import (
    probability_jaccard,
    build_shingles,
    compute_signatures,
    similarity_upper_bounds,
)
from tests.llm.corpus import documents, make_corpus_df, make_edge_case_rows, prose


def shingle_counts(text, width=5):
    words = text.lower().split()
    return Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width, 0) + 1)
    )


def exact_probability_jaccard(x, y):
    union = x | y
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in union)
        for i in x.keys() & y.keys()
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


WEIGHTED_PAIRS = [
    ("a b c d", "a b c e"),
    ("a a a a a a b c", "a b b b c d"),
    ("a b", "a a a b b b"),
    ("a", "b"),
    (prose(1, 400), prose(2, 300)),
]


@pytest.mark.parametrize("left, right", WEIGHTED_PAIRS)
def test_similarity_and_estimate_match_exact_probability_jaccard(left, right):
    expected = exact_probability_jaccard(
        shingle_counts(left, 1), shingle_counts(right, 1)
    )
    shingles = build_shingles(pa.array([left, right]), 1)
    assert probability_jaccard(*shingles) == pytest.approx(expected)
    assert expected - 1e-12 <= next(similarity_upper_bounds(shingles, [0]))[1] <= 1
    left_signature, right_signature = compute_signatures(shingles, 8192)
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_signatures_are_independent_of_batching():
    shingles = build_shingles(pa.array(["one", prose(1), "", prose(2, 3000)]), 5)
    unbatched = [
        compute_signatures([doc_shingles], 128)[0].tolist() for doc_shingles in shingles
    ]
    assert compute_signatures(shingles, 128).tolist() == unbatched


def test_clusters_match_all_pairs_comparison(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE_BYTES", 16 << 10)
    rng = random.Random(6)
    texts = [
        apply_random_edits(prose(n % 3, 90), rng.randint(1, 2), rng) for n in range(60)
    ]
    texts += [f"{prose(50, 60)} {prose(n, 40)}" for n in range(100, 120)]
    texts += [prose(9, 70)]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [texts[0], texts[1].upper()]
    rng.shuffle(texts)
    weights, class_ids = [shingle_counts(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            class_ids[a] != class_ids[b]
            and exact_probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-12
        ):
            low, high = sorted([class_ids[a], class_ids[b]])
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    result = (
        NearDuplicateDetector()
        .classify(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert 25 < len(set(class_ids)) < 70
    expected = [
        (class_id, class_ids.count(class_id), class_id == n)
        for n, class_id in enumerate(class_ids)
    ]
    assert [row[2:] for row in result] == expected


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_verify = NearDuplicateDetector._verify

    def verify_spy(self, docs, tiles):
        comparison_counts.append(tiles.count())
        return original_verify(self, docs, tiles)

    monkeypatch.setattr(NearDuplicateDetector, "_verify", verify_spy)
    base_text = prose(1, 200)
    texts = [f"{base_text} {n}" for n in range(1500)] + [base_text] * 500
    result = NearDuplicateDetector().keep_one_of_each(documents(spark, texts)).collect()
    assert [row.doc_id for row in result] == [0] and sum(comparison_counts) < 4 * 1500


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (7, prose(-4)), (None, prose(-8))]
    docs = make_corpus_df(spark, rows)
    result_df = (
        NearDuplicateDetector()
        .classify(docs)
        .select("doc_id", "class_id", "class_size", "kept")
    )
    blanks = [(n, 1000, 5, n == 1000) for n in range(1000, 1005)]
    singletons = [(n, n, 1, True) for n in [*range(1005, 1015), -5, None]]
    duplicates = [(-5, -5, 2, True)] * 2 + [(7, 7, 2, True), (None, 7, 2, False)]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        blanks + singletons + duplicates
    )
    deduped_df = NearDuplicateDetector().keep_one_of_each(docs)
    assert (
        deduped_df.columns == docs.columns
        and deduped_df.filter("kept = 'mine'").count() == len(singletons) + 3
    )


def test_empty_input(spark):
    assert NearDuplicateDetector().classify(make_corpus_df(spark, [])).collect() == []
