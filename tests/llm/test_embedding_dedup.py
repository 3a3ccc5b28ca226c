"""Tests for embedding deduplication against the full cosine similarity matrix."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefgrid.llm.embedding_dedup import deduplicate_embeddings, find_candidate_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(size, dimensions):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, dimensions)) * np.linspace(2, 0.2, dimensions)
    vectors = centroids[rng.integers(12, size=size)] + rng.normal(
        0, 0.17, (size, dimensions)
    )
    vectors[::10] = vectors[0]
    return vectors * rng.choice([1, 1, 5], (size, 1)), rng.integers(2, size=size)


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_edge_counts_and_components_match_brute_force(
    spark, as_on_a_cluster, block_rows
):
    vectors, labels = make_clustered_vectors(700, 16)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    for _ in range(100):
        components = np.where(adjacency, components, len(vectors)).min(axis=1)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result = sorted(
        deduplicate_embeddings(df, group="label", block_rows=block_rows).collect()
    )
    assert 24 < len(set(components)) < 400
    assert result == [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(rows))
    ]


def test_similarity_bound_prunes_only_non_matching_vectors():
    rng = np.random.default_rng(8)
    left, right = rng.normal(size=(2, 200, 64))
    right[5] = left[9] + rng.normal(0, 0.05, 64)
    left, right = (
        side / np.linalg.norm(side, axis=1, keepdims=True) for side in (left, right)
    )
    assert [side.tolist() for side in find_candidate_rows(left, right, 0.98)] == [
        [9],
        [5],
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0, 0.0], 1),
        (4, [1.0], 1),
    ]
    singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(5, [1.0, 2.0], 1)] * 2 + [
        (None, [1e300, 2e300], 1),
        (6, [1e-300, 2e-300], 1),
    ]
    extra_columns = {
        name: F.lit("mine")
        for name in ("id", "group", "vector", "node", "n_links", "kept")
    }
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(extra_columns)
    duplicates = [(n, 3, 5, n == 5) for n in (5, 5, None, 6)]
    result = deduplicate_embeddings(df, group="label").collect()
    assert Counter(map(tuple, result)) == Counter(singletons + duplicates)


def test_empty_input(spark):
    assert (
        deduplicate_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
    )
