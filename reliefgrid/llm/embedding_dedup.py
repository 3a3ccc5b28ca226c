"""Exact near-duplicate detection for embeddings, using a tiled similarity search in PCA order.

Identical vectors are first collapsed into one node. The nodes of each group are sorted along the
first principal axis and split into blocks. A pair of blocks (a tile) is compared only if the blocks
are close enough on that axis to contain a match. Each task accumulates a tile's dot products over
the leading axes first. By Cauchy-Schwarz, the remaining axes contribute at most the product of the
two suffix norms, so vectors that can no longer reach the threshold are pruned early. Tasks return
link counts and a spanning forest instead of the matching pairs, and no group has to fit in a task.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import to_list_array
from reliefgrid.llm.tasks import cache_per_worker
from reliefgrid.operators.components import union_roots, with_component_id
from reliefgrid.operators.lookup import two_sided_skew_join, salted_join
from reliefgrid.operators.ordering import with_rank
from reliefgrid.workspace import materialize, materialize_with_aggregates

_STRIP_ROWS = 256
_STAGE_FRACTIONS = (0, 1 / 4, 1 / 2, 1)
_EPSILON = 1e-9
_MAX_PCA_VALUES = 1 << 25


def deduplicate_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    group: str | None = None,
    vector: str = "embedding",
    id_column: str = "vec_id",
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``
    and they share a non-null ``group``. ``component_id`` is the minimum id in the connected
    component, and the row with that id is marked as kept. The search is exact: no link is missed.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, have no
    links. Vectors of different dimensions are never linked. Each row counts as a separate vector,
    so duplicate rows link to each other. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, regardless of their names.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"),
        (F.col(group) if group else F.lit(0)).alias("group"),
        F.col(vector).alias("vector"),
    )
    is_valid = F.expr(
        "group IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    hashes = [
        F.xxhash64(F.lit(seed), "group", "vector").alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    rows = rows.withColumn("digest", F.when(is_valid, F.struct(*hashes)))
    distinct_vectors = (
        rows.dropna(subset="digest")
        .groupBy("digest", "group")
        .agg(
            F.any_value("vector").alias("vector"),
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
        )
    )
    nodes, stats = materialize_with_aggregates(
        distinct_vectors.withColumn("length", F.size("vector")),
        lengths=F.collect_set("length"),
    )
    if sum(dim**2 for dim in stats["lengths"]) > _MAX_PCA_VALUES:
        raise ValueError(
            "The vectors are too long, or of too many lengths, to find their axes."
        )
    nodes, matches = _search(nodes, threshold, block_rows)

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = with_component_id(nodes, "node", matches.select("node", "root"))
    labelled = materialize(labelled.join(degrees, "node", "left"))
    min_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    node_results = salted_join(labelled, min_ids, ["component"], "inner").select(
        "digest",
        "component_id",
        F.expr("coalesce(links, 0) + copies - 1").alias("n_links"),
    )
    component_id = F.coalesce("component_id", "id")
    return salted_join(rows.select("id", "digest"), node_results, ["digest"]).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each matrix that may have a match in the other.

    Both matrices must hold unit vectors rotated onto the principal axes.
    """
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)))
    stage_bounds = sorted(
        {math.ceil(fraction * left.shape[1]) for fraction in _STAGE_FRACTIONS}
    )
    for start, end in pairwise(stage_bounds):
        dot_products += left[rows, start:end] @ right[columns, start:end].T
        suffixes = left[rows, end:], right[columns, end:]
        suffix_norms = [np.linalg.norm(suffix, axis=1) for suffix in suffixes]
        is_candidate = dot_products + np.outer(*suffix_norms) >= threshold - _EPSILON
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        dot_products = dot_products[np.ix_(row_mask, column_mask)]
    return rows, columns


def _search(
    nodes: DataFrame, threshold: float, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Run the tiled similarity search and return the numbered nodes and their matches.

    The matches have one row per tile and linked ``node``, with its ``root`` and ``links`` count.
    """
    principal_axes = _compute_principal_axes(nodes)
    get_axes = cache_per_worker(nodes.sparkSession, lambda: principal_axes)

    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros(len(vectors))
        for indices, unit_vectors in _unit_vectors_by_dimension(vectors):
            coordinates[indices] = (
                unit_vectors @ get_axes()[unit_vectors.shape[1]][:, 0]
            )
        return pa.array(coordinates)

    ranked = nodes.withColumn(
        "lead", F.arrow_udf(project_onto_first_axis, "double")("vector")
    )
    ranked = with_rank(ranked, ["group", "length", "lead", "digest"], "node")
    ranked = materialize(ranked.withColumn("block", F.expr(f"node div {block_rows}")))
    members = ranked.select("group", "length", "block", "node", "copies", "vector")
    members = members.join(
        _candidate_block_ranges(ranked, threshold), ["group", "length", "block"]
    )
    members = members.withColumn(
        "partner", F.explode(F.sequence("first_partner", "last_partner"))
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiles = members.withColumns(tile_keys).drop(
        "partner", "first_partner", "last_partner"
    )
    matches = tiles.groupBy("group", "length", *tile_keys).applyInArrow(
        lambda tile: _compare_tile(tile, get_axes(), threshold),
        "node long, root long, links long",
    )
    return ranked.select("node", "digest", "id", "copies"), materialize(matches)


def _compute_principal_axes(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Compute the unit vectors' uncentred PCA basis per dimension, largest eigenvalue first."""

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, normalized in _unit_vectors_by_dimension(batch["vector"]):
                sums[normalized.shape[1]] = (
                    sums.get(normalized.shape[1], 0) + normalized.T @ normalized
                )
        for dim, matrix in sums.items():
            cells = to_list_array(matrix.ravel(), np.array([0, matrix.size]))
            yield pa.record_batch({"length": [dim], "cells": cells})

    partial_sums = nodes.select("vector").mapInArrow(
        sum_second_moments, "length bigint, cells array<double>"
    )
    cells = (
        partial_sums.select("length", F.posexplode("cells"))
        .groupBy("length", "pos")
        .sum("col")
    )
    cells = cells.toArrow().sort_by("pos")
    dims, _, values = (column.to_numpy() for column in cells.columns)
    return {
        dim: np.linalg.eigh(values[dims == dim].reshape(dim, dim))[1][:, ::-1].copy()
        for dim in np.unique(dims).tolist()
    }


def _candidate_block_ranges(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return, for each block, the range of blocks close enough on the first axis to match it."""
    max_distance = math.sqrt(max(2 - 2 * threshold, 0) + _EPSILON)
    spans = ranked.groupBy("group", "length", "block").agg(
        F.min("lead").alias("start"), (F.max("lead") + max_distance).alias("end")
    )
    partner_spans = spans.toDF(
        "group", "length", "partner", "partner_start", "partner_end"
    )
    overlaps = "start <= partner_end AND partner_start <= end"
    block_pairs = two_sided_skew_join(spans, partner_spans, ["group", "length"]).filter(
        overlaps
    )
    return block_pairs.groupBy("group", "length", "block").agg(
        F.min("partner").alias("first_partner"), F.max("partner").alias("last_partner")
    )


def _compare_tile(
    tile: pa.Table, axes: dict[int, np.ndarray], threshold: float
) -> pa.Table:
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    norms = np.linalg.norm(matrix, axis=1)
    rotated = matrix / norms[:, None] @ axes[matrix.shape[1]]
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(left), _STRIP_ROWS):
        strip = left[start : start + _STRIP_ROWS]
        partners = right[start:] if low == high else right
        rows, columns = find_candidate_rows(
            rotated[strip], rotated[partners], threshold
        )
        rows, columns = strip[rows], partners[columns]
        # Verify on the unrotated vectors so rounding in the rotation can't add or drop a link.
        cosines = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        )
        matches = np.nonzero(
            (cosines >= threshold) & ((rows[:, None] < columns) | (low != high))
        )
        edges = np.stack([rows[matches[0]], columns[matches[1]]])
        np.add.at(link_counts, edges.ravel(), copies[edges[::-1]].ravel())
        roots = union_roots(roots, edges)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares can't overflow."""
    matrix = (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = _to_scaled_matrix(vectors.take(indices))
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
