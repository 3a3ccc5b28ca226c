"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and exact verification.

Identical texts are first deduplicated into a single node. Two nodes share an edge if they fall in
the same LSH bucket and their exact similarity meets the threshold. Each connected component is a
cluster (a "class" in the output columns). The pairs within a bucket are never enumerated:

1. Every node is verified against its bucket's leader, the lowest node id. This resolves a group of
   close copies of any size with about one comparison per member.
2. If a bucket still spans several clusters, the nodes outside its largest cluster are verified
   against all its nodes from other clusters. Buckets are not capped, so no edge is lost.

Both steps run in tiles of bounded size. Each tile is prefiltered on compact sketches, so a text is
shuffled only to tiles where it has a candidate match. A tile returns only the edges needed to
connect its clusters, so candidate pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import to_list_array, combine_hashes
from reliefgrid.llm.probminhash import (
    probability_jaccard,
    build_shingles,
    compute_signatures,
    similarity_upper_bounds,
)
from reliefgrid.llm.tasks import make_text_udf, text_of
from reliefgrid.operators.components import with_component_id
from reliefgrid.operators.lookup import Lookup, salted_join, unique_column_name
from reliefgrid.workspace import materialize

_TILE_KEYS = ("group", "row", "column")
_TILE_SIDE_BYTES = 2 << 20
_MIN_NODE_BYTES = 4 << 10
_SIGNATURE_CHUNK_BYTES = 512 << 10
_NIBBLES_PER_WORD = 16
_PREFILTER_STDDEVS = 5
_EPSILON = 1e-10


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds near-duplicate documents by frequency-weighted similarity of lower-cased word shingles.

    With the default bands, the false negative rate is 1 in 20,000 at the threshold and 1 in five
    billion at similarity 0.9. Texts are compared in full. A text shorter than ``shingle_words``
    words matches only texts with the same words, so null, empty and blank texts form one cluster.
    Every row counts as a document, even if its id is null or duplicated.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    text: str = "text"
    id_column: str = "doc_id"

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` (the lowest id in the row's cluster), ``class_size`` and ``kept``.

        ``kept`` marks the row with that id, including any exact duplicates of it. If different
        texts share the id, the one with the lowest digest is kept. ``class_id`` is null only if
        every id in the cluster is null. Existing columns with these three names are replaced.
        """
        joined, digest_col, cluster_col = self._with_classes(docs)
        doc_id = F.col(self.id_column)
        is_singleton = F.col(cluster_col).isNull()
        columns = {
            "class_id": F.when(is_singleton, doc_id).otherwise(
                F.col(cluster_col)["id"]
            ),
            "class_size": F.coalesce(F.col(cluster_col)["size"], F.lit(1)),
            "kept": is_singleton | self._is_keeper(cluster_col),
        }
        return joined.withColumns(columns).drop(digest_col, cluster_col)

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one ``kept`` row per cluster, preserving the input schema."""
        joined, digest_col, cluster_col = self._with_classes(docs)
        canonical_docs = joined.filter(self._is_keeper(cluster_col)).dropDuplicates(
            [digest_col]
        )
        return (
            joined.filter(F.col(cluster_col).isNull())
            .unionByName(canonical_docs)
            .drop(digest_col, cluster_col)
        )

    @property
    def _digest(self) -> Column:
        return F.unhex(F.substring(F.sha2(text_of(self.text), 256), 1, 32))

    @property
    def _sketch(self) -> list[str]:
        """Names of the sketch columns, which pack four bits of each signature register."""
        num_words = math.ceil(self.bands * self.rows_per_band / _NIBBLES_PER_WORD)
        return [f"sketch_{i}" for i in range(num_words)]

    def _is_keeper(self, cluster_col: str) -> Column:
        return F.col(cluster_col)["has_keeper"] & F.col(self.id_column).eqNullSafe(
            F.col(cluster_col)["id"]
        )

    def _with_classes(self, docs: DataFrame) -> tuple[DataFrame, str, str]:
        """Add temporary digest and cluster columns, and return the result with both column names.

        The cluster column is null for rows that have no duplicates.
        """
        nodes = self._nodes(docs)
        sort_key = F.struct(F.col("id").isNull().alias("lacks_id"), "id", "digest")
        labelled = with_component_id(
            nodes.select("node", "digest", "id", "copies"),
            "node",
            self._links(docs, nodes),
        )
        labelled = materialize(labelled)
        clusters = labelled.groupBy("component").agg(
            F.min(sort_key).alias("keeper"), F.sum("copies").alias("size")
        )
        digest_col = unique_column_name(docs, "_digest")
        cluster_col = unique_column_name(docs, "_class")
        is_canonical_text = (F.col("digest") == F.col("keeper.digest")).alias(
            "has_keeper"
        )
        assignments = salted_join(
            labelled, clusters.filter("size > 1"), ["component"], "inner"
        ).select(
            F.col("digest").alias(digest_col),
            F.struct("keeper.id", "size", is_canonical_text).alias(cluster_col),
        )
        joined = Lookup.build(assignments, digest_col).join(
            docs.withColumn(digest_col, self._digest)
        )
        return joined, digest_col, cluster_col

    def _nodes(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct text, with its lowest id, size, LSH buckets and sketch."""
        signature_schema = ", ".join(
            ["buckets array<bigint>", *(f"{name} bigint" for name in self._sketch)]
        )
        signature_udf = make_text_udf(
            self._sign, signature_schema, _SIGNATURE_CHUNK_BYTES
        )
        signatures = docs.select(
            self._digest.alias("digest"),
            F.col(self.id_column).alias("id"),
            F.greatest(
                F.octet_length(text_of(self.text)), F.lit(_MIN_NODE_BYTES)
            ).alias("bytes"),
            signature_udf(self.text).alias("signature"),
        )
        distinct_texts = signatures.groupBy("digest", "bytes").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("signature").alias("signature"),
        )
        node_id = F.monotonically_increasing_id().alias("node")
        return materialize(
            distinct_texts.select(
                node_id, "digest", "id", "copies", "bytes", "signature.*"
            )
        )

    def _sign(self, texts: pa.Array) -> dict[str, pa.Array]:
        num_registers = len(self._sketch) * _NIBBLES_PER_WORD
        registers = compute_signatures(
            build_shingles(texts, self.shingle_words), num_registers
        )
        registers = combine_hashes(registers, np.arange(num_registers, dtype=np.uint64))
        banded = registers[:, : self.bands * self.rows_per_band]
        buckets = banded.reshape(-1, self.rows_per_band).sum(axis=1).view(np.int64)
        nibbles = (registers & 15).reshape(len(texts), -1, _NIBBLES_PER_WORD)
        sketch = (
            (nibbles << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2).view(np.int64)
        )
        offsets = self.bands * np.arange(len(texts) + 1)
        return {
            "buckets": to_list_array(buckets, offsets),
            **dict(zip(self._sketch, sketch.T)),
        }

    def _links(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return enough verified edges between nodes to connect every cluster."""
        banded = nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_buckets = banded.groupBy("bucket").agg(
            F.min("node").alias("group"), F.count("*").alias("n")
        )
        shared_buckets = shared_buckets.filter("n > 1").drop("n")
        members = materialize(salted_join(banded, shared_buckets, ["bucket"], "inner"))
        leader_groups = members.selectExpr(
            "group", "node", "node AS component", "node = group AS asks"
        )
        edges = self._compare(docs, nodes, leader_groups)

        labelled = materialize(with_component_id(members.drop("group"), "node", edges))
        mixed_buckets = (
            labelled.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.max(F.struct("count", "component")).alias("largest"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
            .selectExpr("bucket", "largest.component AS group")
        )
        unresolved = salted_join(labelled, mixed_buckets, ["bucket"], "inner").drop(
            "bucket"
        )
        unresolved_groups = unresolved.withColumn(
            "asks", F.col("component") != F.col("group")
        )
        return edges.union(self._compare(docs, nodes, unresolved_groups))

    def _compare(
        self, docs: DataFrame, nodes: DataFrame, groups: DataFrame
    ) -> DataFrame:
        """Return edges from each query ``node`` (``asks``) to similar nodes in its ``group``.

        Buckets with the same leader or largest cluster form one group, since their nodes mostly
        overlap. Nodes already in the same ``component`` are not compared.
        """
        sketches = nodes.select("node", "digest", "bytes", *self._sketch)
        tiles = _assign_tiles(materialize(groups.distinct().join(sketches, "node")))
        other_tiles = tiles.toDF(*[f"other_{name}" for name in tiles.columns]).hint(
            "merge"
        )
        join_condition = F.expr(
            " AND ".join(f"`{name}` = other_{name}" for name in _TILE_KEYS)
            + " AND (asks AND other_answers OR answers AND other_asks)"
            + " AND component != other_component"
        )
        candidates = tiles.join(
            other_tiles, join_condition & self._look_alike(), "semi"
        ).drop(*self._sketch)
        return self._verify(docs, materialize(candidates))

    def _look_alike(self) -> Column:
        """Build a prefilter rejecting sketches that differ far more than expected at the threshold."""
        num_registers = len(self._sketch) * _NIBBLES_PER_WORD
        mismatches = F.lit(0)
        for name in self._sketch:
            bits = F.col(name).bitwiseXOR(F.col(f"other_{name}"))
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
            mismatches += F.bit_count(bits.bitwiseAND(0x1111111111111111))
        mismatch_rate = (1 - self.threshold) * 15 / 16
        stddev = math.sqrt(num_registers * mismatch_rate * (1 - mismatch_rate))
        return mismatches <= num_registers * mismatch_rate + _PREFILTER_STDDEVS * stddev

    def _verify(self, docs: DataFrame, tiles: DataFrame) -> DataFrame:
        """Join the full texts onto each tile and return the edges that pass exact verification."""
        candidate_digests = Lookup.build(tiles.select("digest").distinct(), "digest")
        texts = docs.select(
            self._digest.alias("digest"), text_of(self.text).alias("text")
        )
        texts = candidate_digests.join(texts, "semi").dropDuplicates(["digest"])
        grouped_tiles = (
            tiles.join(texts.hint("merge"), "digest")
            .drop("digest")
            .groupBy(*_TILE_KEYS)
        )
        edges = grouped_tiles.applyInArrow(
            lambda tile: self._link_tile(tile), "node long, other long"
        )
        return materialize(edges)

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        shingles = build_shingles(tile["text"].combine_chunks(), self.shingle_words)
        nodes = tile["node"].to_numpy()
        is_target = tile["answers"].to_numpy()
        query_rows = np.flatnonzero(tile["asks"])
        components = tile["component"].to_numpy().copy()
        min_similarity = self.threshold - _EPSILON
        edges = []
        for query, bounds in zip(
            query_rows, similarity_upper_bounds(shingles, query_rows)
        ):
            for target in np.flatnonzero(
                is_target
                & (bounds >= min_similarity)
                & (components != components[query])
            ):
                is_disconnected = components[target] != components[query]
                if (
                    is_disconnected
                    and probability_jaccard(shingles[query], shingles[target])
                    >= min_similarity
                ):
                    components[components == components[query]] = components[target]
                    edges.append((query, target))
        endpoints = nodes[np.array(edges, int).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Partition each group into a grid of tiles.

    Query nodes (``asks``) are replicated across one row, and every node is a comparison target
    (``answers``) down one column.
    """
    grid_sizes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("asks"), F.col("bytes"))) / _TILE_SIDE_BYTES).alias(
            "rows"
        ),
        F.ceil(F.sum("bytes") / _TILE_SIDE_BYTES).alias("columns"),
    )
    with_grid_size = Lookup.build(grid_sizes.filter("columns > 1"), "group").join(
        members
    )
    with_position = with_grid_size.fillna(1, ["rows", "columns"]).withColumns(
        {
            "own_row": F.expr("if(asks, pmod(xxhash64(node), rows), -1)"),
            "own_column": F.expr("pmod(xxhash64(node), columns)"),
        }
    )
    column_cells = (
        "transform(sequence(0L, rows - 1), r -> (r AS row, own_column AS column))"
    )
    row_cells = (
        "transform(sequence(0L, columns - 1), c -> (own_row AS row, c AS column))"
    )
    cells = F.inline(
        F.expr(f"if(asks, array_union({column_cells}, {row_cells}), {column_cells})")
    )
    roles = {
        "asks": F.expr("row = own_row"),
        "answers": F.expr("`column` = own_column"),
    }
    tiles = with_position.select("*", cells).withColumns(roles)
    return tiles.drop("rows", "columns", "own_row", "own_column", "bytes")
