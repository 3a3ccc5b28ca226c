"""Connected components, for clustering records that are transitively linked by similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.operators.lookup import ROWS_PER_SALT_CONF, Lookup
from reliefgrid.workspace import materialize, materialize_with_aggregates


def with_component_id(
    nodes: DataFrame, node_col: str, edge_list: DataFrame
) -> DataFrame:
    """Add ``component``, the minimum id reachable from ``node_col`` via a two-column edge list.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of
    iterations is logarithmic in the longest path and the edge count never grows. Each task also
    contracts the components within its partition, which resolves most graphs in one pass. Edge
    rows are small, so the first pass is sized by edge count to fit as many as possible per task.
    """
    conf = nodes.sparkSession.conf
    edges, stats = materialize_with_aggregates(
        edge_list.toDF("node", "parent"), edges=F.count("*")
    )
    required_partitions = math.ceil(stats["edges"] / int(conf.get(*ROWS_PER_SALT_CONF)))
    num_partitions = max(
        min(required_partitions, int(conf.get("spark.sql.shuffle.partitions"))), 1
    )
    edges = _contract_within_partitions(edges.repartition(num_partitions))
    while num_partitions > 1 and not _is_star_forest(edges):
        min_parents_df = edges.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        shortcut_edges = (
            Lookup.build(min_parents_df, "parent")
            .join(edges)
            .select("node", F.coalesce("above", "parent").alias("parent"))
        )
        edges = _contract_within_partitions(shortcut_edges.repartition("node"))
    labelled_df = nodes.join(edges.toDF(node_col, "component"), node_col, "left")
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints_df = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("parent", F.lit(False))
    )
    is_unconverged = (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    return (
        endpoints_df.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_link_to_min_node, "node bigint, parent bigint")
    )


def _link_to_min_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its minimum reachable node."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    node_ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = union_roots(np.arange(len(node_ids)), endpoints.reshape(2, -1))
    is_child = node_ids != node_ids[roots]
    yield pa.record_batch(
        {"node": node_ids[is_child], "parent": node_ids[roots][is_child]}
    )


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find on ``edges`` (2 x n) and return each node's minimum reachable index."""
    roots = roots.copy()
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
