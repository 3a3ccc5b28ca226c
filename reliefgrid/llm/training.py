"""Bounded, deterministic sampling of labelled documents and sparse feature matrices for training."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    take_segments,
)
from reliefgrid.workspace import materialize

SPARSE_ROW_SCHEMA = "indices array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_entries(
        cls, rows: np.ndarray, indices: np.ndarray, values: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a matrix with ``num_rows`` rows from coordinate (COO) entries in any order."""
        order = np.argsort(rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(rows, minlength=num_rows))
        return cls(
            indices[order].astype(np.int32), values[order].astype(np.float32), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each stored entry."""
        return offsets_to_segment_ids(self.offsets)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        entry_idx, offsets = take_segments(self.offsets, rows)
        return SparseRows(self.indices[entry_idx], self.values[entry_idx], offsets)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row. Its last axis must have one element per stored entry."""
        sums = np.zeros((*entry_values.shape[:-1], len(self)))
        is_nonempty = np.diff(self.offsets) > 0
        sums[..., is_nonempty] = np.add.reduceat(
            entry_values, self.offsets[:-1][is_nonempty], axis=-1
        )
        return sums

    def to_arrow(self) -> dict[str, pa.Array]:
        """Return one Arrow array for each field of ``SPARSE_ROW_SCHEMA``."""
        return {
            "indices": to_list_array(self.indices, self.offsets),
            "values": to_list_array(self.values, self.offsets),
        }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    input_cols: Sequence[Column],
    id_column: str,
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``draw`` (the id hash), ``label`` and ``input_cols``.

    The ids with the lowest hashes are selected, regardless of partitioning, and only their texts
    are shuffled. Null ids and labels are ignored. Duplicate ids count once, with their maximum
    label and minimum input values.
    """
    key = F.col(id_column).alias("key")
    valid_labels_df = labels.select(key, label.cast("int").alias("label")).dropna()
    sampled_keys_df = (
        valid_labels_df.groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(docs.select(key).distinct(), "key", "left_semi")
        .withColumn("draw", F.xxhash64("key"))
        .orderBy("draw")
        .limit(max_rows)
    )
    joined_df = docs.select(key, F.struct(*input_cols).alias("inputs")).join(
        F.broadcast(sampled_keys_df), "key"
    )
    sample_df = joined_df.groupBy("draw", "label").agg(F.min("inputs").alias("inputs"))
    return sample_df.select("draw", "label", "inputs.*")


def collect_examples(
    sample_df: DataFrame, features: Column, max_entries: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect sparse features and labels in ``draw`` order, up to ``max_entries`` feature values."""
    examples_df = materialize(sample_df.select("draw", "label", features.alias("row")))
    sizes = (
        examples_df.select("draw", F.size("row.indices").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    exceeds_limit = np.cumsum(sizes["size"].to_numpy()) > max_entries
    if exceeds_limit.any():
        examples_df = examples_df.filter(
            F.col("draw") < sizes["draw"][exceeds_limit.argmax()].as_py()
        )
    table = examples_df.select("draw", "label", "row.*").toArrow().sort_by("draw")
    indices = table["indices"].combine_chunks()
    values = table["values"].combine_chunks()
    offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
    rows = SparseRows(
        indices.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    return rows, table["label"].to_numpy()
