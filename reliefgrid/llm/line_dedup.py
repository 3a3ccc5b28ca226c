"""Line-level deduplication: remove boilerplate lines that appear in many documents.

Spark computes the document frequency of each distinct line hash. One task per shard of the hashes
then builds a minimal perfect hash that indexes a fingerprint array and a count array, and writes
them to shared storage. Documents probe these memory-mapped arrays, so no line or text is ever
shuffled or joined, and the index is never collected on a single machine.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import to_list_array, hash_strings, mix64, lengths_to_offsets
from reliefgrid.llm.files import mmap_arrays, save_arrays
from reliefgrid.llm.perfect_hash import PerfectHash
from reliefgrid.llm.tasks import cache_per_worker, make_text_udf, with_struct_fields
from reliefgrid.llm.words import Words
from reliefgrid.workspace import (
    materialize_with_aggregates,
    qualify_path,
    new_scratch_dir,
    scratch_scope,
)

_WHITESPACE = " \t\n\v\f\r"
_MIN_SHARDS = 16
_MAX_OPEN_SHARDS = 256
_RESULT_SCHEMA = "n_lines bigint, n_dropped bigint, kept_text string"


@dataclass(frozen=True)
class LineIndex:
    """Index of each line's document frequency, using about seven bytes per distinct line.

    A line is identified by a 64-bit hash of its normalized key: the line with surrounding
    whitespace trimmed and A-Z lowercased. A 32-bit fingerprint distinguishes indexed lines from all
    others, with a false positive rate of one in four billion.
    """

    folder: str
    shards: int
    filled_shards: frozenset[int]
    at_least: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        text: str = "text",
        at_least: int = 2,
        lines_per_shard: int = 2_000_000,
    ) -> "LineIndex":
        """Count all lines and index those that appear in ``at_least`` documents or more.

        By default only unique lines are omitted, so the index supports any deduplication threshold.
        Raising ``at_least`` to the threshold in use makes it much smaller. Each row is a document,
        regardless of its id. Blank lines are ignored, and a line counts once per document.
        The index is stored in a directory from ``new_scratch_dir``.
        """
        index_dir = qualify_path(docs.sparkSession, new_scratch_dir(docs.sparkSession))

        def write_shard(lines: pa.Table) -> pa.Table:
            hashes = lines["line"].to_numpy().view(np.uint64)
            counts = lines["count"].to_numpy()
            _Shard.build(hashes, counts).save(
                _shard_path(index_dir, lines["shard"][0].as_py())
            )
            return lines.select(["shard"]).slice(0, 1)

        hashes = make_text_udf(_distinct_line_hashes, "array<bigint>")(text)
        line_counts = (
            docs.select(F.explode(hashes).alias("line")).groupBy("line").count()
        )
        with scratch_scope():
            frequent_lines = line_counts.filter(F.col("count") >= at_least)
            frequent_lines, stats = materialize_with_aggregates(
                frequent_lines, lines=F.count("*")
            )
            num_shards = max(math.ceil(stats["lines"] / lines_per_shard), _MIN_SHARDS)
            sharded = frequent_lines.withColumn(
                "shard", F.pmod("line", F.lit(num_shards))
            )
            written = (
                sharded.groupBy("shard")
                .applyInArrow(write_shard, "shard bigint")
                .collect()
            )
        return cls(
            index_dir, num_shards, frozenset(row.shard for row in written), at_least
        )

    def split_off(
        self, docs: DataFrame, min_documents: int = 10, text: str = "text"
    ) -> DataFrame:
        """Add ``n_lines``, ``n_dropped`` and ``kept_text``, overwriting columns with these names.

        Lines that appear in at least ``min_documents`` documents are dropped from all of them.
        Other lines, including all blank lines, are unchanged. A null or empty text counts as one
        empty line, and a text with all its lines dropped becomes empty. Duplicate rows and null ids
        are preserved.
        """
        return with_struct_fields(
            docs, self._cleaned(docs.sparkSession, min_documents, text)
        )

    def remove(
        self, docs: DataFrame, min_documents: int = 10, text: str = "text"
    ) -> DataFrame:
        """Replace each text with its ``kept_text``. Null texts and other columns are unchanged."""
        kept_text = self._cleaned(docs.sparkSession, min_documents, text)["kept_text"]
        return docs.withColumn(text, F.when(F.col(text).isNotNull(), kept_text))

    def _cleaned(self, spark: SparkSession, min_documents: int, text: str) -> Column:
        if min_documents < self.at_least:
            raise ValueError(
                f"The index lacks the lines of fewer than {self.at_least} documents."
            )
        get_reader = cache_per_worker(spark, lambda: _IndexReader(self))

        def drop_boilerplate(texts: pa.Array) -> dict[str, pa.Array]:
            lines, keys, offsets = _split_lines(texts)
            keep_mask = get_reader().counts(hash_strings(keys)) < min_documents
            kept_offsets = lengths_to_offsets(keep_mask)[offsets]
            return {
                "n_lines": np.diff(offsets),
                "n_dropped": np.diff(offsets) - np.diff(kept_offsets),
                "kept_text": pc.binary_join(
                    to_list_array(lines.filter(keep_mask), kept_offsets), "\n"
                ),
            }

        return make_text_udf(drop_boilerplate, _RESULT_SCHEMA)(text)


@dataclass(frozen=True)
class _Shard:
    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> "_Shard":
        perfect_hash = PerfectHash.build(hashes)
        order = np.argsort(perfect_hash.slots(hashes))
        downcast_counts = counts[order].astype(np.min_scalar_type(counts.max()))
        return cls(perfect_hash, _fingerprints(hashes[order]), downcast_counts)

    @classmethod
    def open(cls, uri: str) -> "_Shard":
        arrays = mmap_arrays(uri)
        fingerprints = arrays.pop("fingerprints")
        counts = arrays.pop("counts")
        return cls(PerfectHash(**arrays), fingerprints, counts)

    def save(self, uri: str) -> None:
        shard_arrays = {"fingerprints": self.fingerprints, "counts": self.counts}
        save_arrays(uri, vars(self.perfect_hash) | shard_arrays)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        slots = self.perfect_hash.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(hashes))
        return np.where(is_indexed, self.counts[slots], 0)


class _IndexReader:
    """Per-worker index reader that opens shards lazily on first lookup."""

    def __init__(self, index: LineIndex):
        self.index = index
        self.open_shard = lru_cache(_MAX_OPEN_SHARDS)(_Shard.open)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the document frequency of each line hash, or 0 if it isn't indexed."""
        counts = np.zeros(len(hashes), np.int64)
        shard_ids = hashes.view(np.int64) % self.index.shards
        order = np.argsort(shard_ids)
        unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
        for shard_id, line_indices in zip(
            unique_shard_ids.tolist(), np.split(order, starts[1:])
        ):
            if shard_id in self.index.filled_shards:
                shard = self.open_shard(_shard_path(self.index.folder, shard_id))
                counts[line_indices] = shard.probe(hashes[line_indices])
        return counts


def _shard_path(index_dir: str, shard_id: int) -> str:
    return f"{index_dir}/shard-{shard_id:06d}.arrows"


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes).astype(np.uint32)


def _split_lines(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the flattened lines, their normalized keys and each text's offset into them."""
    line_lists = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(line_lists.values, _WHITESPACE))
    return line_lists.values, keys, line_lists.offsets.to_numpy().astype(np.int64)


def _distinct_line_hashes(texts: pa.Array) -> pa.Array:
    _, keys, offsets = _split_lines(texts)
    lines = Words.of(to_list_array(keys, offsets))
    text_ids, codes, _ = lines.tally()
    hashes = hash_strings(lines.vocabulary)[codes].view(np.int64)
    return to_list_array(
        hashes, lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    )
