"""Dictionary-encode the words in texts so that expensive steps run once per distinct word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import to_list_array, concat_segments, offsets_to_segment_ids
from reliefgrid.llm.tasks import iter_chunks, text_of

_CHUNKS_PER_AGGREGATION = 8


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        offsets -= np.searchsorted(empty_idx, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_idx), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercased runs of Unicode letters and combining marks."""
        raw_words = cls.between_spaces(texts)
        letter_runs = cls.of(
            pc.split_pattern_regex(pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM]+")
        )
        codes = raw_words.translate(
            to_list_array(letter_runs.codes, letter_runs.offsets)
        )
        return cls(
            letter_runs.vocabulary, codes.values.to_numpy(), codes.offsets.to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def translate(self, replacements: pa.ListArray) -> pa.ListArray:
        """Map each word to ``replacements[code]`` and concatenate the resulting lists per text."""
        return concat_segments(replacements.take(self.codes), self.offsets)

    def tally(
        self, groups: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted distinct (group, code) pairs and their counts. Groups default to texts."""
        groups = (
            np.arange(len(self.lengths)) if groups is None else groups.astype(np.int64)
        )
        pairs = np.repeat(groups << 32, self.lengths) | self.codes
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_words(
    docs: DataFrame,
    text: str,
    split: Callable[[pa.Array], Words],
    group: Column | None = None,
) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` across all texts, per ``group``.

    Counts are pre-aggregated within each task, so frequent words do not become hot keys.
    """

    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        words = split(chunk["text"])
        encoded_groups = chunk["group"].dictionary_encode()
        groups, codes, counts = words.tally(encoded_groups.indices.to_numpy())
        columns = [
            encoded_groups.dictionary.take(groups),
            words.vocabulary.take(codes),
            counts,
        ]
        return pa.table(columns, ["group", "word", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = map(count_chunk, iter_chunks(batches))
        while tables := list(islice(chunk_counts, _CHUNKS_PER_AGGREGATION)):
            grouped = pa.concat_tables(tables).group_by(
                ["group", "word"], use_threads=False
            )
            yield from grouped.aggregate([("n", "sum")]).to_batches()

    group = F.lit("") if group is None else group
    texts_df = docs.select(text_of(text).alias("text"), text_of(group).alias("group"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "group string, word string, n_sum bigint"
    )
    return partial_counts_df.groupBy("group", "word").agg(
        F.sum("n_sum").alias("occurrences")
    )
