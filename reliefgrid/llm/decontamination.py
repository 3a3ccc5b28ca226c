"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

The automaton contains every word n-gram of every normalised question and answer. Each word is
encoded as two symbols, which makes it several times smaller and faster than a character-level
automaton. Each text is scanned once, and matches are mapped back to offsets in the original.
"""

import math
import re
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import to_string_array, utf8_bytes
from reliefgrid.llm.tasks import (
    cache_per_worker,
    make_text_udf,
    text_of,
    with_struct_fields,
)
from reliefgrid.llm.words import Words
from reliefgrid.operators.lookup import unique_column_name
from reliefgrid.workspace import materialize, materialize_with_aggregates

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
    ).lower(),
    np.uint8,
)
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "n_words", "start", "end"], pa.int32())
)
_RESULT_SCHEMA = (
    "struct<n_words bigint, n_hit bigint, item_ids array<string>,"
    " spans array<struct<first_word int, n_words int, start int, end int>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to each document, without a shuffle.

    ``item_texts`` names the benchmark's text columns, such as question and answer. A word counts
    as a hit if it is part of a matching n-gram of ``window`` words from one of those texts. Shorter
    benchmark texts must match in full. Only A-Z is lower-cased, and ASCII punctuation separates
    words. ``item_ids`` lists the distinct matched items, sorted as strings. ``spans`` holds the
    contiguous ranges of matched words, and ``text[start:end]`` gives a span's original text.

    The benchmark's size is checked before it is broadcast. An automaton needs about 250 times the
    size of its text in memory, so a benchmark larger than ``automaton_bytes`` is partitioned and
    scanned in multiple passes, with the same result.

    Null and empty texts have no words, in both documents and benchmark. Each row is scanned in
    full and independently, so duplicate rows and null ids are preserved. Items with a null id
    produce hits but are omitted from ``item_ids``. An empty benchmark matches nothing. Existing
    columns with the same names as the four outputs are overwritten.
    """
    passages = _extract_passages(benchmark, item_id, item_texts)
    scanned, result_col = _scan(docs, text, passages, window, automaton_bytes)
    return with_struct_fields(scanned, F.col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the schema unchanged."""
    passages = _extract_passages(benchmark, item_id, item_texts)
    scanned, result_col = _scan(docs, text, passages, window, automaton_bytes)
    return scanned.filter(F.col(result_col)["n_hit"] == 0).drop(result_col)


def _extract_passages(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str]
) -> DataFrame:
    passage = F.explode(F.array(*map(text_of, item_texts))).alias("text")
    return benchmark.select(
        F.col(item_id).cast("string").alias("item"), passage
    ).distinct()


def _scan(
    docs: DataFrame, text: str, passages: DataFrame, window: int, automaton_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of scan results, and that column's name."""
    passages, stats = materialize_with_aggregates(
        passages, size=F.sum(F.octet_length("text") + 1)
    )
    n_passes = math.ceil((stats["size"] or 1) / automaton_bytes)
    result_col = unique_column_name(docs, "_findings")

    def scan_shard(shard_id: int, *previous_cols: str) -> Column:
        shard = passages.filter(
            F.pmod(F.xxhash64("item", "text"), F.lit(n_passes)) == shard_id
        )
        get_scanner = cache_per_worker(
            docs.sparkSession, partial(_PassageScanner, shard.toArrow(), window)
        )
        return make_text_udf(lambda *chunk: get_scanner().scan(*chunk), _RESULT_SCHEMA)(
            text, *previous_cols
        )

    scanned = docs.withColumn(result_col, scan_shard(0))
    for shard_id in range(1, n_passes):
        scanned = materialize(scanned).withColumn(
            result_col, scan_shard(shard_id, result_col)
        )
    return scanned, result_col


def _split_normalised_words(texts: pa.Array) -> Words:
    data, offsets = utf8_bytes(texts)
    return Words.between_spaces(
        to_string_array(_NORMALIZATION_TABLE.take(data), offsets)
    )


class _PassageScanner:
    """An Aho-Corasick matcher for a shard of benchmark passages, built once per Python worker."""

    def __init__(self, passages: pa.Table, window: int):
        words = _split_normalised_words(passages["text"].combine_chunks())
        self.vocabulary = words.vocabulary
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.windows: list[tuple[int, set[str | None]]] = []
        encoded = self._spell(words.codes)
        offsets = words.offsets.tolist()
        for item_id, start, end in zip(
            passages["item"].to_pylist(), offsets, offsets[1:]
        ):
            ngram_size = min(window, end - start)
            for first_word in range(start, end - ngram_size + 1) if ngram_size else ():
                pattern = encoded[2 * first_word : 2 * (first_word + ngram_size)]
                if pattern not in self.automaton:
                    self.automaton.add_word(pattern, len(self.windows))
                    self.windows.append((ngram_size, set()))
                self.windows[self.automaton.get(pattern)][1].add(item_id)
        self.automaton.make_automaton()

    def scan(
        self, texts: pa.Array, previous: pa.StructArray | None = None
    ) -> dict[str, pa.Array]:
        """Find matches in each text and merge them with the previous pass's results, if any."""
        words = _split_normalised_words(texts)
        code_map = pc.index_in(words.vocabulary, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        encoded = self._spell(code_map.to_numpy()[words.codes])
        offsets = words.offsets.tolist()
        empty_results = [{"item_ids": [], "spans": []}] * len(texts)
        item_ids, spans = [], []
        for row, prev_result in enumerate(
            empty_results if previous is None else previous.to_pylist()
        ):
            matches, matched_ids = self._matches(
                encoded[2 * offsets[row] : 2 * offsets[row + 1]]
            )
            matches += [
                (span["first_word"], span["n_words"]) for span in prev_result["spans"]
            ]
            item_ids.append(sorted(matched_ids.union(prev_result["item_ids"]) - {None}))
            spans.append(_merge_spans(texts[row].as_py(), matches) if matches else [])
        return {
            "n_words": pa.array(words.lengths),
            "n_hit": pa.array(
                [sum(span[1] for span in row_spans) for row_spans in spans], pa.int64()
            ),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }

    def _spell(self, codes: np.ndarray) -> str:
        """Encode each word as two symbols from disjoint alphabets, so no match starts mid-word."""
        base = math.isqrt(len(self.vocabulary)) + 1
        symbols = np.column_stack([1 + codes % base, 1 + base + codes // base])
        return symbols.astype("<u4").tobytes().decode("utf-32-le")

    def _matches(self, encoded: str) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return ``(first_word, n_words)`` for each n-gram match, and all matched item ids."""
        matches, pattern_ids = [], set()
        for end_index, pattern_id in (
            self.automaton.iter(encoded) if self.windows else ()
        ):
            ngram_size = self.windows[pattern_id][0]
            matches.append((end_index // 2 + 1 - ngram_size, ngram_size))
            pattern_ids.add(pattern_id)
        return matches, set().union(
            *(self.windows[pattern_id][1] for pattern_id in pattern_ids)
        )


def _merge_spans(
    text: str, matches: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent matches and add their character offsets in ``text``."""
    merged: list[list[int]] = []
    for start, n_words in sorted(matches):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + n_words)
        else:
            merged.append([start, start + n_words])
    char_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    return [
        (start, end - start, char_spans[start][0], char_spans[end - 1][1])
        for start, end in merged
    ]
