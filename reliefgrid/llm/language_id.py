"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest known character n-grams.
The predicted language is the one with the highest mean score over all words in the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import (
    combine_hashes,
    find,
    hash_strings,
    offsets_to_segment_ids,
    take_segments,
)
from reliefgrid.llm.tasks import cache_per_worker, make_text_udf, with_struct_fields
from reliefgrid.llm.words import Words, count_words
from reliefgrid.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_WORD_FEATURE_KIND = 0
_MAX_LANGUAGES = 500
_UNSEEN_DISCOUNT = 10
_RESULT_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class _Frequencies:
    """Sparse lookup table from sorted feature hashes to per-language gains.

    A gain is the feature's log frequency in a language minus the log of the frequency floor.
    """

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, languages: pa.Array, floor: float) -> "_Frequencies":
        hashes = entries["key"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        keys, starts = np.unique(hashes[order], return_index=True)
        language_ids = pc.index_in(entries["language"], languages).to_numpy()
        gains = np.log(entries["share"].to_numpy()) - math.log(floor)
        return cls(
            keys, np.append(starts, len(order)), language_ids[order], gains[order]
        )

    def add_means(
        self, scores: np.ndarray, word_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known keys to ``scores`` in place.

        Return a mask of the words with at least one known key.
        """
        key_indices = find(self.keys, keys)
        word_ids = word_ids[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        match_counts = np.bincount(word_ids, minlength=scores.shape[1])
        entries, offsets = take_segments(self.offsets, key_indices)
        word_ids = word_ids[offsets_to_segment_ids(offsets)]
        flat_indices = (
            self.languages[entries].astype(np.int64) * scores.shape[1] + word_ids
        )
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            self.gains[entries] / match_counts[word_ids],
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. ``tables[0]`` holds words and ``tables[n]`` holds character n-grams."""

    languages: tuple[str, ...]
    tables: tuple[_Frequencies, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        language: str = "lang",
        text: str = "text",
        longest_ngram: int = 4,
        min_share: float = 1e-5,
    ) -> "LanguageIdentifier":
        """Train on the word and n-gram counts of all documents with a non-null ``language``.

        Features with a relative frequency below ``min_share`` within their language and feature
        kind are pruned. This bounds the model at ``1 / min_share`` entries per language and kind,
        regardless of corpus size.
        """
        labelled_docs = docs.filter(F.col(language).isNotNull())
        word_counts = count_words(
            labelled_docs, text, Words.of_letters, F.col(language)
        )
        with scratch_scope():
            entries = _collect_frequent_features(
                _count_features(word_counts, longest_ngram), longest_ngram, min_share
            )
        languages = entries["language"].unique().sort()
        floor = min_share / _UNSEEN_DISCOUNT
        tables = [
            _Frequencies.of(
                entries.filter(pc.equal(entries["kind"], kind)), languages, floor
            )
            for kind in range(longest_ngram + 1)
        ]
        return cls(tuple(languages.to_pylist()), tuple(tables))

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the softmax probability of the mean word scores.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is
        empty. Ties go to the language that sorts first. Each full text is scored row by row without
        a shuffle, so duplicate rows and null ids are preserved. Existing columns with these names
        are overwritten.
        """
        get_model = cache_per_worker(docs.sparkSession, lambda: self)
        identify_udf = make_text_udf(
            lambda texts: get_model()._identify(texts), _RESULT_SCHEMA
        )
        return with_struct_fields(docs, identify_udf(text))

    def _identify(self, texts: pa.Array) -> dict[str, pa.Array]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = Words.of_letters(texts)
        text_ids = words.owners
        score_sums = [
            np.bincount(text_ids, scores[words.codes], len(texts))
            for scores in self._word_scores(words.vocabulary)
        ]
        mean_scores = np.array(score_sums) / np.maximum(words.lengths, 1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(mean_scores.argmax(axis=0))
        confidence = 1 / np.exp(mean_scores - mean_scores.max(axis=0)).sum(axis=0)
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, confidence, 0.0),
        }

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(vocabulary)))
        unscored = np.arange(len(vocabulary))
        for kind in [_WORD_FEATURE_KIND, *range(len(self.tables) - 1, 0, -1)]:
            word_ids, keys = _extract_features(vocabulary.take(unscored), kind)
            unscored = unscored[
                ~self.tables[kind].add_means(scores, unscored[word_ids], keys)[unscored]
            ]
        return scores


def _extract_features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes, for whole words or their space-padded n-grams."""
    if kind == _WORD_FEATURE_KIND or not len(words):
        return np.arange(len(words)), hash_strings(words)
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    hashes = code_points
    for shift in range(1, kind):
        hashes = combine_hashes(hashes[:-1], code_points[shift:])
    is_valid = (
        word_ids[: len(hashes)] == word_ids[kind - 1 :]
        if kind > 1
        else code_points != ord(" ")
    )
    return word_ids[: len(hashes)][is_valid], hashes[is_valid]


def _count_features(word_counts: DataFrame, longest_ngram: int) -> DataFrame:
    """Derive all feature counts from the word counts, so each distinct word is split only once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in range(longest_ngram + 1):
                word_ids, keys = _extract_features(batch["word"], kind)
                columns = {
                    "language": batch["group"].take(word_ids),
                    "kind": np.full(len(word_ids), kind, np.int32),
                    "key": keys.view(np.int64),
                    "n": batch["occurrences"].take(word_ids),
                }
                grouped = pa.table(columns).group_by(
                    ["language", "kind", "key"], use_threads=False
                )
                yield from grouped.aggregate([("n", "sum")]).to_batches()

    partial_counts = word_counts.mapInArrow(
        count_partition, "language string, kind int, key bigint, n_sum bigint"
    )
    return materialize(
        partial_counts.groupBy("language", "kind", "key").agg(F.sum("n_sum").alias("n"))
    )


def _collect_frequent_features(
    counts: DataFrame, longest_ngram: int, min_share: float
) -> pa.Table:
    max_rows = _MAX_LANGUAGES * (longest_ngram + 1)
    totals = counts.groupBy("language", "kind").agg(F.sum("n").alias("total"))
    totals = totals.limit(max_rows + 1).toArrow()
    if len(totals) > max_rows:
        raise ValueError(f"The language column has more than {_MAX_LANGUAGES} values.")
    totals = F.broadcast(counts.sparkSession.createDataFrame(totals))
    shares = counts.join(totals, ["language", "kind"]).withColumn(
        "share", F.expr("n / total")
    )
    return shares.filter(F.col("share") >= min_share).drop("n", "total").toArrow()
