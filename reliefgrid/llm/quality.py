"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each document is a sparse vector of structure statistics, hashed words and hashed metadata. Each
feature has a weight and a short latent factor vector, and two features interact through the dot
product of their factors. This lets the model learn, for example, that repetition is normal in a
long text but not in a short one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reliefgrid.llm.arrays import combine_hashes, hash_strings, utf8_bytes
from reliefgrid.llm.tasks import cache_per_worker, make_text_udf, text_of
from reliefgrid.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    collect_examples,
    sample_labelled_docs,
    sigmoid,
)
from reliefgrid.llm.words import Words

# Byte classes whose frequencies are used as features. All other ASCII bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
)
_NUM_WORD_STATISTICS = 6
_NUM_KNOTS = 9
_NUM_STRUCTURE_FEATURES = (len(_BYTE_CLASSES) + 1 + _NUM_WORD_STATISTICS) * (
    1 + _NUM_KNOTS
)
_NUM_HASHED_FEATURES = 1 << 16

_TRAINING_STEPS = 400
_BATCH_SIZE = 64
_WEIGHT_LEARNING_RATE = 0.25
_FACTOR_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.001
_FACTOR_DECAY = 0.02


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order factorisation machine. ``factors`` has shape (latent dimensions, features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Sum the bias, linear terms and pairwise interactions, in time linear in the non-zeros."""
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, width: int, rank: int
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad, on mini-batches drawn with a fixed seed."""
        rng = np.random.default_rng(0)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        factors = np.zeros((rank, width), np.float32)
        seen_features = np.unique(rows.indices)
        factors[:, seen_features] = rng.normal(0, 0.02, (rank, len(seen_features)))
        model = cls(float(np.log(odds)), np.zeros(width, np.float32), factors)
        accumulators = np.full((1 + rank, width), 1e-3)
        for _ in range(_TRAINING_STEPS if len(rows) else 0):
            batch = rng.integers(len(rows), size=_BATCH_SIZE)
            model._step(rows.take(batch), labels[batch], accumulators)
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.indices, axis=1) * rows.values
        sums = rows.row_sums(terms)
        # The sum over all pairs equals (square of the sum - sum of the squares) / 2.
        interactions = (
            (sums**2).sum(axis=0) - rows.row_sums((terms**2).sum(axis=0))
        ) / 2
        linear = rows.row_sums(self.weights[rows.indices] * rows.values)
        return self.bias + linear + interactions, terms, sums

    def _step(
        self, rows: SparseRows, labels: np.ndarray, accumulators: np.ndarray
    ) -> None:
        logits, terms, sums = self._forward(rows)
        row_ids = rows.owners
        linear_grads = ((sigmoid(logits) - labels) / len(rows))[row_ids] * rows.values
        active_features, inverse = np.unique(rows.indices, return_inverse=True)
        param_groups = [
            (self.weights, linear_grads, _WEIGHT_LEARNING_RATE, _WEIGHT_DECAY)
        ] + [
            (
                factor,
                linear_grads * (total[row_ids] - term),
                _FACTOR_LEARNING_RATE,
                _FACTOR_DECAY,
            )
            for factor, total, term in zip(self.factors, sums, terms)
        ]
        for (params, entry_grads, learning_rate, decay), accumulator in zip(
            param_groups, accumulators
        ):
            gradient = (
                np.bincount(inverse, entry_grads) + decay * params[active_features]
            )
            accumulator[active_features] += gradient**2
            params[active_features] -= (
                learning_rate * gradient / np.sqrt(accumulator[active_features])
            )


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size quality model, with its number of training ``examples`` and input columns."""

    machine: FactorisationMachine
    examples: int
    text: str
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        text: str = "text",
        id_column: str = "doc_id",
        metadata: Sequence[str] = (),
        rank: int = 8,
        max_rows: int = 12_000,
        max_entries: int = 6_000_000,
    ) -> "QualityClassifier":
        """Train on ``labels`` (0 bad, 1 good), joined to ``docs`` on ``id_column``.

        The model is fitted on a deterministic sample of at most ``max_rows`` labelled documents
        and ``max_entries`` feature values. Null ids and labels are ignored, and a duplicate id
        counts once, with its highest label. If there are no labels, all scores are 0.5.
        """
        inputs = [
            text_of(text).alias("text"),
            _metadata_hashes(docs, metadata).alias("metadata"),
        ]
        is_good = F.col(label).cast("int") > 0
        sample = sample_labelled_docs(
            docs, labels, is_good, inputs, id_column, max_rows
        )
        features_udf = make_text_udf(
            lambda *chunk: extract_features(*chunk).to_arrow(), SPARSE_ROW_SCHEMA
        )
        features, targets = collect_examples(
            sample, features_udf("text", "metadata"), max_entries
        )
        num_features = _NUM_STRUCTURE_FEATURES + _NUM_HASHED_FEATURES
        model = FactorisationMachine.fit(features, targets, num_features, rank)
        return cls(model, len(features), text, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text is good, without a shuffle.

        Rows are scored independently, so duplicate rows and null ids are preserved. Null text is
        scored as empty, and null metadata is treated as a distinct value. An existing ``score``
        column is replaced.
        """
        return docs.withColumn("score", self._probability(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving the input schema."""
        return docs.filter(self._probability(docs) >= threshold)

    def _probability(self, docs: DataFrame) -> Column:
        get_model = cache_per_worker(docs.sparkSession, lambda: self.machine)

        def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(get_model().logits(extract_features(texts, metadata)))
            )

        metadata = _metadata_hashes(docs, self.metadata)
        return make_text_udf(predict_probability, "double")(self.text, metadata)


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse feature vector from each full text. Word features are L2-normalised."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    rows, codes, counts = words.tally()
    statistics = np.hstack(
        [_byte_class_features(texts), _word_statistics(words, rows, counts)]
    )
    meta_hashes = metadata.flatten().to_numpy().view(np.uint64)
    word_values = np.sqrt(counts / words.lengths[rows])
    feature_blocks = [
        _encode_structure_features(statistics),
        (rows, _hashed_index(hash_strings(words.vocabulary))[codes], word_values),
        (
            metadata.value_parent_indices().to_numpy(),
            _hashed_index(meta_hashes),
            np.full(len(meta_hashes), 0.5),
        ),
    ]
    return SparseRows.of_entries(*map(np.concatenate, zip(*feature_blocks)), len(texts))


def _metadata_hashes(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's name and value. Numeric values are bucketed by order of magnitude."""
    hashes = []
    for name in columns:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.round(F.asinh(value))
        hashes.append(F.xxhash64(F.lit(name), value.cast("string")))
    return F.array(*hashes).cast("array<bigint>")


def _hashed_index(hashes: np.ndarray) -> np.ndarray:
    return _NUM_STRUCTURE_FEATURES + (hashes % _NUM_HASHED_FEATURES).astype(np.int64)


def _byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return each byte class's relative frequency, square-rooted to spread the many small values."""
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = utf8_bytes(texts)
    bins = np.repeat(
        np.arange(len(texts)) * num_classes, np.diff(offsets)
    ) + byte_to_class.take(data)
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None])


def _word_statistics(words: Words, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return word count, mean word length and four repetition metrics, each scaled to [0, 1]."""
    num_texts = len(words.lengths)
    row_ids = words.owners
    codes = words.codes
    lengths = np.maximum(words.lengths, 1)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, rows, counts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[codes]
    adjacent_repeat_rows = row_ids[1:][
        (codes[1:] == codes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]
    codes_u64 = codes.astype(np.uint64)
    trigrams = (
        combine_hashes(combine_hashes(codes_u64[:-2], codes_u64[1:-1]), codes_u64[2:])
        >> 20
    )
    trigrams = np.sort(
        (row_ids[2:] << 44 | trigrams.astype(np.int64))[row_ids[2:] == row_ids[:-2]]
    )
    trigram_repeat_rows = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 44
    statistics = [
        np.log1p(words.lengths) / 10,
        np.log1p(np.bincount(row_ids, word_lengths, num_texts) / lengths) / 4,
        np.bincount(rows, minlength=num_texts) / lengths,
        top_word_counts / lengths,
        np.bincount(adjacent_repeat_rows, minlength=num_texts) / lengths,
        np.bincount(trigram_repeat_rows, minlength=num_texts) / lengths,
    ]
    return np.minimum(np.column_stack(statistics), 1)


def _encode_structure_features(
    statistics: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each statistic as its raw value plus a linear spline basis, for non-linear effects."""
    knot_weights = 1 - np.abs(
        statistics[:, :, None] * (_NUM_KNOTS - 1) - np.arange(_NUM_KNOTS)
    )
    dense = np.hstack(
        [statistics, np.maximum(knot_weights, 0).reshape(len(statistics), -1)]
    )
    rows, indices = np.nonzero(dense)
    return rows, indices, dense[rows, indices]
