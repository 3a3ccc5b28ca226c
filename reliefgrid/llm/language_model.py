"""Document scoring with a deleted-interpolation n-gram model (Jelinek and Mercer, 1980).

    P[n](word | context) = weight * count(context word) / count(context) + (1 - weight) * P[n - 1]

``P[0]`` is uniform over the vocabulary plus one unknown word. The weight depends on the order and
on the context's frequency, bucketed by powers of two. To learn the weights, some training texts are
held out (``deleted``) from the counts, and expectation-maximisation fits the weights on them, one
order at a time. The final model uses the counts of all training texts.

The counts are unpruned and stay distributed. The corpus is materialized once as blocks of
dictionary-encoded words. For each order, every block sends its distinct n-gram hashes to their
shards as requests (``questions``), and each shard returns their total counts as responses
(``answers``). An n-gram is shuffled once per block, so frequent n-grams don't become hot keys, and
the shuffled rows are compressed arrays of about six bytes per n-gram. Beyond a few thousand shards
those arrays would become too short, so intermediate relay stages merge the requests of many blocks
and repartition them on more hash bits, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.llm.arrays import (
    to_list_array,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
)
from reliefgrid.llm.tasks import iter_chunks, text_of
from reliefgrid.llm.words import Words
from reliefgrid.workspace import materialize, materialize_with_aggregates

_BLOCK_BYTES = 6 << 20
_TOKENS_PER_SHARD = 1_500_000
_BITS_PER_HOP = 12
_NUM_BUCKETS = 64
_BINS_PER_OCTAVE = 16
_EM_ITERATIONS = 200
_START, _END = np.uint64(1), np.uint64(2)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_BLOCK_SCHEMA = (
    "trains array<boolean>, lengths array<bigint>, deleted boolean, train_texts bigint,"
    " train_tokens bigint, vocabulary binary, codes binary"
)
_REQUEST_SCHEMA = (
    "block bigint, deleted boolean, shard bigint, keys binary, counts binary"
)
_RESPONSE_SCHEMA = (
    "block bigint, deleted boolean, shard bigint, counts binary, retained_counts binary,"
    " kinds bigint, retained_kinds bigint"
)
_SCORES_SCHEMA = (
    "trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    train_where: Column,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    order: int = 3,
    delete_one_in: int = 10,
) -> DataFrame:
    """Train on the rows matching ``train_where`` and score the full text of every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Words and n-grams are identified by 64-bit hashes. The result has the id, ``trained_on``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under a unigram model with add-half smoothing), ``score`` (the model's log10
    probability) and ``perplexity``. The held-out set is chosen by a checksum of the text, so
    duplicate texts never leak across the split.

    A null or empty text consists of just the end-of-text token. Each row is a document, so
    duplicate rows are counted separately and null ids are preserved. A null ``train_where`` is
    treated as false. Without training rows, all scores are 0. Other columns are ignored, regardless
    of their names.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(
        F.col(id_column).alias("id"),
        text_of(text).alias("text"),
        F.coalesce(train_where, F.lit(False)).alias("trains"),
    ).withColumn("deleted", F.col("trains") & (F.crc32("text") % delete_one_in == 0))
    blocks = texts.mapInArrow(_to_blocks, f"ids array<{id_type}>, {_BLOCK_SCHEMA}")
    blocks, stats = _materialize_blocks(blocks)
    with _eager_shuffle_cleanup(docs.sparkSession):
        counts_by_order = [
            _count_ngrams(blocks, n, stats["all_tokens"]) for n in range(1, order + 1)
        ]
        responses = reduce(DataFrame.union, [df for df, _ in counts_by_order])
        stats |= counts_by_order[0][1]
        retained_model = _NgramModel(
            *(stats[f"retained_{name}"] for name in ("texts", "tokens", "kinds"))
        )
        for _ in range(order):
            retained_model = _fit_next_order(retained_model, blocks, responses)
    model = _NgramModel(
        stats["texts"], stats["tokens"], stats["kinds"], retained_model.weights
    )
    scores = _map_blocks(
        blocks,
        responses,
        partial(_score_block, model),
        f"id {id_type}, {_SCORES_SCHEMA}",
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


def fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight for the higher order by expectation-maximisation.

    ``counts`` is the number of held-out tokens for each bucket and ratio of the higher-order to the
    lower-order estimate. Add-half smoothing keeps the fitted weights strictly between 0 and 1. An
    empty bucket inherits the previous bucket's weight, and unseen contexts (bucket 0) get weight 0.
    """
    weights = np.full(_NUM_BUCKETS, 0.5)
    totals = np.bincount(buckets, counts, _NUM_BUCKETS)
    for _ in range(_EM_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        weights = (np.bincount(buckets, expected_counts, _NUM_BUCKETS) + 0.5) / (
            totals + 1
        )
    for bucket in range(2, _NUM_BUCKETS):
        if not totals[bucket]:
            weights[bucket] = weights[bucket - 1]
    weights[0] = 0
    return weights


@dataclass(frozen=True)
class _Block:
    """A batch of tokenized texts, dictionary-encoded as ``codes`` into a vocabulary of hashes."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "_Block":
        offsets = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        vocabulary = _decompress_ints(row["vocabulary"][0]).astype(np.uint64)
        return cls(vocabulary, _decompress_ints(row["codes"][0]), offsets)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        if order == 1:
            keys, inverse = np.unique_inverse(self.vocabulary)
            return keys, inverse[self.codes]
        keys = tokens = self.vocabulary[self.codes]
        for _ in range(1, order):
            keys = combine_hashes(self.previous(keys, _START), tokens)
        return np.unique_inverse(keys)

    def counts(self, answers: pa.Table, column: str, order: int) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each token."""
        shard_counts = answers.filter(pc.equal(answers["order"], order)).sort_by(
            "shard"
        )[column]
        return _decompress_column(shard_counts)[self.ngrams(order)[1]]

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


@dataclass(frozen=True)
class _NgramModel:
    """Corpus totals and the per-bucket interpolation weights of each order fitted so far.

    ``kinds`` is the vocabulary size.
    """

    texts: int
    tokens: int
    kinds: int
    weights: tuple[np.ndarray, ...] = ()

    def estimates(
        self, block: _Block, counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context bucket and relative frequency at the last order in ``counts``."""
        if len(counts) == 1:
            context_counts = np.full(len(block.codes), self.tokens)
        else:
            context_counts = block.previous(counts[-2], self.texts)
        return np.frexp(context_counts)[1], counts[-1] / np.maximum(context_counts, 1)

    def probabilities(self, block: _Block, counts: list[np.ndarray]) -> np.ndarray:
        """Return each token's probability, interpolated over the orders fitted so far."""
        interpolated = np.full(len(block.codes), 1 / (self.kinds + 1))
        for order, weights in enumerate(self.weights, 1):
            buckets, estimates = self.estimates(block, counts[:order])
            interpolated += weights[buckets] * (estimates - interpolated)
        return interpolated


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into blocks, separating held-out texts so weight fitting reads only those."""
    for chunk in iter_chunks(batches, _BLOCK_BYTES):
        for is_held_out in chunk["deleted"].unique().to_pylist():
            rows = chunk.filter(pc.equal(chunk["deleted"], is_held_out))
            words = Words.between_spaces(pc.ascii_lower(rows["text"]))
            lengths = words.lengths + 1
            is_train = rows["trains"].to_numpy(zero_copy_only=False)
            list_offsets = np.array([0, len(rows)])
            block = {
                "ids": to_list_array(rows["id"], list_offsets),
                "trains": to_list_array(rows["trains"], list_offsets),
                "lengths": to_list_array(lengths, list_offsets),
                "deleted": [is_held_out],
                "train_texts": [is_train.sum()],
                "train_tokens": [lengths[is_train].sum()],
                "vocabulary": [
                    _compress_ints(np.append(_END, hash_strings(words.vocabulary)))
                ],
                "codes": [
                    _compress_ints(np.insert(words.codes + 1, words.offsets[1:], 0))
                ],
            }
            yield pa.record_batch(block)


def _materialize_blocks(blocks: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the blocks, compute corpus totals and interleave block ids across partitions."""
    blocks, stats = materialize_with_aggregates(
        blocks.withColumns(
            {"task": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        ),
        tasks=F.coalesce(F.max("task") + 1, F.lit(1)),
        all_tokens=_sum_or_zero(
            "aggregate(lengths, 0L, (sum, length) -> sum + length)"
        ),
        texts=_sum_or_zero("train_texts"),
        tokens=_sum_or_zero("train_tokens"),
        retained_texts=_sum_or_zero("if(deleted, 0, train_texts)"),
        retained_tokens=_sum_or_zero("if(deleted, 0, train_tokens)"),
    )
    index_in_partition = F.col("id") % (1 << 33)
    return (
        blocks.withColumn("block", index_in_partition * stats["tasks"] + F.col("task")),
        stats,
    )


def _count_ngrams(
    blocks: DataFrame, order: int, tokens: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the corpus counts of each block's n-grams and the number of distinct n-grams."""
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = math.ceil(
        math.log2(max(tokens / _TOKENS_PER_SHARD, 2 * num_partitions))
    )
    bits = min(shard_bits, _BITS_PER_HOP)
    requests = blocks.drop("ids").mapInArrow(
        partial(_emit_requests, order, bits), _REQUEST_SCHEMA
    )
    responses = _resolve_requests(requests, bits, shard_bits)
    aggregates = {name: _sum_or_zero(name) for name in ("kinds", "retained_kinds")}
    responses, stats = materialize_with_aggregates(responses, **aggregates)
    return responses.withColumn("order", F.lit(order)), stats


def _resolve_requests(questions: DataFrame, bits: int, shard_bits: int) -> DataFrame:
    """Resolve requests partitioned by their leading hash ``bits``, adding relays if needed."""
    if bits == shard_bits:
        return questions.groupBy("shard").applyInArrow(
            _aggregate_shard, _RESPONSE_SCHEMA
        )
    next_bits = min(bits + _BITS_PER_HOP, shard_bits)
    salt = F.pmod(F.xxhash64("block"), F.lit(1 << shard_bits - bits))
    relays = materialize(
        questions.withColumn("relay", F.xxhash64("shard", "deleted", salt))
    )
    forwarded = relays.groupBy("relay").applyInArrow(
        lambda group: _relay_requests(group, next_bits), _REQUEST_SCHEMA
    )
    responses = materialize(_resolve_requests(forwarded, next_bits, shard_bits))
    cogrouped = relays.groupBy("relay").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(_relay_responses, _RESPONSE_SCHEMA)


def _emit_requests(
    order: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams with their counts in its training texts."""
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        block = _Block.of(row)
        keys, inverse = block.ngrams(order)
        is_train = row["trains"][0].values.to_numpy(zero_copy_only=False)
        counts = np.bincount(
            inverse[np.repeat(is_train, np.diff(block.offsets))], minlength=len(keys)
        )
        yield pa.record_batch(
            _build_requests(row["block"][0], row["deleted"][0], keys, counts, bits)
        )


def _build_requests(
    requester_id: pa.Scalar,
    deleted: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    bits: int,
) -> dict:
    """Partition sorted hashes and their counts by the leading ``bits``, delta-encoding the hashes."""
    shards = (keys >> 64 - bits).astype(np.int64)
    boundaries = np.flatnonzero(np.diff(shards)) + 1
    return {
        "block": pa.repeat(requester_id, len(boundaries) + 1),
        "deleted": pa.repeat(deleted, len(boundaries) + 1),
        "shard": shards[np.append(0, boundaries)],
        "keys": [
            _compress_ints(np.diff(part, prepend=np.uint64(0)))
            for part in np.split(keys, boundaries)
        ],
        "counts": [_compress_ints(part) for part in np.split(counts, boundaries)],
    }


def _decode_request_keys(questions: pa.Table) -> list[np.ndarray]:
    return [
        np.cumsum(_decompress_ints(part), dtype=np.uint64) for part in questions["keys"]
    ]


def _aggregate_shard(questions: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts, both with and without the held-out texts."""
    keys = _decode_request_keys(questions)
    counts = _decompress_column(questions["counts"])
    lengths = [len(part) for part in keys]
    is_retained = ~questions["deleted"].to_numpy()
    key_indices = pa.array(np.concatenate(keys)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, counts).astype(np.int64)
    retained_totals = np.bincount(
        key_indices, counts * np.repeat(is_retained, lengths)
    ).astype(np.int64)
    distinct_counts = np.count_nonzero(totals), np.count_nonzero(retained_totals)
    return _build_responses(
        questions,
        np.split(key_indices, lengths_to_offsets(lengths)[1:-1]),
        totals,
        retained_totals,
        distinct_counts,
    )


def _relay_requests(questions: pa.Table, bits: int) -> pa.Table:
    """Merge a relay's incoming requests and repartition them on a longer hash prefix."""
    keys, inverse = np.unique_inverse(np.concatenate(_decode_request_keys(questions)))
    counts = np.bincount(inverse, _decompress_column(questions["counts"])).astype(
        np.int64
    )
    return pa.table(
        _build_requests(
            questions["relay"][0], questions["deleted"][0], keys, counts, bits
        )
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the responses to a relay's merged requests back to its incoming requests."""
    request_keys, answers = _decode_request_keys(questions), answers.sort_by("shard")
    _, key_indices = np.unique_inverse(np.concatenate(request_keys))
    key_indices = np.split(
        key_indices, lengths_to_offsets([len(part) for part in request_keys])[1:-1]
    )
    counts = (
        _decompress_column(answers[name]) for name in ("counts", "retained_counts")
    )
    distinct_counts = [
        pc.sum(answers[name]).as_py() for name in ("kinds", "retained_kinds")
    ]
    return _build_responses(questions, key_indices, *counts, distinct_counts)


def _build_responses(
    questions: pa.Table,
    places: list[np.ndarray],
    totals: np.ndarray,
    retained_totals: np.ndarray,
    kinds: Sequence[int],
) -> pa.Table:
    """Build one response per request, with counts in the order of the requested keys.

    ``places`` holds each request's indices into the totals. Only the first response carries the
    distinct n-gram counts (``kinds``), so they can be summed without double counting.
    """
    is_first = np.arange(len(questions)) == 0
    held_out_flags = questions["deleted"].to_pylist()
    responses = {
        **{name: questions[name] for name in ("block", "deleted", "shard")},
        "counts": [_compress_ints(totals[indices]) for indices in places],
        "retained_counts": [
            _compress_ints(retained_totals[indices]) if is_held_out else b""
            for indices, is_held_out in zip(places, held_out_flags)
        ],
        "kinds": is_first * kinds[0],
        "retained_kinds": is_first * kinds[1],
    }
    return pa.table(responses)


def _fit_next_order(
    model: _NgramModel, blocks: DataFrame, answers: DataFrame
) -> _NgramModel:
    """Fit the next order's weights on all held-out tokens, aggregated into a bounded histogram."""
    order = len(model.weights) + 1

    def build_histogram(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block.of(row)
        counts = [
            block.counts(responses, "retained_counts", n) for n in range(1, order + 1)
        ]
        buckets, estimates = model.estimates(block, counts)
        mantissas, exponents = np.frexp(estimates / model.probabilities(block, counts))
        scale = 2 * _BINS_PER_OCTAVE
        ratios = np.ldexp(np.round(mantissas * scale) / scale, exponents)
        bins = pa.table({"bucket": buckets, "ratio": ratios})
        return bins.group_by(bins.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )

    held_out_responses = answers.filter(F.col("deleted") & (F.col("order") <= order))
    schema = "bucket int, ratio double, count_all bigint"
    histogram = _map_blocks(
        blocks.filter("deleted"), held_out_responses, build_histogram, schema
    )
    histogram = histogram.groupBy("bucket", "ratio").sum("count_all").toArrow()
    histogram = histogram.sort_by([("bucket", "ascending"), ("ratio", "ascending")])
    weights = fit_interpolation_weights(
        *(column.to_numpy() for column in histogram.columns)
    )
    return replace(model, weights=(*model.weights, weights))


def _score_block(model: _NgramModel, row: pa.Table, answers: pa.Table) -> pa.Table:
    block = _Block.of(row)
    counts = [
        block.counts(answers, "counts", n) for n in range(1, len(model.weights) + 1)
    ]
    unigram_probs = (counts[0] + 0.5) / (model.tokens + 0.5 * (model.kinds + 1))
    scores = {
        "id": row["ids"][0].values,
        "trained_on": row["trains"][0].values,
        "n_tokens": np.diff(block.offsets),
        "n_known": block.text_sums(np.minimum(counts[0], 1)),
        "train_tokens": np.full(len(block.offsets) - 1, model.tokens),
        "base_score": block.text_sums(np.log10(unigram_probs)),
        "score": block.text_sums(np.log10(model.probabilities(block, counts))),
    }
    return pa.table(scores)


def _map_blocks(
    blocks: DataFrame, answers: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and its responses.

    Blocks are few and large, so they are partitioned round-robin by id; hashing would cause skew.
    """
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, answers = (
        df.withColumn("block", F.col("block").cast("int")).repartitionById(
            num_partitions, "block"
        )
        for df in (blocks, answers)
    )
    cogrouped = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return cogrouped.applyInArrow(lambda row, responses: func(row, responses), schema)


def _sum_or_zero(sql_expr: str) -> Column:
    return F.expr(f"coalesce(sum({sql_expr}), 0)")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each shuffle's files once its result is materialized, so only one is kept on disk."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress unsigned integers with Zstandard after grouping their bytes by significance."""
    width = np.min_scalar_type(values.max()).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_ints(compressed: pa.BinaryScalar) -> np.ndarray:
    data = compressed.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return byte_planes.T.copy().view(f"<u{data[0]}").ravel()


def _decompress_column(column: pa.ChunkedArray) -> np.ndarray:
    parts = [
        _decompress_ints(part) for part in column.filter(pc.not_equal(column, b""))
    ]
    return np.concatenate([[], *parts], dtype=np.int64, casting="unsafe")
