"""Store a tokenized corpus as Arrow stream files of fixed-length training sequences.

Each document's token ids are followed by an end-of-document token. Documents are concatenated in
document id order and packed into sequences. The output folder contains:

- ``part-NNNNNN.arrows``: record batches with the fixed-size list columns ``input_ids`` and
  ``attention_mask``. Only the last sequence of a part is padded. Files are uncompressed, so a
  trainer can memory-map a part and read any sequence zero-copy.
- ``index/``: a Parquet table with each document's ``part``, ``offset`` within that part and
  ``n_tokens``. Spark commits it last, so a committed index means the folder is complete.
"""

import itertools
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reliefgrid.llm.arrays import to_list_array, merge_by_position, lengths_to_offsets
from reliefgrid.llm.files import read_mapped_batches, new_file
from reliefgrid.llm.tasks import iter_chunks, cache_per_worker, text_of
from reliefgrid.llm.words import Words
from reliefgrid.workspace import qualify_path

_SEQUENCES_PER_BATCH = 256
_CHUNK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 512
_TOKENS_PER_READ = 1 << 20
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = f"^(?P<letters>[a-z]+)(?P<marks>[{_PUNCTUATION}]*)$"


class SequenceFile:
    """Random-access part file reader. ``file[i]`` returns zero-copy views of the ids and mask."""

    def __init__(self, uri: str):
        self.batches = read_mapped_batches(uri)
        self.ids = pa.chunked_array(
            [batch["input_ids"].values for batch in self.batches]
        )

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_idx, row_idx = divmod(
            number + len(self) if number < 0 else number, len(self.batches[0])
        )
        ids, mask = (
            column[row_idx].values for column in self.batches[batch_idx].columns
        )
        return ids.to_numpy(), mask


@dataclass(frozen=True)
class TokenFiles:
    """A folder of tokenized part files and their document index."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        *,
        end_id: int,
        pad_id: int = 0,
        sequence_length: int = 2048,
        text: str = "text",
        id_column: str = "doc_id",
    ) -> "TokenFiles":
        """Tokenize all documents, without truncation, into a new folder on shared storage.

        A single shuffle range-partitions the documents by id, and each task writes one part file.
        Token ids are stored as uint16 if the vocabulary fits, otherwise as uint32.

        A null or empty text produces only ``end_id``, and a long text spans multiple sequences.
        Null document ids sort first. Rows with duplicate ids are all written, ordered by text
        hash. Empty input produces an empty index and no part files. Other columns are ignored.
        The write fails if the folder already has an index.
        """
        spark = docs.sparkSession
        folder = qualify_path(docs.sparkSession, folder)
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, pad_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        layout = _SequenceLayout(
            np.uint16 if max_token_id < 1 << 16 else np.uint32, sequence_length, pad_id
        )
        encoder = cache_per_worker(spark, partial(_Encoder, tokenizer_json))
        texts_df = docs.select(
            F.col(id_column).alias("doc_id"), text_of(text).alias("text")
        )
        # The row id only breaks ties between identical rows, so many duplicates can span partitions.
        tiebreakers = {
            "content": F.xxhash64("text"),
            "row": F.monotonically_increasing_id(),
        }
        sorted_df = (
            texts_df.withColumns(tiebreakers)
            .orderBy("doc_id", *tiebreakers)
            .select("doc_id", "text")
        )
        id_type = texts_df.schema["doc_id"].dataType.simpleString()
        index_df = sorted_df.mapInArrow(
            partial(_write_part, folder, encoder, layout, end_id),
            f"doc_id {id_type}, part int, offset bigint, n_tokens bigint",
        )
        index_df.write.parquet(f"{folder}/index")
        return cls(spark, folder)

    def part(self, number: int) -> SequenceFile:
        """Open a part file by its ``part`` number in the index."""
        return SequenceFile(_part_path(qualify_path(self.spark, self.folder), number))

    def index(self) -> DataFrame:
        """Return the index with ``start``, each document's global token offset excluding padding."""
        index_df = self.spark.read.parquet(f"{self.folder}/index")
        parts, part_sizes = (
            index_df.groupBy("part").sum("n_tokens").toArrow().sort_by("part").columns
        )
        part_starts = pa.table(
            {"part": parts, "start": lengths_to_offsets(part_sizes.to_numpy())[:-1]}
        )
        joined_df = index_df.join(
            F.broadcast(self.spark.createDataFrame(part_starts)), "part"
        )
        start = (F.col("start") + F.col("offset")).alias("start")
        return joined_df.select("doc_id", start, "n_tokens", "part", "offset")

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return the index with each document's token ``ids``, read from the part files.

        ``ids`` is an integer array, or packed little-endian uint32 values if ``as_bytes`` is set.
        """
        index_df = self.index()
        folder = qualify_path(self.spark, self.folder)
        schema = (
            f"{index_df.schema.toDDL()}, ids {'binary' if as_bytes else 'array<int>'}"
        )
        return index_df.mapInArrow(partial(_read_documents, folder, as_bytes), schema)


@dataclass(frozen=True)
class _SequenceLayout:
    dtype: type
    sequence_length: int
    pad_id: int

    def batch(self, ids: np.ndarray) -> pa.RecordBatch:
        """Split token ids into fixed-length sequences, padding the last one."""
        padding = (0, -len(ids) % self.sequence_length)
        columns = {
            "input_ids": np.pad(
                ids.astype(self.dtype), padding, constant_values=self.pad_id
            ),
            "attention_mask": np.pad(np.ones(len(ids), bool), padding),
        }
        to_sequences = partial(
            pa.FixedSizeListArray.from_arrays, list_size=self.sequence_length
        )
        return pa.record_batch(
            {name: to_sequences(values) for name, values in columns.items()}
        )


class _Encoder:
    """Tokenizer wrapper with two fast paths, each enabled only if a probe gives identical output.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached. If it also
    splits plain words the same way as ``_encode_plain``, those words go directly to its model,
    skipping the expensive normalization and pre-tokenization steps.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_words = self._discards_white_space(added_tokens)
        self.cuts_plainly = self._cuts_plainly(added_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_words:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        words = Words.between_spaces(texts)
        # It is cheaper to hash the chunk's small vocabulary and probe it with the large cache.
        positions = pc.index_in(self.words, words.vocabulary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words.vocabulary)), hits)
        new_words = words.vocabulary.take(misses)
        cached_ids = self.word_ids.filter(positions.is_valid())
        new_ids = self._encode_words(new_words)
        if len(self.words) < _WORD_CACHE_SIZE:
            self.words = pa.concat_arrays([self.words, new_words])
            self.word_ids = pa.concat_arrays([self.word_ids, new_ids])
        return words.translate(
            merge_by_position([(hits, cached_ids), (misses, new_ids)])
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _discards_white_space(self, added_tokens: list[str]) -> bool:
        probe = " ".join([" It's  a\tb\n\nc .\v, 1\f2\r\nof the ", *added_tokens])
        return self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]

    def _cuts_plainly(self, added_tokens: list[str]) -> bool:
        if any(
            set(token) <= set(string.ascii_letters + _PUNCTUATION)
            for token in added_tokens
        ):
            return False
        stems = ("a", "The", "McDonald", "USA", string.ascii_letters)
        probe = [
            stem + suffix
            for stem in stems
            for suffix in ("", *_PUNCTUATION, "...", _PUNCTUATION)
        ]
        matches = pc.extract_regex(pc.ascii_lower(pa.array(probe)), _PLAIN_WORD_PATTERN)
        return self._encode_plain(matches).to_pylist() == [*map(self._ids, probe)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        matches = pc.extract_regex(pc.ascii_lower(words), _PLAIN_WORD_PATTERN)
        is_plain = matches.is_valid().to_numpy(zero_copy_only=False) & self.cuts_plainly
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        plain_ids = self._encode_plain(matches.take(plain_idx))
        return merge_by_position(
            [
                (plain_idx, plain_ids),
                (other_idx, self._encode_any(words.take(other_idx))),
            ]
        )

    def _encode_plain(self, matches: pa.StructArray) -> pa.ListArray:
        """Encode each word as its lowercased ``letters`` followed by its punctuation ``marks``."""
        interleaved_idx = np.arange(2 * len(matches)).reshape(2, -1).T.ravel()
        pieces = pa.concat_arrays(matches.flatten()).take(interleaved_idx)
        pieces = Words.of(to_list_array(pieces, 2 * np.arange(len(matches) + 1)))
        distinct_pieces = pieces.vocabulary.to_numpy(zero_copy_only=False)
        ids = [
            [token.id for token in self.tokenizer.model.tokenize(piece)]
            for piece in distinct_pieces
        ]
        return pieces.translate(pa.array(ids, pa.list_(pa.int32())))

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        lengths = np.zeros(len(word_list), np.int64)
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            word_batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        return to_list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))


def _part_path(folder: str, number: int) -> str:
    return f"{folder}/part-{number:06d}.arrows"


def _write_part(
    folder: str,
    encoder: Callable[[], _Encoder],
    layout: _SequenceLayout,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition, stream it to a part file and yield its index rows."""
    chunks = iter_chunks(batches, _CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    part = TaskContext.get().partitionId()
    tokens_per_batch = _SEQUENCES_PER_BATCH * layout.sequence_length
    buffer, token_offset = np.empty(0, np.int32), 0
    schema = layout.batch(buffer).schema
    with new_file(_part_path(folder, part)) as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for chunk in itertools.chain([first_chunk], chunks):
            encoded = encoder().encode(chunk["text"])
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            index_columns = {
                "doc_id": chunk["doc_id"],
                "part": np.full(len(chunk), part, np.int32),
                "offset": token_offset + lengths_to_offsets(lengths + 1)[:-1],
                "n_tokens": lengths + 1,
            }
            yield pa.record_batch(index_columns)
            buffer, token_offset = np.concatenate([buffer, ids]), token_offset + len(
                ids
            )
            while len(buffer) >= tokens_per_batch:
                writer.write_batch(layout.batch(buffer[:tokens_per_batch]))
                buffer = buffer[tokens_per_batch:]
        if len(buffer):
            writer.write_batch(layout.batch(buffer))


def _read_documents(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    load_part_ids = lru_cache(1)(
        lambda part: SequenceFile(_part_path(folder, part)).ids
    )
    for batch in batches:
        read_groups = np.cumsum(batch["n_tokens"].to_numpy()) // _TOKENS_PER_READ
        for read_group in np.unique(read_groups):
            rows = batch.filter(read_groups == read_group)
            spans = zip(
                *(rows[name].to_pylist() for name in ("part", "offset", "n_tokens"))
            )
            doc_tokens = [
                load_part_ids(part).slice(offset, size).to_numpy()
                for part, offset, size in spans
            ]
            if as_bytes:
                ids = pa.array(
                    [tokens.astype("<u4").tobytes() for tokens in doc_tokens],
                    pa.binary(),
                )
            else:
                ids = pa.array(
                    [tokens.astype(np.int32) for tokens in doc_tokens],
                    pa.list_(pa.int32()),
                )
            yield rows.append_column("ids", ids)
