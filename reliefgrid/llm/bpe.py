"""Byte-level BPE encoding and decoding with a precompiled lexicon of frequent words.

Spark computes word counts for the corpus. The most frequent words and their token ids are compiled
into a minimal acyclic transducer in shared storage, which tasks memory-map. Other words fall back
to the BPE merge rules, so the ids match the tokenizer's exactly, whatever the lexicon contains.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from reliefgrid.llm.arrays import (
    to_list_array,
    to_string_array,
    merge_by_position,
    lengths_to_offsets,
    utf8_bytes,
)
from reliefgrid.llm.files import mmap_arrays, save_arrays
from reliefgrid.llm.merges import MergeTable
from reliefgrid.llm.tasks import cache_per_worker, make_text_udf
from reliefgrid.llm.transducer import Transducer
from reliefgrid.llm.words import Words, count_words
from reliefgrid.workspace import (
    materialize_with_aggregates,
    qualify_path,
    new_scratch_dir,
    scratch_scope,
)

# The pre-tokenization regex that byte-level BPE uses to split text before merging.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

_MAX_ENTRY_BYTES = 48
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class BpeCodec:
    """Column functions for BPE encoding and decoding without a shuffle.

    Each row's full text is processed independently and no other column is read, so duplicate rows,
    null ids and other column names have no effect. Null text is treated as empty and yields no
    token ids. Special tokens in the text are encoded as their ids, but none are added.
    """

    lexicon_file: str
    _coder: Callable[[], "_Coder"]

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        *,
        text: str = "text",
        words: int = 100_000,
    ) -> "BpeCodec":
        """Compile a lexicon of the top ``words`` words that occur more than once in ``docs``.

        ``tokenizer_file`` defines a byte-level BPE in the JSON format of the tokenizers library.
        An empty DataFrame produces an empty lexicon, and the codec can still encode any text.
        """
        spark = docs.sparkSession
        vocabulary = _Vocabulary(
            json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        )
        word_counts = count_words(
            docs, text, partial(_split_words, vocabulary.no_word_starts)
        )
        with scratch_scope():
            top_words = _top_k_words(word_counts, words)
        ids = vocabulary.merge(top_words).to_pylist()
        lexicon_file = (
            f"{qualify_path(spark, new_scratch_dir(spark))}/transducer.arrows"
        )
        save_arrays(
            lexicon_file,
            vars(Transducer.compile(dict(zip(top_words.to_pylist(), ids)))),
        )
        return cls(
            lexicon_file,
            cache_per_worker(spark, partial(_Coder, vocabulary, lexicon_file)),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        get_coder = self._coder
        return make_text_udf(
            lambda texts: get_coder().encode(texts), "array<int>", _CHUNK_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        get_coder = self._coder
        return F.arrow_udf(lambda id_lists: get_coder().decode(id_lists), "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded``."""
        get_coder = self._coder

        def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
            ids = get_coder().encode(texts)
            return {"token_ids": ids, "decoded": get_coder().decode(ids)}

        return make_text_udf(
            encode_and_decode, "token_ids array<int>, decoded string", _CHUNK_BYTES
        )(text)


class _Vocabulary:
    """A parsed tokenizer definition: pre-tokenizer, merge rules and id-to-bytes mapping."""

    def __init__(self, definition: dict):
        _validate_definition(definition)
        token_to_id = definition["model"]["vocab"]
        merge_rules = definition["model"]["merges"]
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}
        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule for rule in merge_rules
        ]
        self.merges = MergeTable(
            [token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
        )
        self.special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in token_to_id.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self.special.items()}
        # Append an empty sentinel entry that all unknown ids map to.
        self.spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        special_regex = (
            "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)"
        )
        self.special_pattern = regex.compile(f"({special_regex})")
        self.unusual_pattern = regex.compile(f"{special_regex}|[^\x00-\u024f]")
        self.splitter = ByteLevel(add_prefix_space=False)
        special_lead_bytes = bytes(token.encode()[0] for token in self.special)
        self.no_word_starts = _WHITESPACE_LEAD_BYTES + special_lead_bytes

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word with the BPE merge rules, bypassing the lexicon."""
        pretokenized = [
            self._cut(word) for word in words.to_numpy(zero_copy_only=False)
        ]
        pretokens = Words.of(pa.array(pretokenized, pa.list_(pa.string())))
        special_indices = pc.index_in(
            pretokens.vocabulary, pa.array(list(self.special), pa.string())
        )
        is_special = special_indices.is_valid().to_numpy(zero_copy_only=False)
        special_rows = np.flatnonzero(is_special)
        regular_rows = np.flatnonzero(~is_special)
        special_ids = pa.array(
            [[id_] for id_ in self.special.values()], pa.list_(pa.int32())
        )
        parts = [
            (special_rows, special_ids.take(special_indices.drop_null())),
            (regular_rows, self.merges.apply(pretokens.vocabulary.take(regular_rows))),
        ]
        return pretokens.translate(merge_by_position(parts))

    def _cut(self, word: str) -> list[str]:
        """Split a word into pre-tokens, each of which is merged independently.

        Outside the Latin blocks, which characters count as letters depends on the Unicode version,
        so those words are delegated to the tokenizers library's pre-tokenizer.
        """
        if not self.unusual_pattern.search(word):
            return _PRETOKENIZE_PATTERN.findall(word)
        pretokens = []
        for part in self.special_pattern.split(word):
            if part in self.special:
                pretokens.append(part)
            else:
                pretokens += [
                    part[slice(*span)]
                    for _, span in self.splitter.pre_tokenize_str(part)
                ]
        return pretokens


class _Coder:
    """Per-worker encoder and decoder backed by the vocabulary and a memory-mapped lexicon."""

    def __init__(self, vocabulary: _Vocabulary, lexicon_file: str):
        self.vocabulary = vocabulary
        self.lexicon = Transducer(**mmap_arrays(lexicon_file))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = _split_words(self.vocabulary.no_word_starts, texts)
        hits, hit_ids = self.lexicon.look_up(words.vocabulary)
        misses = np.delete(np.arange(len(words.vocabulary)), hits)
        miss_ids = self.vocabulary.merge(words.vocabulary.take(misses))
        return words.translate(merge_by_position([(hits, hit_ids), (misses, miss_ids)]))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        token_bytes = self.vocabulary.spellings
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(token_bytes) - 1
        data, token_offsets = utf8_bytes(
            token_bytes.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )
        offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())


def _top_k_words(word_counts: DataFrame, words: int) -> pa.Array:
    """Return the most frequent words, prefiltered by a histogram to keep the final task small."""
    candidates = word_counts.filter(
        f"occurrences > 1 AND octet_length(word) <= {_MAX_ENTRY_BYTES}"
    )
    bucket_aggs = {
        str(1 << n): F.expr(f"count_if(occurrences >= {1 << n})") for n in range(2, 40)
    }
    candidates, histogram = materialize_with_aggregates(
        candidates.drop("group"), **bucket_aggs
    )
    cutoff = max(
        (int(min_freq) for min_freq, count in histogram.items() if count >= words),
        default=0,
    )
    ranked = candidates.filter(F.col("occurrences") >= cutoff).orderBy(
        F.desc("occurrences"), "word"
    )
    return ranked.limit(words).toArrow()["word"].combine_chunks()


def _split_words(no_word_starts: bytes, texts: pa.Array) -> Words:
    """Split before each space that precedes a word. No pre-token or special token spans a split."""
    data, offsets = utf8_bytes(texts)
    is_word_start = np.ones(256, bool)
    is_word_start[list(no_word_starts)] = False
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = is_word_start[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(
        to_list_array(
            to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )
    )


def _validate_definition(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE without a normalizer is supported.")
