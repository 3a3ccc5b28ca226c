"""Tests for the transducer lexicon and for byte-level BPE parity with the tokenizers library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reliefgrid.llm.bpe import BpeCodec
from reliefgrid.llm.files import mmap_arrays
from reliefgrid.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from reliefgrid.llm.transducer import Transducer
from tests.llm.corpus import documents, make_corpus_df, make_edge_case_rows, prose

WORDS = st.text("abé\0", max_size=5)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 'sltd<|1²é日😀́.",
    "  ",
    "the",
    "<|endoftext|>",
    "aaa",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec(spark):
    docs = documents(spark, ["a cat, a cat, a dog"])
    return BpeCodec.compile(docs, tokenizer_path(BYTE_TOKENIZER))


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
def test_transducer_lookup_matches_source_mapping(entries, extra_words):
    words = [*extra_words, *entries]
    hit_indices, ids = Transducer.compile(entries).look_up(pa.array(words, pa.string()))
    expected = {
        index: entries[word] for index, word in enumerate(words) if word in entries
    }
    assert dict(zip(hit_indices.tolist(), ids.to_pylist())) == expected


def test_transducer_shares_common_suffixes():
    entries = {
        stem + suffix: [ord(stem), len(suffix)]
        for stem in "pqrstuvw"
        for suffix in ("ing", "ed")
    }
    assert len(Transducer.compile(entries).arcs) == 8 + len("ing") + len("ed") + 1


@pytest.mark.parametrize("lexicon_words", [0, 100_000])
def test_round_trip_matches_reference_tokenizer(spark, library, lexicon_words):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(1500)
    ]
    latin_text = "".join(
        f" a{letter}1{letter} {letter}." for letter in map(chr, range(0x300))
    )
    rows = [
        *enumerate([*random_texts, latin_text, *map(prose, range(30))]),
        *make_edge_case_rows(2000),
    ]
    docs = make_corpus_df(spark, rows)
    codec = BpeCodec.compile(docs, tokenizer_path(BYTE_TOKENIZER), words=lexicon_words)
    result = docs.select("text", codec.round_trip("text")).collect()
    assert len(result) == len(rows)
    for text, (ids, decoded) in result:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_frequent_words_are_in_the_memory_mapped_lexicon(codec, library):
    lexicon = Transducer(**mmap_arrays(codec.lexicon_file))
    hit_indices, ids = lexicon.look_up(pa.array([" dog", " cat,"]))
    assert hit_indices.tolist() == [1] and ids.to_pylist() == [
        library.encode(" cat,").ids
    ]
    assert not lexicon.arcs.flags.writeable


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(5)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(n % 9)]
        for n in range(500)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    decoded = [text for (text,) in ids_df.select(codec.decode("ids")).collect()]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_invalid_utf8_bytes_are_replaced(spark, codec):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert docs.select(codec.round_trip("text")["decoded"]).first()[0] == "a\ufffdb"


def test_decode_inverts_encode(spark, codec):
    docs = documents(spark, ["a cat, é"])
    assert docs.select(codec.decode(codec.encode("text"))).first()[0] == "a cat, é"


def test_empty_input_and_unsupported_tokenizer(spark):
    docs = make_corpus_df(spark, [])
    codec = BpeCodec.compile(docs, tokenizer_path(BYTE_TOKENIZER))
    assert docs.select(codec.encode("text")).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec.compile(docs, tokenizer_path(WORD_TOKENIZER))
