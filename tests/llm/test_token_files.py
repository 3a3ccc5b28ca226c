"""Tests for token files, checked against the tokenizer and a plain Arrow reader."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reliefgrid.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from reliefgrid.llm.token_files import TokenFiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_corpus_df,
    make_edge_case_rows,
    prose,
)
from tests.support import configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write(docs, folder, name=WORD_TOKENIZER, **options):
    with configured(docs.sparkSession, NO_COALESCE_CONF):
        return TokenFiles.write(
            docs, str(folder), tokenizer_path(name), **{"end_id": 1, **options}
        )


@pytest.mark.parametrize(
    "name, odd",
    [
        (WORD_TOKENIZER, make_edge_case_rows()),
        (BYTE_TOKENIZER, list(enumerate(EDGE_CASE_TEXTS, 99))),
    ],
)
def test_round_trip_matches_tokenizer_in_doc_id_order(spark, tmp_path, name, odd):
    rows = [(n, prose(n)) for n in range(40, 0, -1)] + odd
    files = write(
        make_corpus_df(spark, rows), tmp_path / "with space", name, sequence_length=64
    )
    stored = files.documents().orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (n, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1)
        for n, t in rows
    ]
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(expected)
    expected_order = sorted((n for n, _ in rows), key=lambda n: (n is not None, n))
    assert [row.doc_id for row in stored] == expected_order and len(
        {row.part for row in stored}
    ) > 1
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]


def test_part_file_is_arrow_stream_with_zero_copy_sequences(spark, tmp_path):
    docs = documents(spark, [prose(1, 3000) + " and so on"])
    files = write(docs, tmp_path, sequence_length=13, pad_id=9)
    (row,) = files.documents().collect()
    (path,) = tmp_path.glob("*.arrows")
    table = pa.ipc.open_stream(path).read_all()
    assert table.schema.types == [pa.list_(pa.uint16(), 13), pa.list_(pa.bool_(), 13)]
    allocated_before = pa.total_allocated_bytes()
    part = files.part(row.part)
    ids, mask = part[300]
    assert pa.total_allocated_bytes() <= allocated_before and not ids.flags.owndata
    assert ids.tolist() == row.ids[3900:3913] and all(mask.to_pylist())
    tail_ids, (ids, mask) = row.ids[13 * (len(part) - 1) :], part[-1]
    assert len(tail_ids) < 13 and ids.tolist() == tail_ids + [9] * (13 - len(tail_ids))
    assert mask.to_pylist() == [position < len(tail_ids) for position in range(13)]


def test_large_token_ids_are_stored_as_uint32(spark, tmp_path):
    files = write(documents(spark, [None]), tmp_path, end_id=70_000)
    assert np.frombuffer(
        files.documents(as_bytes=True).first().ids, "<u4"
    ).tolist() == [70_000]


def test_duplicate_rows_are_distributed_across_part_files(spark, tmp_path):
    index = (
        write(make_corpus_df(spark, [(1, "same")] * 400), tmp_path).index().collect()
    )
    assert len(index) == 400 and max(Counter(row.part for row in index).values()) < 100


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    assert write(make_corpus_df(spark, []), tmp_path).documents().collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(documents(spark, ["text"]), tmp_path)
    assert not list(tmp_path.glob("*.arrows"))
