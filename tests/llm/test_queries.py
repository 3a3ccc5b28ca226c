"""Test the corpus queries on the sample tables against SQL, the tokenizer or held-out labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reliefgrid.llm import queries, statements
from tests.llm.corpus import collect_by_id
from tests.support import assert_same_rows, run_duckdb_sql, run_concurrently

REFERENCE_SQL = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.boilerplate_lines: statements.BOILERPLATE_LINES_SQL,
}


def column(folder, table, column_name):
    columns = pq.read_table(f"{folder}/{table}.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def encode_documents(folder, tokenizer_name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    for doc_id, text in column(folder, "documents", "text").items():
        yield doc_id, text, tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_folder, query):
    result = run_concurrently(spark, {"query": query}, sample_folder)["query"].result()
    assert_same_rows(result, run_duckdb_sql(REFERENCE_SQL[query], sample_folder))


@pytest.mark.parametrize(
    "query, size, predicted, table, truth, least_recall",
    [
        (queries.quality_scores, "sf0.01", "predicted", "labels", "quality", 0.9),
        # The smaller sample has too few toxic documents to learn the insults of every language.
        (queries.toxicity_severity, "sf0.1", "toxic", "labels", "toxic", 0.9),
        (queries.document_languages, "sf0.01", "lang_pred", "documents", "lang", 0.95),
    ],
)
def test_per_class_recall_meets_threshold_on_held_out_rows(
    spark, data_root, query, size, predicted, table, truth, least_recall
):
    folder = str(data_root / size)
    result = collect_by_id(query(spark, folder))
    labels = column(folder, table, truth)
    assert result.keys() == column(folder, "documents", "text").keys()
    for target in set(labels.values()):
        class_rows = [
            result[n]
            for n, label in labels.items()
            if label == target and result[n].held_out
        ]
        assert np.mean([row[predicted] == target for row in class_rows]) >= least_recall


def test_language_model_outperforms_base_model_on_held_out_rows(spark, sample_folder):
    held_out = (
        queries.language_model_scores(spark, sample_folder).filter("held_out").collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_exact_duplicates_share_class_id(spark, sample_folder):
    classes = collect_by_id(queries.near_duplicate_classes(spark, sample_folder))
    first_id_by_text = {}
    for doc_id, text in column(sample_folder, "documents", "text").items():
        assert (
            classes[doc_id].class_id
            == classes[first_id_by_text.setdefault(text, doc_id)].class_id
        )
    assert (
        0.9 * len(first_id_by_text)
        < sum(row.kept for row in classes.values())
        <= len(first_id_by_text)
    )


def test_token_file_checksums(spark, sample_folder):
    result = collect_by_id(queries.token_file_checksums(spark, sample_folder))
    offset = 0
    for doc_id, _, ids in encode_documents(sample_folder, queries.WORD_TOKENIZER):
        checksum = zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
        assert result[doc_id] == (doc_id, offset, len(ids) + 1, checksum)
        offset += len(ids) + 1


def test_bpe_digests(spark, sample_folder):
    result = collect_by_id(queries.bpe_round_trip(spark, sample_folder))
    for doc_id, text, ids in encode_documents(sample_folder, queries.BYTE_TOKENIZER):
        assert result[doc_id] == (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )


def test_assigns_component_to_every_embedding(spark, sample_folder):
    result = queries.embedding_duplicates(spark, sample_folder).collect()
    assert len(result) == pq.read_table(f"{sample_folder}/embeddings.parquet").num_rows
    assert all(row.component_id <= row.vec_id for row in result)
