"""Tests for the corpus pipeline, using a corpus with one seeded case per stage."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reliefgrid.llm.queries import BYTE_TOKENIZER, tokenizer_path
from reliefgrid.workspace import materialize
from tests.llm.corpus import documents, make_corpus_df, make_edge_case_rows, prose

BENCHMARK_QUESTION = prose(900, 25)
CLEAN_TEXTS = {
    doc_id: prose(doc_id, 120) + " end" + str(doc_id) for doc_id in range(60)
}


def with_metadata_columns(docs):
    n_chars = F.length("text").cast("bigint")
    return docs.withColumns(
        {"lang": F.lit("aa"), "source": F.lit("web"), "n_chars": n_chars}
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = [
        text + "\nKa mi sota lo." * (doc_id % 2) for doc_id, text in CLEAN_TEXTS.items()
    ]
    texts += [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[2] + " more",
        f"{prose(70)} {BENCHMARK_QUESTION}",
    ]
    # Deliberately corrupted text: all caps with excessive punctuation.
    texts += ["!! ".join(prose(seed).upper().split()) for seed in range(100, 120)]
    labels = [(doc_id, int(doc_id < 63)) for doc_id in range(len(texts)) if doc_id % 3]
    folder = tmp_path_factory.mktemp("corpus")
    for name, df in {
        "documents": with_metadata_columns(documents(spark, texts)),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
        ),
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_each_stage_and_retains_clean_documents(
    spark, tables, tmp_path
):
    result = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_dfs] == [63, 63, 61, 60, 60]
    input_dtypes = spark.read.parquet(f"{tables}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs[:-1])
    assert {row.doc_id: row.text for row in result} == CLEAN_TEXTS
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    for row in result:
        assert row.token_ids == tokenizer.encode(row.text).ids and row.decodes_exactly
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    docs = materialize(
        with_metadata_columns(make_corpus_df(spark, make_edge_case_rows()))
    )
    result = stage(spark, docs, tables)
    assert result.columns[: len(docs.columns)] == docs.columns
    num_duplicates = 5 if name == "minhash_near_dedup" else 0
    is_unchanged = "score = 'mine' AND kept = 'mine' AND _coded = 'mine'"
    assert (
        materialize(result).filter(is_unchanged).count()
        == len(make_edge_case_rows()) - num_duplicates
    )
    assert (
        stage(spark, with_metadata_columns(make_corpus_df(spark, [])), tables).collect()
        == []
    )
