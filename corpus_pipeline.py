"""Corpus preprocessing: filter, remove boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, including
any extra ones, regardless of name. Every stage processes the full text, treats each row as a
document even if its id is null or duplicated, and returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.llm.bpe import BpeCodec
from reliefgrid.llm.decontamination import drop_contaminated
from reliefgrid.llm.line_dedup import LineIndex
from reliefgrid.llm.near_duplicates import NearDuplicateDetector
from reliefgrid.llm.quality import QualityClassifier
from reliefgrid.llm.queries import (
    BOILERPLATE_DOC_THRESHOLD,
    BYTE_TOKENIZER,
    QUALITY_THRESHOLD,
    tokenizer_path,
)
from reliefgrid.llm.tasks import text_of
from reliefgrid.operators.lookup import unique_column_name
from reliefgrid.sources.tables import Tables
from reliefgrid.workspace import (
    new_checkpoint_path,
    scratch_scope,
    repartition_across_cores,
    write_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labeled documents and drop the documents it rejects.

    Null text is scored as an empty string. If no document is labeled, there is no training data
    and the input is returned unchanged.
    """
    classifier = QualityClassifier.fit(
        docs, Tables(spark, sf_dir)["labels"], metadata=["n_chars"]
    )
    return (
        classifier.keep_good(repartition_across_cores(docs), QUALITY_THRESHOLD)
        if classifier.examples
        else docs
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    No rows are dropped, even if their text becomes empty. Null text stays null.
    """
    cleaned_df = LineIndex.build(docs).remove(docs, BOILERPLATE_DOC_THRESHOLD)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form a single cluster.
    """
    return NearDuplicateDetector().keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the text and add or overwrite ``token_ids``, ``n_tokens`` and ``decodes_exactly``.

    Null or empty text produces no token ids.
    """
    codec = BpeCodec.compile(docs, tokenizer_path(BYTE_TOKENIZER))
    encoded_col = unique_column_name(docs, "_coded")
    columns = {
        "token_ids": F.col(encoded_col)["token_ids"],
        "n_tokens": F.size(F.col(encoded_col)["token_ids"]).cast("bigint"),
        "decodes_exactly": F.col(encoded_col)["decoded"] == text_of("text"),
    }
    return (
        docs.withColumn(encoded_col, codec.round_trip("text"))
        .withColumns(columns)
        .drop(encoded_col)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's result is written to a new Parquet table under ``output`` (by default, a new
    checkpoint path) and read back as input to the next stage. A stage's scratch tables are
    deleted as soon as its result is written.
    """
    docs = Tables(spark, sf_dir)["documents"]
    output = output or new_checkpoint_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
