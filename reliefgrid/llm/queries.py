"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Each
query returns one row per input row, with digests in place of long outputs. Models exclude one fold
of the documents from training, marked ``held_out``, so that it can be used for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.llm.bpe import BpeCodec
from reliefgrid.llm.decontamination import find_contamination
from reliefgrid.llm.embedding_dedup import deduplicate_embeddings
from reliefgrid.llm.language_id import LanguageIdentifier
from reliefgrid.llm.language_model import score_documents
from reliefgrid.llm.line_dedup import LineIndex
from reliefgrid.llm.near_duplicates import NearDuplicateDetector
from reliefgrid.llm.quality import QualityClassifier
from reliefgrid.llm.tasks import with_struct_fields
from reliefgrid.llm.token_files import TokenFiles
from reliefgrid.llm.toxicity import ToxicityModel
from reliefgrid.sources.tables import Tables
from reliefgrid.workspace import new_checkpoint_path, repartition_across_cores

QUALITY_THRESHOLD = 0.7
BOILERPLATE_DOC_THRESHOLD = 10
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained on a 75% split of the labels."""
    tables = Tables(spark, folder)
    held_out = _in_fold(2, 4)
    docs = tables["documents"]
    labels = tables["labels"].filter(~held_out)
    scored = QualityClassifier.fit(docs, labels, metadata=["n_chars"]).score(
        repartition_across_cores(docs)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    tables = Tables(spark, folder)
    return find_contamination(
        repartition_across_cores(tables["documents"]), tables["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Grade each document from 0 (clean) to 3, training on a 75% split of the toxicity flags."""
    tables = Tables(spark, folder)
    held_out = _in_fold(2, 4)
    docs = tables["documents"]
    labels = tables["labels"].filter(~held_out)
    model = ToxicityModel.fit(docs, labels, grade="toxic", split_flags_into=3)
    scored = model.score(repartition_across_cores(docs)).withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id", "expected_severity", "toxic_probability", "grade", "toxic", "held_out"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag one per cluster as ``kept``."""
    clustered = NearDuplicateDetector().classify(
        repartition_across_cores(Tables(spark, folder)["documents"])
    )
    return clustered.select("doc_id", "class_id", "class_size", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on an 80% split."""
    docs = repartition_across_cores(Tables(spark, folder)["documents"])
    scores = score_documents(docs, ~_in_fold(1, 5))
    scores = scores.withColumn("trained_on", ~F.col("trained_on"))
    return scores.withColumnRenamed("trained_on", "held_out")


def token_file_checksums(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and checksum each document's token ids."""
    docs = Tables(spark, folder)["documents"]
    output = output or new_checkpoint_path(spark, "tokens")
    files = TokenFiles.write(docs, output, tokenizer_path(WORD_TOKENIZER), end_id=1)
    stored = files.documents(as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and hash each document's remaining text."""
    docs = repartition_across_cores(Tables(spark, folder)["documents"])
    cleaned = LineIndex.build(docs).split_off(docs, BOILERPLATE_DOC_THRESHOLD)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = repartition_across_cores(Tables(spark, folder)["documents"])
    held_out = _in_fold(2, 4)
    predicted = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with byte-level BPE, decode it again, and hash both results."""
    docs = repartition_across_cores(Tables(spark, folder)["documents"])
    codec = BpeCodec.compile(docs, tokenizer_path(BYTE_TOKENIZER))
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return with_struct_fields(docs, codec.round_trip("text")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.98, and flag one to keep per cluster."""
    vectors = Tables(spark, folder)["embeddings"]
    return deduplicate_embeddings(vectors, threshold=0.98, group="label")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
