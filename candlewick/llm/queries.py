"""Predefined full-table corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, size

from candlewick.llm.decontamination import find_contamination
from candlewick.llm.exact_dedup import find_exact_duplicates
from candlewick.llm.jaccard import find_near_duplicates
from candlewick.llm.language import fit_language_model, identify_languages
from candlewick.llm.line_templates import drop_recurring_lines
from candlewick.llm.packing import chunk_documents, pack_chunks
from candlewick.llm.personal_data import PII_TYPES, find_pii, fit_tagger
from candlewick.llm.quality import QualityModel, fit_quality_model, score_quality
from candlewick.llm.token_files import read_token_files, write_token_files
from candlewick.llm.tokens import Encoder, get_tokenizer_path
from candlewick.runtime import new_scratch_path

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096

# Vocabulary file and end-of-document id, for packed sequences and for token files.
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
FILE_VOCABULARY = "byte_bpe_50k.json"
FILE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the ids of the matching items."""
    report = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(hit_words) AS BIGINT) AS n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("segments").alias("n_segments"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding a fifth of the labels out of training for evaluation."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document chunk a position in a 4096-token training sequence."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack the given documents, replacing each chunk's token ids with a checksum."""
    encoder = Encoder(
        docs.sparkSession,
        get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
        PACKING_END_ID,
    )
    chunks = chunk_documents(docs, encoder, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of the regex matches, plus a list of all spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_pii(docs, fit_tagger(docs))
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.found_by != 'tagger')")
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "CAST(size(filter(spans, span -> span.found_by != 'pattern')) AS BIGINT) AS n_tagged",
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write compressed token files to the shared scratch directory, then read them back and summarise each document."""
    output_dir = new_scratch_path(spark)
    encoder = Encoder(
        spark, get_tokenizer_path(FILE_VOCABULARY, tokenizer_dir), FILE_END_ID
    )
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, encoder)
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
