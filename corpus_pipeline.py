"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. The four filter stages preserve all input columns, regardless of their names. Null text is
treated as empty, and text is never truncated. From the second stage on, ``doc_id`` is a unique key: rows with a null
ID are dropped, and rows that share an ID are deduplicated. Empty input produces empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from candlewick.llm import queries
from candlewick.llm.decontamination import drop_contaminated
from candlewick.llm.exact_dedup import drop_exact_duplicates
from candlewick.llm.jaccard import drop_near_duplicates
from candlewick.llm.quality import drop_low_quality
from candlewick.runtime import new_scratch_path
from candlewick.sources.filesystem import Folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining documents to a position in a training sequence."""
    _limit_arrow_batch_size(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read.

    Outputs go to ``work_dir``, which defaults to a new path in the shared scratch directory. Each completed stage
    writes a ``<stage_name>.done`` marker pointing to its output, so an interrupted run resumes after the last
    completed stage when given the same directory.
    """
    output_dir = Folder(spark, work_dir or new_scratch_path(spark))
    if not output_dir.exists("input"):
        output_dir.publish_text("input", sf_dir)
    if (recorded_input_dir := output_dir.read_text("input")) != sf_dir:
        raise ValueError(
            f"{output_dir.path} holds the results for {recorded_input_dir}; choose another folder"
        )
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if not output_dir.exists(f"{stage_name}.done"):
            attempt_dir = f"{stage_name}-{uuid.uuid4().hex}"
            stage_fn(spark, docs, sf_dir).write.parquet(
                f"{output_dir.path}/{attempt_dir}"
            )
            output_dir.publish_text(f"{stage_name}.done", attempt_dir)
        docs = spark.read.parquet(
            f"{output_dir.path}/{output_dir.read_text(f'{stage_name}.done')}"
        )
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held in off-heap memory, which is scarce when stages run back to back.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
