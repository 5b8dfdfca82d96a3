"""Tests that each corpus pipeline stage is applied to the output. All documents are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, prose

BENCHMARK_ITEM = prose(500, 30)
CLEAN_DOCUMENTS = {doc_id: prose(doc_id, 150) for doc_id in range(30)}
LOW_QUALITY_DOCUMENTS = {
    doc_id: prose(doc_id, 150).upper().replace(" ", "$$ ") for doc_id in range(30, 50)
}
INJECTED_DOCUMENTS = {
    50: CLEAN_DOCUMENTS[0].capitalize(),
    51: CLEAN_DOCUMENTS[1] + " tail",
    52: f"{prose(52, 80)} {BENCHMARK_ITEM} {prose(53, 80)}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS | INJECTED_DOCUMENTS
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(45), "quality": [1] * 30 + [0] * 15}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_drops_low_quality_duplicate_and_contaminated_documents_before_packing(
    spark, folder
):
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in packed_rows) == [*range(1, 30), 50]
    assert len({row.sequence_id for row in packed_rows}) == -(
        -sum(row.length for row in packed_rows) // 4096
    )


def test_failed_run_resumes_from_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def make_stages(first, second):
        return [
            ("first", lambda _, df, __: df.filter(first)),
            ("second", lambda _, df, __: df.filter(second)),
        ]

    failing_predicate = "assert_true(doc_id < 0, 'stopped by the test') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages("doc_id < 10", failing_predicate)
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages(failing_predicate, "doc_id > 7")
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    ) == [8, 9]
    with pytest.raises(ValueError, match="another folder"):
        corpus_pipeline.run(spark, f"{folder}/other", str(tmp_path))


def test_each_stage_handles_edge_cases_and_empty_input(spark, folder):
    docs_df = corpora.make_edge_case_df(spark)
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, folder)
        assert 4 in {row.doc_id for row in result_df.collect()}
        assert (
            result_df.columns == docs_df.columns
            or stage is corpus_pipeline.pack_sequences
        )
        assert stage(spark, make_documents_df(spark, []), folder).collect() == []
