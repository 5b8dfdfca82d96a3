"""Quality classifier tests: gradients, held-out accuracy, full-text scoring and edge cases. Junk text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import quality, queries
from candlewick.llm.learning import draw_stratified_sample
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df, prose

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    return prose(seed, words).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [*((prose if seed % 2 else junk)(seed, 80) for seed in range(40)), None]
    )
    labels = [
        *((seed, seed % 2) for seed in range(40)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
        (40, 0),
    ]
    labels = corpora.with_conflicting_columns(
        spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    return quality.fit_quality_model(
        corpora.with_conflicting_columns(docs_df), labels, steps=60
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = collect_by_id(
        queries.read_table(spark, sample_dir, "labels").select("doc_id", "quality")
    )
    actual = collect_by_id(queries.quality_classifier(spark, sample_dir))
    assert actual.keys() == corpora.read_sample_texts(sample_dir).keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    for label in (0, 1):
        correct = [
            actual[doc_id][2] == label
            for doc_id in labels
            if actual[doc_id][0] and labels[doc_id] == (label,)
        ]
        assert sum(correct) / len(correct) >= 0.9


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in quality.init_weights(rng).items()
    }
    chunks = rng.integers(257, size=(6, quality.CHUNK_BYTES))
    targets = np.array([0, 1, 1])
    loss, gradients = quality.compute_loss_and_gradients(weights, chunks, targets)
    for name, value in weights.items():
        perturbation = 1e-7 * rng.normal(size=value.shape)
        loss_delta = (
            quality.compute_loss_and_gradients(
                weights | {name: value + perturbation}, chunks, targets
            )[0]
            - loss
        )
        assert loss_delta == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        )


def test_score_covers_full_text_and_is_independent_of_batch(model):
    clean_text = prose(100, 2_000)
    texts = [
        clean_text,
        clean_text + junk(101, 20_000),
        clean_text[:-3] + "$$$",
        "tiny",
    ]
    scores = model.scores(pa.array(texts))
    assert scores[0] > 0.9 > 0.1 > scores[1] and scores[2] < scores[0]
    assert [model.scores(pa.array([text]))[0] for text in texts] == pytest.approx(
        scores, rel=1e-4
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = corpora.with_conflicting_columns(
        make_documents_df(spark, [*corpora.EDGE_CASE_ROWS, (9, junk(0, 50))])
    )
    rows = quality.score_quality(docs_df, model).collect()
    assert len(rows) == len(corpora.EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert dict(rows)[1] == pytest.approx(dict(rows)[2])
    filtered_df = quality.drop_low_quality(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        row.doc_id for row in rows if row.score >= 0.3
    ]
    assert dict(rows)[4] >= 0.3 > dict(rows)[9]
    assert quality.score_quality(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    model = quality.fit_quality_model(
        make_documents_df(spark, ["one", "two"]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert model.scores(pa.array(["", "anything"])) == pytest.approx(expected)


def test_stratified_sample_respects_limits_and_keeps_minority_class(spark):
    df = spark.range(9_000).selectExpr(
        "if(id % 3 = 1, 'copy', concat('text ', id)) AS text", "id < 3 AS label"
    )
    sample = draw_stratified_sample(df, max_rows=100, max_bytes=10_000)
    assert sample.totals == {True: 3, False: 5_999}
    assert len({tuple(row) for row in sample.rows}) == len(sample.rows) == 53
    assert (
        sum(
            len(row.text)
            for row in draw_stratified_sample(df, max_rows=100, max_bytes=200).rows
        )
        <= 200
    )
