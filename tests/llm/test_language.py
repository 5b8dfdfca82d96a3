"""Test language identification: held-out accuracy, code switching and edge cases. The toy languages are synthetic."""

import zlib

import pytest
from pyspark.sql.functions import lit

from candlewick.llm import queries
from candlewick.llm.language import fit_language_model, identify_languages
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df, prose

SYLLABLES = {
    "hill": "ka ro mi tu sel van",
    "lake": "zé ouf bri anç elle mi",
    "snow": "пра во ли ст ка ро",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (prose(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    rows += [(None, "hill"), ("123", "digits"), (prose(0, 50, "qq xx"), None), rows[0]]
    return corpora.with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=60)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = collect_by_id(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    )
    predictions = collect_by_id(queries.language_id(spark, sample_dir))
    assert {doc_id: row[0] for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert all(0 <= row[2] <= 1 for row in predictions.values())
    correct = [
        row[1] == labels[doc_id][0] for doc_id, row in predictions.items() if row[0]
    ]
    assert sum(correct) / len(correct) >= 0.97


def test_segments_code_switched_text_and_reports_dominant_language(spark, model):
    parts = [("hill", 20), ("snow", 10), ("lake", 70)]
    text = " -- ".join(
        prose(99, count, SYLLABLES[lang]).upper() for lang, count in parts
    )
    lang, score, segments = collect_by_id(
        identify_languages(make_documents_df(spark, [text]), model)
    )[0]
    assert (lang, segments) == (
        "lake",
        [(0, 20, "hill"), (20, 30, "snow"), (30, 100, "lake")],
    )
    assert score == pytest.approx(0.7, abs=0.02)


def test_transitions_resolve_ambiguous_word_from_context(spark, model):
    docs_df = make_documents_df(
        spark, ["karo tusel mi vanka selro", "zéouf briel mi ançzé ellebri"]
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    assert (predictions[0][2], predictions[1][2]) == (
        [(0, 5, "hill")],
        [(0, 5, "lake")],
    )


def test_training_does_not_depend_on_partitioning(labelled, model):
    retrained_model = fit_language_model(labelled.repartition(5), steps=60)
    assert model.languages == retrained_model.languages == sorted(SYLLABLES)
    assert (model.weights["features"] == retrained_model.weights["features"]).all()


def test_edge_cases_and_empty_input(spark, model):
    rows = identify_languages(corpora.make_edge_case_df(spark), model).collect()
    assert len(rows) == len(corpora.EDGE_CASE_ROWS)
    assert sorted(tuple(row) for row in rows if row.lang == "und") == [
        (doc_id, "und", 0.0, []) for doc_id in (1, 2, 3)
    ]
    assert [(row.lang, row.segments[-1].end) for row in rows if row.doc_id == 4] == [
        ("hill", 60_000)
    ]
    assert (
        identify_languages(make_documents_df(spark, ["12 + 3 🙂"]), model).first().lang
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, ["some words"]).withColumn("lang", lit(None))
    assert collect_by_id(identify_languages(docs_df, fit_language_model(docs_df))) == {
        0: ("und", 0.0, [])
    }
