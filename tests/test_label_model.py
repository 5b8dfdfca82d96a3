"""Tests for the label classifier: held-out accuracy, reproducibility and model persistence."""

from __future__ import annotations

from collections import Counter

import pytest

from candlewick.plans import label_model
from candlewick.queries import signals, signals_sql
from candlewick.queries.reports import REPORT_START
from tests.comparison import collect_sorted_rows, run_sql
from tests.markets import day

EXAMPLE_SCHEMA = "note_id long, date date, sheet string, label string, rsi double, stochastic_oscillator double, adx double"


def split_examples(data_dir):
    notes = run_sql(data_dir, signals_sql.NOTES_WITH_INDICATORS).to_pylist()
    examples = [
        note for note in notes if note["label"] is not None and note["rsi"] is not None
    ]
    training = [row for row in examples if row["date"] < REPORT_START]
    return training, [row for row in examples if row["date"] >= REPORT_START]


def test_held_out_accuracy_beats_majority_class_baseline(spark, sample_dir):
    training, held_out = split_examples(sample_dir)
    counts = Counter((row["sheet"], row["label"]) for row in training)
    majority_labels = dict(reversed([pair for pair, _ in counts.most_common()]))
    baseline = sum(
        row["label"] == majority_labels[row["sheet"]] for row in held_out
    ) / len(held_out)

    predictions = collect_sorted_rows(signals.note_label_classifier(spark, sample_dir))
    assert (
        sum(label == predicted for _, label, predicted in predictions) / len(held_out)
        > baseline + 0.15
    )


def test_predicts_known_label_for_every_held_out_example(spark, awkward_dir):
    training, held_out = split_examples(awkward_dir)
    predictions = collect_sorted_rows(signals.note_label_classifier(spark, awkward_dir))
    assert sorted(row[:2] for row in predictions) == sorted(
        (row["note_id"], row["label"]) for row in held_out
    )
    assert {row[2] for row in predictions} <= {row["label"] for row in training}


def test_saved_model_scores_new_bars_without_label_leakage(spark, store):
    training = [
        (i, day(0), "", "low" if i < 40 else "high", float(i), None, None)
        for i in range(100)
    ]
    held_out = [
        (100, day(1), "", "low", 5.0, None, 7.0),
        (101, day(1), "new sheet", "unseen", 95.0, -300.0, None),
    ]
    examples_df = spark.createDataFrame(training + held_out, EXAMPLE_SCHEMA)

    for input_df in (
        examples_df,
        examples_df.orderBy("rsi", ascending=False).repartition(3),
    ):
        predictions_df = label_model.train_and_evaluate(
            store, input_df, held_out_from=day(1)
        )
        assert collect_sorted_rows(
            predictions_df.select("note_id", "predicted_label")
        ) == [(100, "low"), (101, "high")]
    assert collect_sorted_rows(store.classifier_scores.read().drop("model_path")) == [
        (100, 2, 0.5, 0.0)
    ]

    bars_df = spark.createDataFrame(held_out, EXAMPLE_SCHEMA).drop("label", "note_id")
    scored_df = label_model.predict_labels(label_model.load_model(store), bars_df)
    assert sorted(scored_df.select("rsi", "predicted_label").collect()) == [
        (5.0, "low"),
        (95.0, "high"),
    ]


def test_empty_training_set_saves_no_model(spark, store):
    examples_df = spark.createDataFrame(
        [(1, day(1), "dma", "buy", 50.0, 50.0, 50.0)], EXAMPLE_SCHEMA
    )
    assert label_model.train_and_evaluate(
        store, examples_df, held_out_from=day(0)
    ).isEmpty()
    with pytest.raises(LookupError):
        label_model.load_model(store)
