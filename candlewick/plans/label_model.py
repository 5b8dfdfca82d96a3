"""A classifier that predicts analysts' chart labels from indicator values, instead of using fixed thresholds."""

from __future__ import annotations

import datetime as dt
import logging
import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from candlewick.functions.formulas import with_columns, aggregate_by
from candlewick.runtime import checkpoint, run_in_parallel
from candlewick.sources.store import TableStore

# These indicators range from 0 to 100, so they are comparable across symbols.
FEATURES = ("rsi", "stochastic_oscillator", "adx")

# The labels are noisy; a shallow tree with a minimum leaf size avoids overfitting.
TREE_DEPTH = 4
MIN_LEAF_SHARE = 0.01

_MIN_TASKS = 8
_EXAMPLES_PER_TASK = 1_000_000

_log = logging.getLogger(__name__)


def train_and_evaluate(
    store: TableStore, examples: DataFrame, held_out_from: dt.date
) -> DataFrame:
    """Train on examples dated before ``held_out_from`` and return the held-out examples with a ``predicted_label``.

    ``examples`` must contain ``note_id``, ``date``, ``sheet``, ``label`` and the features. The model is saved in the
    store, and its path, held-out accuracy and baseline are written to ``store.classifier_scores``. If the training set
    is empty, no model is trained and an empty DataFrame is returned.
    """
    is_held_out = (col("date") >= held_out_from).alias("held_out")
    examples = checkpoint(
        examples.select("note_id", "sheet", "label", *FEATURES, is_held_out)
    )
    train_df = examples.filter("NOT held_out")
    train_count = train_df.count()
    if train_count == 0:
        return with_columns(train_df, predicted_label="label")

    # Deterministic partitioning and ordering make the tree reproducible for the same examples.
    num_partitions = max(math.ceil(train_count / _EXAMPLES_PER_TASK), _MIN_TASKS)
    partitioned_df = train_df.repartition(
        num_partitions, "note_id"
    ).sortWithinPartitions("note_id")
    model = _build_pipeline().fit(_with_features(partitioned_df))
    predictions = predict_labels(model, examples)

    path = f"{store.root}/label_models/{uuid.uuid4().hex}"
    scores = _evaluate_predictions(predictions).withColumn("model_path", lit(path))
    _, scores = run_in_parallel(
        store.spark, [lambda: model.save(path), lambda: checkpoint(scores)]
    )
    store.classifier_scores.replace(scores)
    _log.info("label model: %s", scores.first().asDict())
    return predictions.filter("held_out")


def load_model(store: TableStore) -> PipelineModel:
    """Load the model most recently saved by ``train_and_evaluate``."""
    latest_scores = store.classifier_scores.read().first()
    if latest_scores is None:
        raise LookupError(f"no label model has been trained in {store.root}")
    return PipelineModel.load(latest_scores.model_path)


def predict_labels(model: PipelineModel, bars: DataFrame) -> DataFrame:
    """Add ``predicted_label`` to rows with ``sheet`` and the feature columns, any of which may be null."""
    labels = lit(list(model.stages[0].labelsArray[0]))
    scored = model.transform(_with_features(bars))
    return scored.select(
        *bars.columns, labels[col("prediction").cast("int")].alias("predicted_label")
    )


def _with_features(df: DataFrame) -> DataFrame:
    # Clip to 0-100, since inconsistent bars can produce out-of-range values. Impute nulls with the midpoint.
    feature_exprs = {
        f"{name}_level": f"least(greatest(coalesce({name}, 50), 0), 100)"
        for name in FEATURES
    }
    # Add a prefix because OneHotEncoder rejects empty category names.
    return with_columns(df, **feature_exprs, chart="concat('sheet ', sheet)")


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=["label", "chart"],
                outputCols=["label_no", "sheet_no"],
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCol="sheet_no", outputCol="sheet_flags"),
            VectorAssembler(
                inputCols=["sheet_flags", *(f"{name}_level" for name in FEATURES)],
                outputCol="features",
            ),
            DecisionTreeClassifier(
                labelCol="label_no",
                maxDepth=TREE_DEPTH,
                minWeightFractionPerNode=MIN_LEAF_SHARE,
                seed=0,
            ),
        ]
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute held-out accuracy for the model and for a baseline that predicts each sheet's majority training label."""
    label_counts = aggregate_by(
        predictions,
        ["sheet", "label"],
        trained="count_if(NOT held_out)",
        tested="count_if(held_out)",
        hits="count_if(held_out AND predicted_label = label)",
    )
    sheet_counts = aggregate_by(
        label_counts,
        ["sheet"],
        baseline_hits="min_by(tested, if(trained > 0, struct(-trained, label), NULL))",
        **{name: f"sum({name})" for name in ("trained", "tested", "hits")},
    )
    return aggregate_by(
        sheet_counts,
        [],
        training_examples="sum(trained)",
        held_out_examples="sum(tested)",
        accuracy="try_divide(sum(hits), sum(tested))",
        baseline="try_divide(coalesce(sum(baseline_hits), 0), sum(tested))",
    )
