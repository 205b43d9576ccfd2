"""Queries that score texts with stored models and evaluate those models on labelled data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, when

from labelflow.cluster.session import run_concurrently
from labelflow.cluster.sizing import stage
from labelflow.functions.common import utc_date
from labelflow.operators import evaluation, model_checks, scoring
from labelflow.operators.catalog import ModelCatalog
from labelflow.operators.drift import compute_input_drift
from labelflow.operators.requests import (
    REQUEST_TEXT_KEYS,
    parse_requests,
    explode_texts,
)
from labelflow.plans.predict import (
    TEXT_KEYS,
    PredictionTable,
    predict_texts,
    predict_with_saved_models,
    read_predictions,
)
from labelflow.plans.promote import promote
from labelflow.queries import inputs
from labelflow.settings import (
    RELEASE_ALIAS,
    SERVED_MODEL_NAME,
    SERVED_STAGE,
    ValidationRules,
)
from labelflow.sources.models import load_model, save_model
from labelflow.sources.tables import read_table

TRAINING_PERIOD = "training"


def load_and_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the batch scoring job with the staged model and return each text with its prediction."""
    workspace = inputs.workspace(spark, out_dir, catalog=data_dir)
    return read_predictions(
        spark, predict_texts(workspace, inputs.new_texts_path(data_dir))
    )


def predict_with_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply training-time cleaning to the new texts and score them with the staged model."""
    model = inputs.staged_model(spark, data_dir)
    return scoring.predict_cleaned(
        inputs.new_texts(spark, data_dir), TEXT_KEYS, model
    ).drop("text")


def class_decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class decision scores and ranks for each new text to show prediction margins."""
    model = inputs.staged_model(spark, data_dir)
    return scoring.compute_decision_scores(
        inputs.new_texts(spark, data_dir), TEXT_KEYS, model
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the staged model's predictions change because serving skips text cleaning."""
    model = inputs.staged_model(spark, data_dir)
    return model_checks.cleaning_shift(
        inputs.load_statements(spark, data_dir), inputs.ROW_KEYS, model
    )


def evaluate_staged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the staged model's per-label precision, recall and F1 on the prepared dataset."""
    load_tasks = [
        partial(loader, spark, data_dir)
        for loader in (inputs.staged_model, inputs.prepared)
    ]
    model, prepared = run_concurrently(spark, load_tasks)
    predictions_df = model_checks.outcomes(prepared.rows, inputs.ROW_KEYS, model)
    return evaluation.compute_label_scores(
        evaluation.compute_confusion_counts(predictions_df)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every version of the served model with the staged one on the prepared dataset."""
    versions_df = read_table(spark, data_dir, "model_versions").filter(
        col("name") == SERVED_MODEL_NAME
    )
    staged_version = when(col("current_stage") == SERVED_STAGE, col("version"))
    baseline_id = versions_df.agg(max_by("model_id", staged_version)).first()[0]
    prepared, lexicon = inputs.load_prepared_with_lexicon(spark, data_dir)
    models_df = read_table(spark, data_dir, "models").join(
        versions_df, "model_id", "left_semi"
    )
    catalog = ModelCatalog(
        models_df, read_table(spark, data_dir, "model_terms"), lexicon
    )
    scores_df = model_checks.compare_models(
        prepared.rows, inputs.ROW_KEYS, catalog, baseline_id
    )
    return versions_df.join(scores_df, "model_id").select(
        "version",
        "current_stage",
        col("test_rows").alias("row_count"),
        col("test_accuracy").alias("accuracy"),
        col("test_macro_f1").alias("macro_f1"),
        "changed_rows",
    )


def rescore_after_promotion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the staged model's predictions, then promote the latest version and rescore."""
    workspace = inputs.workspace(spark, out_dir, catalog=data_dir)
    table = PredictionTable(spark, f"{workspace.root}/predictions")
    table.start_from(inputs.new_texts(spark, data_dir), workspace.load_version())
    promote(workspace, SERVED_MODEL_NAME)
    table.rescore(workspace.load_version(alias=RELEASE_ALIAS))
    return table.read().drop("text")


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the texts of each distinct scoring request, or mark the request as rejected."""
    parsed_df = parse_requests(read_table(spark, data_dir, "score_requests"))
    return parsed_df.select("request_id", "endpoint", "accepted", "texts")


def predict_from_model_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each stored model to its own folder and score the new texts with every export."""
    workspace = inputs.workspace(spark, out_dir)
    export_dir = inputs.make_output_folder(spark, out_dir)
    model_ids = (
        read_table(spark, data_dir, "models").select("model_id").toLocalIterator()
    )

    def export_model(index: int, model_id: str) -> str:
        save_model(
            load_model(spark, data_dir, model_id), model_id, f"{export_dir}/{index}"
        )
        return f"{export_dir}/{index}"

    model_dirs = (
        export_model(index, model_id) for index, (model_id,) in enumerate(model_ids)
    )
    run = predict_with_saved_models(
        workspace, inputs.new_texts_path(data_dir), model_dirs
    )
    return read_predictions(spark, run)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five features contributing to the staged model's prediction per new text."""
    model = inputs.staged_model(spark, data_dir)
    return scoring.explain(inputs.new_texts(spark, data_dir), TEXT_KEYS, model)


def serving_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the staged model's input drift per UTC day, relative to the prepared dataset."""
    requests_df = parse_requests(read_table(spark, data_dir, "score_requests"))
    requests_df = requests_df.withColumn(
        "period", utc_date(col("received_at")).cast("string")
    )
    load_tasks = [
        partial(loader, spark, data_dir)
        for loader in (inputs.staged_model, inputs.prepared)
    ]
    model, prepared, serving_texts = run_concurrently(
        spark,
        [*load_tasks, partial(stage, explode_texts(requests_df, "period"), "served")],
    )
    training_df = prepared.rows.select("row_id", lit(TRAINING_PERIOD), lit(0), "text")
    texts_df = serving_texts.frame.union(training_df)
    return compute_input_drift(
        texts_df, REQUEST_TEXT_KEYS, model, TRAINING_PERIOD, ValidationRules()
    )
