"""Queries that evaluate saved test predictions, read the run log and manage the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labelflow.cluster.sizing import stage
from labelflow.operators import evaluation, runs, versions
from labelflow.plans.promote import promote
from labelflow.queries import inputs
from labelflow.settings import RELEASE_ALIAS, QualityGate
from labelflow.sources.reports import write_json_lines
from labelflow.sources.tables import read_table

_RUN_KEYS = ["run_id"]


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = evaluation.get_distinct_outcomes(
        read_table(spark, data_dir, "run_predictions")
    )
    return evaluation.compute_confusion_counts(predictions_df, _RUN_KEYS)


def _load_gated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    log_tables = (read_table(spark, data_dir, name) for name in ("runs", "run_metrics"))
    return runs.apply_quality_gate(*log_tables, QualityGate())


def run_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, macro F1 and quality gate result from its saved predictions."""
    scores_df = evaluation.compute_overall_scores(
        _load_confusion_counts(spark, data_dir), _RUN_KEYS
    )
    return scores_df.withColumn("passed", evaluation.passes_quality_gate(QualityGate()))


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report per-label and average precision, recall, F1 and support by run. Also write JSONL."""
    scores_df = evaluation.compute_label_scores(
        _load_confusion_counts(spark, data_dir), _RUN_KEYS
    )
    staged_df = stage(scores_df, "label-scores").frame
    path = f"{inputs.make_output_folder(spark, out_dir)}/classification_reports.jsonl"
    write_json_lines(evaluation.build_nested_reports(staged_df, _RUN_KEYS), path)
    return evaluation.build_classification_report(staged_df, _RUN_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's full confusion matrix, as raw counts and normalized by true label."""
    counts_df = stage(_load_confusion_counts(spark, data_dir), "confusion-counts").frame
    return evaluation.build_confusion_matrix(counts_df, _RUN_KEYS)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's latest logged test metrics and quality gate result."""
    return _load_gated_runs(spark, data_dir).select(
        "run_id", *evaluation.TEST_METRICS, "passed"
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's finished training runs by test metrics and list their hyperparameters."""
    log_tables = (
        read_table(spark, data_dir, name)
        for name in ("runs", "run_params", "run_metrics")
    )
    return runs.build_leaderboard(*log_tables)


def register_passing_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register each finished, passing run once in a copy of the registry and return the copy."""
    registry = inputs.workspace(spark, out_dir, catalog=data_dir).registry
    existing_df = registry.versions().select(
        "name", "version", lit(False).alias("is_new")
    )
    registry.register_runs(
        runs.filter_finished_model_runs(_load_gated_runs(spark, data_dir)).filter(
            "passed"
        )
    )
    flagged_df = (
        registry.versions()
        .join(existing_df, ["name", "version"], "left")
        .fillna({"is_new": True})
    )
    return flagged_df.select("name", "version", "run_id", "current_stage", "is_new")


def resolve_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the latest, staging, production and champion versions of each model."""
    return versions.resolve_versions(
        read_table(spark, data_dir, "model_versions"), RELEASE_ALIAS
    )


def promote_model_alias(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Point 'champion' at each model's latest version and list all aliases before and after."""
    workspace = inputs.workspace(spark, out_dir, catalog=data_dir)
    before_df = workspace.registry.versions()
    promote(workspace, model_name=None)
    return versions.diff_aliases(before_df, workspace.registry.versions())
