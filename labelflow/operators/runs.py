"""Quality gate checks and ranking for training runs in the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnan, struct, unix_micros, when

from labelflow.cluster.ordering import with_rank
from labelflow.cluster.sizing import stage
from labelflow.operators.evaluation import TEST_METRICS, passes_quality_gate
from labelflow.settings import FINISHED, TRAINING_JOB, QualityGate

# Maps leaderboard column names to the parameter keys logged by a training run.
_LEADERBOARD_PARAMS = {
    "c": "C",
    "analyzer": "analyzer",
    "ngram_range": "ngram_range",
    "max_features": "max_features",
    "sentiment_weight": "sentiment_weight",
}


def get_latest_test_metrics(run_metrics_df: DataFrame) -> DataFrame:
    """Return the latest value of both test metrics per run; null if missing or NaN.

    The latest value is chosen by highest step, then latest timestamp, then highest value.
    """
    key = col("metric_key")
    value = col("metric_value")
    metric_record = struct(
        "step", "logged_at", when(~isnan(value), value).alias("value")
    )
    latest_values = [
        F.max(when(key == name, metric_record))["value"].alias(name)
        for name in TEST_METRICS
    ]
    return (
        run_metrics_df.filter(key.isin(*TEST_METRICS))
        .groupBy("run_id")
        .agg(*latest_values)
    )


def _with_test_metrics(runs_df: DataFrame, run_metrics_df: DataFrame) -> DataFrame:
    training_runs_df = runs_df.filter(col("job") == TRAINING_JOB)
    return training_runs_df.join(
        get_latest_test_metrics(run_metrics_df), "run_id", "left"
    )


def apply_quality_gate(
    runs_df: DataFrame, run_metrics_df: DataFrame, gate: QualityGate
) -> DataFrame:
    """Return every training run with its test metrics and a quality gate ``passed`` flag."""
    return _with_test_metrics(runs_df, run_metrics_df).withColumn(
        "passed", passes_quality_gate(gate)
    )


def filter_finished_model_runs(runs_df: DataFrame) -> DataFrame:
    """Return the finished runs that have a model name."""
    return runs_df.filter((col("status") == FINISHED) & col("model_name").isNotNull())


def _duration_seconds() -> Column:
    return (unix_micros("end_time") - unix_micros("start_time")) / 1e6


def build_leaderboard(
    runs_df: DataFrame, run_params_df: DataFrame, run_metrics_df: DataFrame
) -> DataFrame:
    """Rank each model's finished, evaluated runs by macro F1, then accuracy, with parameters."""
    key = col("param_key")
    pivoted_params_df = (
        run_params_df.filter(key.isin(*_LEADERBOARD_PARAMS.values()))
        .groupBy("run_id")
        .agg(
            *(
                F.max(when(key == param_key, col("param_value"))).alias(col_name)
                for col_name, param_key in _LEADERBOARD_PARAMS.items()
            )
        )
    )
    entries_df = (
        filter_finished_model_runs(_with_test_metrics(runs_df, run_metrics_df))
        .dropna(subset=list(TEST_METRICS))
        .join(pivoted_params_df, "run_id", "left")
        .withColumn("duration_seconds", _duration_seconds())
    )
    detail_cols = [*TEST_METRICS, *_LEADERBOARD_PARAMS, "duration_seconds"]
    staged = stage(
        entries_df.select("run_id", "model_name", *detail_cols), "leaderboard"
    )
    sort_order = [desc("test_macro_f1"), desc("test_accuracy"), "run_id"]
    ranked_df = with_rank(staged, sort_order, "rank", by=["model_name"])
    return ranked_df.select("run_id", "model_name", "rank", *detail_cols)
