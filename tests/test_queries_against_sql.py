"""Test that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from labelflow.queries import (
    deliveries,
    deliveries_sql,
    features_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    tracking,
    tracking_sql,
    validation,
    validation_sql,
)
from tests.support import assert_matches_sql

QUERIES_AND_SQL = {
    validation.validate_dataset: validation_sql.PROFILE_SQL,
    validation.text_length_stats: validation_sql.LENGTH_STATS_SQL,
    validation.text_length_histogram: validation_sql.LENGTH_HISTOGRAM_SQL,
    validation.label_distribution: validation_sql.LABEL_DISTRIBUTION_SQL,
    validation.duplicate_row_flags: validation_sql.DUPLICATE_FLAGS_SQL,
    validation.duplicate_text_groups: validation_sql.DUPLICATE_GROUPS_SQL,
    validation.quarantine_bad_rows: validation_sql.INVALID_ROWS_SQL,
    validation.anomaly_rows_sample: validation_sql.FIRST_INVALID_ROWS_SQL,
    validation.quality_profile_by_label: validation_sql.PROFILE_BY_LABEL_SQL,
    deliveries.dataset_fingerprints: deliveries_sql.FILE_FINGERPRINTS,
    preparation.clean_text_strict: preparation_sql.STRICTLY_CLEANED,
    preparation.clean_text_light: preparation_sql.LIGHTLY_CLEANED,
    preparation.dedup_keep_first: preparation_sql.DEDUPLICATED_ROWS,
    preparation.row_outcomes: preparation_sql.ROW_OUTCOMES,
    preparation.label_conflicts: preparation_sql.LABEL_CONFLICTS,
    preparation.cleaning_funnel: preparation_sql.FUNNEL,
    preparation.label_mapping: preparation_sql.LABEL_MAPPING,
    preparation.split_class_counts: preparation_sql.SPLIT_CLASS_COUNTS,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    tracking.run_test_metrics: tracking_sql.RUN_TEST_METRICS,
    tracking.classification_report: tracking_sql.CLASSIFICATION_REPORT,
    tracking.confusion_matrix: tracking_sql.CONFUSION_MATRIX,
    tracking.quality_gate: tracking_sql.QUALITY_GATE,
    tracking.run_leaderboard: tracking_sql.LEADERBOARD,
    tracking.register_passing_runs: tracking_sql.REGISTRY_WITH_PASSING_RUNS,
    tracking.resolve_model_versions: tracking_sql.RESOLVED_VERSIONS,
    tracking.promote_model_alias: tracking_sql.ALIASES_AFTER_PROMOTION,
    scoring.load_and_predict: scoring_sql.STAGED_PREDICTIONS,
    scoring.predict_with_cleaning: scoring_sql.PREDICTIONS_AFTER_CLEANING,
    scoring.class_decision_scores: scoring_sql.DECISION_SCORES,
    scoring.train_serve_skew: scoring_sql.CLEANING_SHIFT,
    scoring.evaluate_staged_model: scoring_sql.STAGED_LABEL_SCORES,
    scoring.compare_model_versions: scoring_sql.VERSION_COMPARISON,
    scoring.rescore_after_promotion: scoring_sql.RESCORED_PREDICTIONS,
    streams.stream_validate_statements: validation_sql.PROFILE_SQL,
    streams.stream_dedup_keep_first: preparation_sql.DEDUPLICATED_ROWS,
    streams.stream_term_stats: features_sql.NEW_TEXT_TERM_STATS,
    streams.stream_confusion_counts: tracking_sql.CONFUSION_COUNTS,
}


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, QUERIES_AND_SQL[query])
