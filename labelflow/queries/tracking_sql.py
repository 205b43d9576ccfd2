"""DuckDB SQL equivalents of the evaluation, run log and model registry queries."""

# CTEs that compute `label_scores` from `outcomes` (run_id, true_label, predicted_label).
LABEL_SCORES_CTES = """
run_labels AS (
    SELECT run_id, true_label AS label FROM outcomes
    UNION SELECT run_id, predicted_label FROM outcomes
),
label_scores AS (
    SELECT run_id, label,
        count(*) FILTER (true_label = label) AS support,
        count(*) FILTER (predicted_label = label) AS predicted,
        count(*) FILTER (true_label = label AND predicted_label = label) AS correct,
        coalesce(correct / nullif(predicted, 0), 0) AS precision,
        coalesce(correct / nullif(support, 0), 0) AS recall,
        2 * correct / (support + predicted) AS f1
    FROM run_labels JOIN outcomes USING (run_id) GROUP BY run_id, label
)"""

_SAVED_OUTCOMES_CTES = f"""
outcomes AS (
    SELECT DISTINCT * FROM run_predictions
    WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL
), {LABEL_SCORES_CTES}"""

RUN_TEST_METRICS = f"""
WITH {_SAVED_OUTCOMES_CTES}
SELECT run_id, sum(support)::BIGINT AS test_rows, sum(correct) / sum(support) AS test_accuracy,
    avg(f1) AS test_macro_f1, test_accuracy >= 0.7 AND round(test_macro_f1, 14) >= 0.7 AS passed
FROM label_scores GROUP BY run_id"""

CLASSIFICATION_REPORT = f"""
WITH {_SAVED_OUTCOMES_CTES}
SELECT run_id, false AS is_average, label AS entry, precision, recall, f1, support FROM label_scores
UNION ALL
SELECT run_id, true, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM label_scores GROUP BY run_id
UNION ALL
SELECT run_id, true, 'weighted avg', weighted_avg(precision, support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM label_scores GROUP BY run_id"""

CONFUSION_COUNTS = f"""
WITH {_SAVED_OUTCOMES_CTES}
SELECT run_id, true_label, predicted_label, count(*) AS row_count, run_accuracy
FROM (
    SELECT *,
        avg((true_label = predicted_label)::INTEGER) OVER (PARTITION BY run_id) AS run_accuracy
    FROM outcomes
) GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH {_SAVED_OUTCOMES_CTES},
axis AS (
    SELECT run_id, label, (row_number() OVER (PARTITION BY run_id ORDER BY label) - 1)::INTEGER
    FROM run_labels
)
SELECT run_id, true_label, predicted_label, true_index, predicted_index, count(row_no) AS row_count,
    row_count / (sum(count(row_no)) OVER (PARTITION BY run_id, true_label) + 1e-9) AS row_share
FROM axis AS down(run_id, true_label, true_index)
JOIN axis AS across(run_id, predicted_label, predicted_index) USING (run_id)
LEFT JOIN outcomes USING (run_id, true_label, predicted_label)
GROUP BY run_id, true_label, predicted_label, true_index, predicted_index"""

_QUALITY_GATE_CTES = """
latest AS (
    -- NaN is told by its spelling, as DuckDB can miss it in Parquet files whose statistics omit it.
    SELECT run_id, metric_key,
        CASE WHEN metric_value::VARCHAR NOT LIKE '%nan' THEN metric_value END AS reading
    FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, reading DESC NULLS LAST
    ) = 1
),
gated AS (
    SELECT runs.*,
        max(reading) FILTER (metric_key = 'test_accuracy') AS test_accuracy,
        max(reading) FILTER (metric_key = 'test_macro_f1') AS test_macro_f1,
        count(*) FILTER (metric_key IN ('test_accuracy', 'test_macro_f1') AND reading >= 0.7) = 2
            AS passed
    FROM runs LEFT JOIN latest USING (run_id)
    WHERE job = 'model_training_evaluation' GROUP BY ALL
)"""

QUALITY_GATE = f"WITH {_QUALITY_GATE_CTES} SELECT run_id, test_accuracy, test_macro_f1, passed FROM gated"

LEADERBOARD = f"""
WITH {_QUALITY_GATE_CTES},
settings AS (
    PIVOT run_params
    ON param_key IN ('C', 'analyzer', 'ngram_range', 'max_features', 'sentiment_weight')
    USING max(param_value) GROUP BY run_id
)
SELECT run_id, model_name,
    row_number() OVER (
        PARTITION BY model_name ORDER BY test_macro_f1 DESC, test_accuracy DESC, run_id
    ) AS rank,
    test_accuracy, test_macro_f1, "C" AS c, analyzer, ngram_range, max_features, sentiment_weight,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds
FROM gated LEFT JOIN settings USING (run_id)
WHERE status = 'FINISHED' AND model_name IS NOT NULL
    AND test_accuracy IS NOT NULL AND test_macro_f1 IS NOT NULL"""

REGISTRY_WITH_PASSING_RUNS = f"""
WITH {_QUALITY_GATE_CTES},
highest AS (SELECT name AS model_name, max(version) AS version FROM model_versions GROUP BY name)
SELECT name, version, run_id, current_stage, false AS is_new FROM model_versions
UNION ALL
SELECT model_name,
    coalesce(version, 0)
        + row_number() OVER (PARTITION BY model_name ORDER BY end_time NULLS LAST, run_id),
    run_id, 'None', true
FROM gated ANTI JOIN model_versions USING (run_id) LEFT JOIN highest USING (model_name)
WHERE passed AND status = 'FINISHED' AND model_name IS NOT NULL"""

RESOLVED_VERSIONS = """
SELECT name, count(*) AS version_count, max(version) AS newest_version,
    first(run_id ORDER BY version DESC) AS newest_run_id,
    max(version) FILTER (current_stage = 'Staging') AS staging_version,
    max(version) FILTER (current_stage = 'Production') AS production_version,
    max(version) FILTER (list_contains(aliases, 'champion')) AS champion_version,
    coalesce(staging_version = newest_version, false) AS staging_is_newest
FROM model_versions GROUP BY name"""

ALIASES_AFTER_PROMOTION = """
WITH earlier AS (
    SELECT name, alias, max(version) AS previous_version
    FROM (SELECT name, unnest(aliases) AS alias, version FROM model_versions) GROUP BY ALL
),
later AS (
    SELECT name, 'champion' AS alias, max(version) AS version FROM model_versions GROUP BY name
    UNION ALL
    FROM earlier WHERE alias <> 'champion'
)
FROM later LEFT JOIN earlier USING (name, alias)"""
