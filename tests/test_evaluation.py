"""Test classification metrics, the quality gate and the leaderboard on synthetic runs."""

import math
from datetime import timedelta

from labelflow.operators import evaluation, runs
from labelflow.settings import TRAINING_JOB, QualityGate
from labelflow.sources.tables import SCHEMAS
from tests.samples import NOON
from tests.support import assert_rows, frame

COUNTS_SCHEMA = "true_label string, predicted_label string, row_count bigint"
# 'b' is never predicted and 'c' is never the true label.
IMBALANCED_COUNTS = [("a", "a", 3), ("a", "c", 1), ("b", "a", 2)]


def test_overall_scores_match_known_report(spark):
    # True positive, actual and predicted counts for seven classes with known accuracy and macro F1.
    true_positives = [588, 350, 2119, 3030, 82, 212, 1428]
    actual_counts = [722, 500, 3017, 3197, 179, 457, 2127]
    predicted_counts = [738, 416, 3032, 3434, 97, 328, 2154]
    false_negatives = [
        k for k in range(7) for _ in range(actual_counts[k] - true_positives[k])
    ]
    false_positives = [
        k for k in range(7) for _ in range(predicted_counts[k] - true_positives[k])
    ]
    misclassified = list(
        zip(
            false_negatives,
            false_positives[len(false_positives) // 2 :] + false_positives,
        )
    )
    cells = [(str(k), str(k), true_positives[k]) for k in range(7)] + [
        (str(a), str(b), 1) for a, b in misclassified
    ]
    scores_df = evaluation.compute_overall_scores(frame(spark, cells, COUNTS_SCHEMA))
    assert_rows(scores_df, [(10199, 0.7656633003235611, 0.7122338150368354)])


def test_report_treats_undefined_metrics_as_zero(spark):
    scores_df = evaluation.compute_label_scores(
        frame(spark, IMBALANCED_COUNTS, COUNTS_SCHEMA)
    )
    expected = [
        (False, "a", 0.6, 0.75, 2 / 3, 4),
        (False, "b", 0.0, 0.0, 0.0, 2),
        (False, "c", 0.0, 0.0, 0.0, 0),
        (True, "macro avg", 0.2, 0.25, 2 / 9, 6),
        (True, "weighted avg", 0.4, 0.5, 4 / 9, 6),
    ]
    assert_rows(evaluation.build_classification_report(scores_df), expected)
    report = evaluation.build_nested_reports(scores_df).first()
    assert (report.accuracy, report.labels["a"]["recall"]) == (0.5, 0.75)


def test_confusion_matrix_has_all_cells(spark):
    cells = sorted(
        evaluation.build_confusion_matrix(
            frame(spark, IMBALANCED_COUNTS, COUNTS_SCHEMA)
        ).collect()
    )
    assert [cell.row_count for cell in cells] == [3, 0, 1, 2, 0, 0, 0, 0, 0]
    assert [round(cell.row_share, 6) for cell in cells] == [
        0.75,
        0,
        0.25,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_scores_at_threshold_pass_quality_gate(spark):
    cells = [cell for a, b in ("ab", "bc", "ca") for cell in ((a, a, 7), (a, b, 3))]
    scores_df = evaluation.compute_overall_scores(frame(spark, cells, COUNTS_SCHEMA))
    assert scores_df.select(
        "*", evaluation.passes_quality_gate(QualityGate())
    ).first() == (30, 0.7, 0.7, True)


def make_training_runs_df(spark, run_names):
    end_time = NOON + timedelta(seconds=1.5)
    rows = [
        (run_id, TRAINING_JOB, name, "FINISHED", NOON, end_time)
        for run_id, name in run_names.items()
    ]
    return frame(spark, rows, SCHEMAS["runs"])


def test_quality_gate_uses_latest_metric_values(spark):
    later = NOON + timedelta(hours=1)
    f1_history = {
        "at-gate": [(0.7, NOON, 0)],
        "just-under": [(0.6999, NOON, 0)],
        "higher-step": [(0.9, NOON, 1), (0.1, later, 0)],
        "nan-last": [(0.9, NOON, 0), (math.nan, later, 0)],
        "nan-tied": [(0.8, NOON, 0), (math.nan, NOON, 0)],
        "unread": [],
    }
    metrics = [
        (run_id, "test_accuracy", 0.7, NOON, 0) for run_id in [*f1_history, "unknown"]
    ]
    metrics += [
        (run_id, "test_macro_f1", *r)
        for run_id, rows in f1_history.items()
        for r in rows
    ]
    runs_df = make_training_runs_df(spark, dict.fromkeys(f1_history, "m"))
    result_df = runs.apply_quality_gate(
        runs_df, frame(spark, metrics, SCHEMAS["run_metrics"]), QualityGate()
    )
    passed = [True, False, True, False, True, False]
    expected = zip(f1_history, [0.7, 0.6999, 0.9, None, 0.8, None], passed)
    assert_rows(result_df.select("run_id", "test_macro_f1", "passed"), expected)


def test_leaderboard_ranks_within_each_model(spark, any_size):
    run_names = {f"r{n:02}": "hot" if n < 20 else f"rare{n}" for n in range(23)}
    metrics = [
        (run_id, key, n // 2 / 100, NOON, 0)
        for n, run_id in enumerate(run_names)
        for key in evaluation.TEST_METRICS
    ]
    leaderboard_df = runs.build_leaderboard(
        make_training_runs_df(spark, run_names),
        frame(
            spark,
            [("r18", "C", "0.5"), ("r19", "c", "other key")],
            SCHEMAS["run_params"],
        ),
        frame(spark, metrics, SCHEMAS["run_metrics"]),
    )
    ranks = [19 - n // 2 * 2 + n % 2 for n in range(20)] + [1, 1, 1]
    expected = [
        (r, rank, "0.5" if r == "r18" else None, 1.5)
        for r, rank in zip(run_names, ranks)
    ]
    assert_rows(
        leaderboard_df.select("run_id", "rank", "c", "duration_seconds"), expected
    )
