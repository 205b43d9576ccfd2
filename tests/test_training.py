"""Tests for training, comparing and releasing classifiers, evaluated on held-out data."""

import math
from collections import Counter
from pathlib import Path

import pytest
from labelflow.operators.scoring import predict
from labelflow.plans.predict import read_predictions
from labelflow.plans.release import release
from labelflow.settings import (
    SERVED_MODEL_NAME,
    QualityGate,
    ReleaseSettings,
    TrainingSettings,
)
from labelflow.sources.registry import ModelRegistry
from labelflow.sources.workspace import Workspace
from tests import samples, support
from tests.support import assert_rows


def compute_accuracy_and_macro_f1(rows):
    correct = Counter(row.label for row in rows if row.label == row.prediction)
    totals = Counter(label for row in rows for label in (row.label, row.prediction))
    return correct.total() / len(rows), sum(
        2 * correct[k] / totals[k] for k in totals
    ) / len(totals)


def compute_majority_baseline(data_dir):
    label_counts = Counter(
        row["status"] for row in support.read_rows(data_dir, "statements")
    )
    return max(label_counts.values()) / label_counts.total()


@pytest.fixture
def project(spark, tmp_path):
    """Return a workspace and the remaining `release` arguments, using synthetic statements."""
    catalog = samples.write_catalog(tmp_path / "tables")
    support.append_parquet_file(
        catalog, "statements", samples.generate_separable_statements()
    )
    support.append_parquet_file(
        catalog, "new_texts", [(1, "Panic and FEAR"), (2, "exam rush"), (3, "lunch")]
    )
    table_names = "statements", "sentiment_lexicon", "new_texts"
    paths = [f"{catalog}/{name}.parquet" for name in table_names]
    return Workspace(spark, f"{tmp_path}/workspace", catalog), "march", *paths


def test_interrupted_release_resumes_and_registers_once(spark, project, monkeypatch):
    workspace = project[0]
    original_register = ModelRegistry.register

    def register_then_fail(*args):
        original_register(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ModelRegistry, "register", register_then_fail)
        release(*project)
    result = release(*project)

    assert result.released and release(*project) == result
    attempt_counts = [
        len(list(run_dir.iterdir()))
        for run_dir in Path(workspace.root, "runs").iterdir()
    ]
    assert sorted(attempt_counts) == [1, 1, 1, 2]
    versions_df = workspace.registry.versions().select("name", "version", "aliases")
    assert_rows(
        versions_df, [(SERVED_MODEL_NAME, 9, []), (SERVED_MODEL_NAME, 10, ["champion"])]
    )
    assert workspace.load_version(alias="champion").model_id == result.training.model_id
    assert Path(result.training.run.folder, "classification_report.json").exists()
    predictions_df = read_predictions(spark, result.prediction).drop("text")
    assert_rows(
        predictions_df, [(1, 10, "Anxiety"), (2, 10, "Stress"), (3, 10, "Normal")]
    )


def test_model_failing_quality_gate_is_saved_but_not_released(spark, project):
    workspace = project[0]
    result = release(*project, ReleaseSettings(gate=QualityGate(min_accuracy=1.1)))
    assert not result.released
    assert_rows(workspace.registry.versions().select("version", "aliases"), [(9, [])])
    assert workspace.load_model(result.training.model_id).labels == [
        "Anxiety",
        "Normal",
        "Stress",
    ]
    for row in read_predictions(spark, result.prediction).collect():
        assert (row.version, row.prediction) == (
            9,
            samples.predict_with_sample_model(row.text),
        )
