"""Tests for the run log, the model registry and model loading."""

from datetime import timedelta

import pytest

from labelflow.cluster.session import run_concurrently
from labelflow.errors import ModelNotFoundError, RunNotFoundError, SettingsError
from labelflow.plans.promote import move_to_stage, promote
from labelflow.queries import scoring
from labelflow.settings import SERVED_MODEL_NAME
from labelflow.sources.workspace import Workspace
from tests.samples import MODEL, NOON, write_catalog
from tests.support import append_parquet_file, assert_rows, frame


@pytest.fixture
def workspace(spark, tmp_path):
    catalog = write_catalog(tmp_path / "catalog")
    extra_versions = [
        (SERVED_MODEL_NAME, 2, None, None, "Production", ["champion", "old"], NOON),
        (SERVED_MODEL_NAME, 10, "r10", "m-1", "None", [], NOON),
        ("other", 1, "r1", "m-gone", "Staging", ["champion"], NOON),
    ]
    append_parquet_file(catalog, "model_versions", extra_versions)
    return Workspace(spark, f"{tmp_path}/workspace", catalog)


def test_run_log_overwrites_metrics_on_retry_and_records_failures(workspace):
    log = workspace.log
    assert log.read("runs").isEmpty()
    for row_count in (1, 2):
        with log.start("job", "retried") as run:
            run.params["limit"], run.metrics["rows"] = 0.5, row_count
    with pytest.raises(KeyError), log.start("job", "broken"):
        raise KeyError("made up")

    expected_statuses = [("retried", "FINISHED"), ("broken", "FAILED")]
    assert_rows(log.read("runs").select("run_id", "status"), expected_statuses)
    assert_rows(log.read("run_params"), [("retried", "limit", "0.5")])
    assert_rows(
        log.read("run_metrics").drop("logged_at"), [("retried", "rows", 2.0, 0)]
    )
    assert log.require("job") == run
    for job, run_id in (("job", "broken"), ("other", "retried"), ("other", None)):
        with pytest.raises(RunNotFoundError):
            log.require(job, run_id)


def test_run_id_with_path_traversal_is_rejected(workspace):
    with pytest.raises(SettingsError):
        workspace.log.find("../elsewhere")


def test_register_runs_assigns_versions_in_order_and_is_idempotent(
    spark, workspace, any_size
):
    run_rows = [
        (f"n{n}", SERVED_MODEL_NAME, NOON - timedelta(days=n // 2)) for n in range(6)
    ]
    run_rows += [
        ("a", SERVED_MODEL_NAME, None),
        ("r9", SERVED_MODEL_NAME, NOON),
        ("b", "new", NOON),
    ]
    for _ in range(2):
        runs_df = frame(
            spark, run_rows, "run_id string, model_name string, end_time timestamp"
        )
        workspace.registry.register_runs(runs_df)
    new_versions = zip(["n4", "n5", "n2", "n3", "n0", "n1", "a"], range(11, 18))
    expected = [(None, 2), ("r9", 9), ("r10", 10), ("r1", 1), ("b", 1), *new_versions]
    assert_rows(workspace.registry.versions().select("run_id", "version"), expected)


def test_concurrent_registrations_get_different_versions(spark, workspace):
    registry = workspace.registry
    jobs = [
        lambda run_id=run_id: registry.register("new", run_id, "m-1")
        for run_id in "abc"
    ]
    assert sorted(run_concurrently(spark, jobs)) == [1, 2, 3]


def test_promotion_reassigns_only_target_alias_of_target_model(workspace):
    for _ in range(2):
        assert promote(workspace, SERVED_MODEL_NAME, "champion").params["version"] == 10
    expected = [(1, ["champion"]), (2, ["old"]), (9, []), (10, ["champion"])]
    assert_rows(workspace.registry.versions().select("version", "aliases"), expected)
    assert workspace.load_version(alias="champion").version == 10
    with pytest.raises(ModelNotFoundError, match="'nameless' has no version"):
        promote(workspace, "nameless")


def test_stage_transition_changes_loaded_version(workspace):
    assert workspace.load_version().version == 9
    move_to_stage(workspace)
    assert workspace.load_version().version == 10


@pytest.mark.parametrize(
    ("wanted", "message"),
    [
        ({"stage": "Archived"}, "has no version in 'Archived'"),
        ({"alias": "shadow"}, "has no version as 'shadow'"),
        ({"stage": "Production"}, "version 2 of .* has no stored model"),
        ({"name": "other"}, "m-gone is not stored"),
    ],
)
def test_loading_missing_model_raises_descriptive_error(workspace, wanted, message):
    with pytest.raises(ModelNotFoundError, match=message):
        workspace.load_version(**wanted)


def test_rescoring_is_idempotent(spark, workspace):
    append_parquet_file(workspace.catalog, "new_texts", [(1, "worry"), (2, None)])
    expected = [
        (1, 10, "Anxiety", 9, "Anxiety", False),
        (2, 10, "Normal", 9, "Normal", False),
    ]
    for _ in range(2):
        rescored_df = scoring.rescore_after_promotion(
            spark, workspace.catalog, workspace.root
        )
        assert_rows(rescored_df, expected)


def test_rescoring_when_staging_version_is_already_latest(spark, workspace):
    append_parquet_file(workspace.catalog, "new_texts", [(1, "worry")])
    move_to_stage(workspace)
    rescored_df = scoring.rescore_after_promotion(
        spark, workspace.catalog, workspace.root
    )
    assert_rows(rescored_df, [(1, 10, "Anxiety", 10, "Anxiety", False)])


@pytest.mark.parametrize("stored", [0, 1])
def test_comparing_versions_without_staging_model(spark, tmp_path, stored):
    append_parquet_file(tmp_path, "models", [MODEL.values()] * stored)
    append_parquet_file(tmp_path, "model_terms", [])
    append_parquet_file(tmp_path, "sentiment_lexicon", [])
    append_parquet_file(
        tmp_path, "statements", [(1, "one", "Normal"), (2, "two", "Normal")]
    )
    versions = [(1, "r", "m-1", "None"), (2, "s", None, "Staging")]
    append_parquet_file(
        tmp_path,
        "model_versions",
        [(SERVED_MODEL_NAME, *row, [], NOON) for row in versions],
    )
    comparison_df = scoring.compare_model_versions(spark, str(tmp_path))
    assert_rows(comparison_df, [(1, "None", 2, 1.0, 1.0, None)] * stored)
