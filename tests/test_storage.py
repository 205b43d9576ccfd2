"""Tests for stored tables, reports and scratch storage."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from labelflow.cluster import files, sizing
from labelflow.cluster.session import run_concurrently, unless_set
from labelflow.errors import SettingsError
from labelflow.plans.validate import write_unknown_labels
from labelflow.settings import ValidationRules
from labelflow.sources import reports, stored
from labelflow.sources.stored import AppendTable, UpsertTable, make_sum_merger
from tests.support import assert_rows, frame

SCHEMA = "key string, n bigint"


def test_part_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = frame(spark, [("a", 1)], SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            1, df.repartition(2).withColumn("key", raise_error("made-up failure"))
        )
    assert table.read().isEmpty()
    assert [table.write(part_id, df) for part_id in (1, 1, 2)] == [True, False, True]
    assert_rows(table.read(), [("a", 1), ("a", 1)])


def test_upserts_are_merged_and_compacted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, make_sum_merger("key"))
    for part_id in range(1, 10):
        table.write(
            part_id, frame(spark, [("all", part_id), (str(part_id % 2), 1)], SCHEMA)
        )
    assert_rows(table.read(), [("all", 45), ("0", 4), ("1", 5)])
    assert_rows(table.read(up_to=3), [("all", 6), ("0", 1), ("1", 2)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_compaction_limits_input_paths_after_many_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = frame(spark, [("a", 0)], SCHEMA)
    for part_id in range(1, 201):
        table.write(part_id, df.withColumn("n", lit(part_id)))
    assert not table.write(1, df)
    assert_rows(table.read(), [("a", part_id) for part_id in range(1, 201)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 4
    assert (
        table.read(up_to=200 - stored.GRACE_WRITES).count() == 200 - stored.GRACE_WRITES
    )
    assert len(list(tmp_path.iterdir())) < stored.GRACE_WRITES + 8


def test_compaction_skips_full_parts_and_deletes_only_own_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FULL_PART_BYTES", 10_000)
    monkeypatch.setattr(stored, "GRACE_WRITES", 0)
    previous_table, table = (
        AppendTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    for part_id in range(1, 9):
        (previous_table if part_id <= 4 else table).write(
            part_id, spark.range(9000 if part_id == 2 else 1)
        )
    assert [int(name) for name in files.list_names(spark, str(tmp_path))] == [
        1,
        2,
        3,
        4,
        8,
    ]
    assert {int(Path(path).parent.name) for path in table.read().inputFiles()} == {
        1,
        2,
        8,
    }
    assert table.read().count() == 9007


def test_publish_discards_temp_output_on_write_conflict(spark, tmp_path):
    def write_with_conflict(temp_dir):
        files.write_bytes(spark, f"{temp_dir}/slow", b"")
        files.write_bytes(spark, f"{tmp_path}/target/fast", b"")

    assert not files.publish_atomically(
        spark, f"{tmp_path}/target", write_with_conflict
    )
    assert files.list_names(spark, str(tmp_path)) == ["target"]
    assert files.list_names(spark, f"{tmp_path}/target") == ["fast"]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    reports.write_json(spark, f"{tmp_path}/report.json", {"é": 1})
    with pytest.raises(FileExistsError):
        reports.write_json(spark, f"{tmp_path}/report.json", {})
    assert reports.read_json(spark, f"{tmp_path}/report.json") == {"é": 1}


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    staged = sizing.stage(
        frame(spark, [("abc", 1), (None, 2)], SCHEMA), "rows", total=F.sum("n")
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged.frame.inputFiles()
    )
    assert (staged.rows, staged.figures) == (2, {"total": 3})


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    def stage_file():
        (uri,) = sizing.stage(
            frame(spark, [("a", 1)], SCHEMA), "rows"
        ).frame.inputFiles()
        return Path(urlparse(uri).path)

    unscoped_file = stage_file()
    with files.scratch_scope():
        (scoped_file,) = run_concurrently(spark, [stage_file])
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(files, "_SHARED_FOLDER_SETTING", "not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SettingsError, match="all executors share"):
        files.scratch_path(spark, "rows")


def test_broadcast_rejects_table_over_threshold(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    assert (
        sizing.measure_size(frame(spark, [("a", 1)], SCHEMA)).shared.value.num_rows == 1
    )
    with pytest.raises(ValueError, match="too large to broadcast"):
        assert sizing.measure_size(frame(spark, [("a" * 1000, 1)], SCHEMA)).shared


def test_broadcast_threshold_is_configurable(spark):
    table = sizing.measure_size(frame(spark, [("a", 1)], SCHEMA))
    with unless_set(spark, {sizing.BROADCAST_SETTING: "10"}):
        assert not table.fits_broadcast
    assert table.fits_broadcast
