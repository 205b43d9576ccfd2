"""Track job runs with their parameters, metrics and output locations."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, max_by, struct

from labelflow.cluster import files
from labelflow.cluster.session import create_small_df
from labelflow.errors import RunNotFoundError, SettingsError
from labelflow.settings import FAILED, FINISHED, RUNNING
from labelflow.sources.reports import read_json, write_json
from labelflow.sources.stored import AppendTable
from labelflow.sources.tables import SCHEMAS

_RECORD_SCHEMA = f"{SCHEMAS['runs']}, attempt string, params map<string, string>, metrics map<string, double>"


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


def _validate_run_id(run_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", run_id):
        raise SettingsError(
            f"a run id consists of letters, digits, '_' and '-', unlike {run_id!r}"
        )
    return run_id


@dataclass
class Run:
    """A single run attempt. Downstream jobs use its ``results`` and the outputs in ``folder``."""

    run_id: str
    attempt: str
    job: str
    folder: str
    model_name: str | None = None
    status: str = RUNNING
    start_time: str = field(default_factory=_utc_now_iso)
    end_time: str | None = None
    params: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    results: dict[str, Any] = field(default_factory=dict)


class RunLog:
    """A file-based run log, exposed as the runs, run_params and run_metrics tables.

    Each attempt writes to a new folder, and its log record is written last. A run resolves to its
    latest successful attempt, so a rerun replaces its outputs and metrics atomically, and an
    interrupted attempt leaves them unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._records = f"{root}/log"

    @contextmanager
    def start(self, job: str, run_id: str | None = None) -> Iterator[Run]:
        """Start a run. On exit, clean up its scratch space and write its log record."""
        run_id = _validate_run_id(run_id or uuid4().hex)
        attempt = files.make_timestamped_name()
        run = Run(run_id, attempt, job, self._folder(run_id, attempt))
        try:
            with files.scratch_scope():
                yield run
            run.status = FINISHED
        except BaseException as error:
            run.status, run.results = FAILED, {
                "error": f"{type(error).__name__}: {error}"
            }
            raise
        finally:
            run.end_time = _utc_now_iso()
            record = {
                name: value for name, value in asdict(run).items() if name != "folder"
            }
            write_json(self.spark, f"{self._records}/{run_id}.{attempt}.json", record)

    def find(self, run_id: str) -> Run | None:
        """Return the latest successful attempt of a run, if any."""
        file_names = files.list_names(
            self.spark, self._records, f"{_validate_run_id(run_id)}.*.json"
        )
        for file_name in reversed(file_names):
            record = read_json(self.spark, f"{self._records}/{file_name}")
            if record["status"] == FINISHED:
                return Run(**record, folder=self._folder(run_id, record["attempt"]))
        return None

    def require(self, job: str, run_id: str | None = None) -> Run:
        """Return a job's successful run by ID (default: latest), or raise ``RunNotFoundError``."""
        if run_id is None:
            finished_df = self.read("runs").filter(
                (col("job") == job) & (col("status") == FINISHED)
            )
            run_id = finished_df.agg(max_by("run_id", "end_time")).first()[0]
        run = self.find(run_id) if run_id else None
        if run is None or run.job != job:
            id_suffix = f" {run_id}" if run_id else ""
            raise RunNotFoundError(f"no finished {job} run{id_suffix} in {self.root}")
        return run

    def import_history(self, table: str, history_df: DataFrame) -> None:
        """Seed a log table with external records. Later calls for the same table are no-ops."""
        self._history(table).write(1, history_df)

    def read(self, table: str) -> DataFrame:
        """Read a log table as the union of imported history and logged runs."""
        columns_by_table = {
            "runs": ["job", "model_name", "status", "start_time", "end_time"],
            "run_params": [explode("params").alias("param_key", "param_value")],
            "run_metrics": [
                explode("metrics").alias("metric_key", "metric_value"),
                col("end_time").alias("logged_at"),
                lit(0).cast("long").alias("step"),
            ],
        }
        logged_df = self._standing_attempts().select("run_id", *columns_by_table[table])
        return self._history(table).read().unionByName(logged_df)

    def _folder(self, run_id: str, attempt: str) -> str:
        return f"{self.root}/runs/{run_id}/{attempt}"

    def _history(self, table: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/history/{table}", SCHEMAS[table])

    def _standing_attempts(self) -> DataFrame:
        if not files.exists(self.spark, self._records):
            return create_small_df(self.spark, [], _RECORD_SCHEMA)
        attempts_df = self.spark.read.json(
            self._records, _RECORD_SCHEMA, multiLine=True
        )
        effective_attempt = max_by(
            struct("*"), struct(col("status") == FINISHED, "attempt")
        )
        return (
            attempts_df.groupBy("run_id")
            .agg(effective_attempt.alias("record"))
            .select("record.*")
        )
