"""Persistent registry of model versions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from labelflow.cluster.files import scratch_scope
from labelflow.cluster.session import create_small_df
from labelflow.errors import ModelNotFoundError, SettingsError
from labelflow.operators import versions
from labelflow.sources.stored import SnapshotTable
from labelflow.sources.tables import SCHEMAS, read_table


class ModelRegistry:
    """A ``model_versions`` table, optionally seeded from a catalog that is never modified.

    Each update is applied to the latest snapshot and committed atomically, so concurrent jobs
    cannot assign the same version number.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: str | None = None):
        initial_df = read_table(spark, catalog, "model_versions") if catalog else None
        self._table = SnapshotTable(spark, path, SCHEMAS["model_versions"], initial_df)

    def versions(self) -> DataFrame:
        """Return the current snapshot of all model versions."""
        return self._table.read()

    def highest(
        self, name: str, condition: Column | None = None, description: str = ""
    ) -> Row:
        """Return a model's highest matching version. ``description`` names the filter in errors."""
        matching_df = self.versions().filter(col("name") == name)
        if condition is not None:
            matching_df = matching_df.filter(condition)
        version_row = matching_df.orderBy(desc("version")).first()
        if version_row is None:
            raise ModelNotFoundError(
                f"the model {name!r} has no version {description}".rstrip()
            )
        return version_row

    def register_runs(self, runs_df: DataFrame) -> None:
        """Assign each unregistered run the next version number for its ``model_name``."""
        self._change(versions.with_new_versions, runs_df)

    def register(self, name: str, run_id: str, model_id: str) -> int:
        """Register a run's model and return its version. Each run can register only one model."""
        run = {"model_name": name, "run_id": run_id, "model_id": model_id}
        schema = "model_name string, run_id string, model_id string, end_time timestamp"
        self.register_runs(create_small_df(self._table.spark, [run], schema))
        version_row = self.version_of(run_id)
        if (version_row.name, version_row.model_id) != (name, model_id):
            raise SettingsError(
                f"the run {run_id} is registered with {version_row.model_id}"
            )
        return version_row.version

    def version_of(self, run_id: str) -> Row | None:
        """Return the model version registered for a run, if any."""
        return (
            self.versions()
            .filter(col("run_id") == run_id)
            .orderBy(desc("version"))
            .first()
        )

    def point_alias_at_newest(self, alias: str) -> None:
        """Create or reassign an alias so it points to the latest version of each model."""
        self._change(versions.with_alias_on_newest, alias)

    def set_alias(self, name: str, version: int, alias: str) -> None:
        """Create or reassign an alias so it points to the given model version."""
        self._change(versions.with_alias, name, version, alias)

    def set_stage(self, name: str, version: int, stage: str) -> None:
        """Transition a model version to the given stage."""
        self._change(versions.with_stage, name, version, stage)

    def _change(self, transform: Callable[..., DataFrame], *args: object) -> None:
        with scratch_scope():
            self._table.update(lambda current_df: transform(current_df, *args))
