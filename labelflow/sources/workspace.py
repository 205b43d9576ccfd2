"""Shared storage for job runs, models and the model registry."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.functions import array_contains, col

from labelflow.cluster import files
from labelflow.errors import ModelNotFoundError
from labelflow.operators.classifier import Classifier
from labelflow.settings import SERVED_MODEL_NAME, SERVED_STAGE
from labelflow.sources.models import load_model, get_single_model_id
from labelflow.sources.registry import ModelRegistry
from labelflow.sources.run_log import RunLog


@dataclass(frozen=True)
class ModelVersion:
    """A registered version with its loaded model."""

    name: str
    version: int
    model_id: str
    model: Classifier


class Workspace:
    """A shared folder that jobs use to exchange artifacts.

    ``catalog`` is an optional read-only folder of tables containing external models and versions.
    The workspace's registry is initialised as a copy of the catalog's.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None):
        self.spark = spark
        self.root = root
        self.catalog = catalog
        self.log = RunLog(spark, root)

    @cached_property
    def registry(self) -> ModelRegistry:
        """The workspace's model registry."""
        return ModelRegistry(self.spark, f"{self.root}/registry", self.catalog)

    def model_folder(self, model_id: str) -> str:
        """Return the storage path for a model trained in this workspace."""
        return f"{self.root}/models/{model_id}"

    def load_model(self, model_id: str) -> Classifier:
        """Load a model from the workspace, falling back to the catalog."""
        folder = self.model_folder(model_id)
        if self.catalog and not files.exists(self.spark, folder):
            folder = self.catalog
        return load_model(self.spark, folder, model_id)

    def load_saved(self, id_or_path: str) -> tuple[str, Classifier]:
        """Return ``(model_id, model)``, bypassing the registry. A value with a '/' is a path."""
        if "/" not in id_or_path:
            return id_or_path, self.load_model(id_or_path)
        model_id = get_single_model_id(self.spark, id_or_path)
        return model_id, load_model(self.spark, id_or_path, model_id)

    def load_version(
        self,
        name: str = SERVED_MODEL_NAME,
        stage: str = SERVED_STAGE,
        alias: str | None = None,
    ) -> ModelVersion:
        """Load the latest model version with ``alias`` if given, otherwise in ``stage``."""
        if alias is None:
            entry = self.registry.highest(
                name, col("current_stage") == stage, f"in {stage!r}"
            )
        else:
            entry = self.registry.highest(
                name, array_contains("aliases", alias), f"as {alias!r}"
            )
        if entry.model_id is None:
            raise ModelNotFoundError(
                f"version {entry.version} of {name!r} has no stored model"
            )
        return ModelVersion(
            name, entry.version, entry.model_id, self.load_model(entry.model_id)
        )
