"""Model promotion jobs: assign an alias to a model version, or transition it to a stage."""

from __future__ import annotations

from pyspark.sql.functions import col

from labelflow.errors import SettingsError
from labelflow.settings import (
    PROMOTION_JOB,
    RELEASE_ALIAS,
    SERVED_MODEL_NAME,
    SERVED_STAGE,
    STAGES,
)
from labelflow.sources.run_log import Run
from labelflow.sources.workspace import Workspace


def promote(
    workspace: Workspace,
    model_name: str | None = SERVED_MODEL_NAME,
    alias: str = RELEASE_ALIAS,
    *,
    version: int | None = None,
    run_id: str | None = None,
) -> Run:
    """Assign an alias to a model version, by default the latest.

    If ``model_name`` is None, the alias is assigned to the latest version of every model.
    Raises :class:`~labelflow.errors.ModelNotFoundError` if the version does not exist.
    """
    with workspace.log.start(PROMOTION_JOB, run_id) as run:
        run.model_name, run.params["alias"] = model_name, alias
        if model_name is None:
            workspace.registry.point_alias_at_newest(alias)
        else:
            run.params["version"] = _require_version(workspace, model_name, version)
            workspace.registry.set_alias(model_name, run.params["version"], alias)
    return run


def move_to_stage(
    workspace: Workspace,
    model_name: str = SERVED_MODEL_NAME,
    stage: str = SERVED_STAGE,
    *,
    version: int | None = None,
    run_id: str | None = None,
) -> Run:
    """Transition a model version, by default the latest, to the stage it will be loaded from."""
    if stage not in STAGES:
        raise SettingsError(f"stage must be one of {', '.join(STAGES)}")
    with workspace.log.start(PROMOTION_JOB, run_id) as run:
        run.model_name = model_name
        run.params.update(
            stage=stage, version=_require_version(workspace, model_name, version)
        )
        workspace.registry.set_stage(model_name, run.params["version"], stage)
    return run


def _require_version(workspace: Workspace, model_name: str, version: int | None) -> int:
    if version is None:
        return workspace.registry.highest(model_name).version
    return workspace.registry.highest(
        model_name, col("version") == version, str(version)
    ).version
