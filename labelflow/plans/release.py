"""The end-to-end release pipeline, from labelled data to the released model's predictions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from labelflow.plans.predict import predict_texts
from labelflow.plans.preprocess import preprocess
from labelflow.plans.promote import promote
from labelflow.plans.train import Training, train
from labelflow.plans.validate import validate
from labelflow.settings import ReleaseSettings
from labelflow.sources.run_log import Run
from labelflow.sources.workspace import Workspace


@dataclass(frozen=True)
class Release:
    """The run of each stage. ``promotion`` is None if the model failed the quality gate."""

    validation: Run
    preprocessing: Run
    training: Training
    promotion: Run | None
    prediction: Run

    @property
    def released(self) -> bool:
        """Whether the new model was promoted and used for the predictions."""
        return self.promotion is not None


def release(
    workspace: Workspace,
    release_id: str,
    labelled_path: str,
    lexicon_path: str,
    texts_path: str,
    settings: ReleaseSettings = ReleaseSettings(),
) -> Release:
    """Validate, preprocess, train, promote and score.

    A 'Failed' validation is recorded but does not stop the pipeline. If the model fails the quality
    gate, the registry is unchanged and the staging model scores the texts. Rerunning with the same
    arguments skips completed stages, so new data requires a new ``release_id``.
    """
    release_key = repr((release_id, labelled_path, lexicon_path, texts_path, settings))

    def run_once(stage: str, job: Callable[..., Run]) -> Run:
        run_id = sha256(f"{stage} {release_key}".encode()).hexdigest()[:32]
        return workspace.log.find(run_id) or job(run_id=run_id)

    def train_model(run_id: str) -> Run:
        options = {"model_name": name, "gate": settings.gate, "run_id": run_id}
        return train(
            workspace, lexicon_path, preprocessing.run_id, settings.training, **options
        ).run

    name = settings.model_name
    alias = None
    promotion = None
    validation = run_once(
        "validate", partial(validate, workspace, labelled_path, settings.rules)
    )
    preprocessing = run_once(
        "preprocess",
        partial(preprocess, workspace, labelled_path, settings.preprocessing),
    )
    training = Training(run_once("train", train_model))
    if training.version is not None:
        alias = settings.alias
        promotion = run_once(
            "promote",
            partial(promote, workspace, name, alias, version=training.version),
        )
    prediction = run_once(
        "predict", partial(predict_texts, workspace, texts_path, name, alias=alias)
    )
    return Release(validation, preprocessing, training, promotion, prediction)
