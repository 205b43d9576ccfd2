"""The batch scoring job, and a predictions table kept in sync with the released model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from labelflow.cluster.session import create_small_df
from labelflow.cluster.sizing import repartition_small_scan
from labelflow.operators import scoring
from labelflow.operators.classifier import Classifier
from labelflow.operators.columns import as_text_frame
from labelflow.settings import PREDICTION_JOB, SERVED_MODEL_NAME, SERVED_STAGE
from labelflow.sources.run_log import Run
from labelflow.sources.stored import SnapshotTable
from labelflow.sources.tables import SCHEMAS
from labelflow.sources.workspace import ModelVersion, Workspace

TEXT_KEYS = ("text_id",)

_PREDICTIONS_SCHEMA = "text_id bigint, text string, version bigint, prediction string"
_MODEL_PREDICTIONS_SCHEMA = "model_id string, text_id bigint, prediction string"


def _score(texts: DataFrame, model: Classifier, clean: bool) -> DataFrame:
    return (scoring.predict_cleaned if clean else scoring.predict)(
        texts, TEXT_KEYS, model
    )


def _predict(
    texts: DataFrame, model_version: ModelVersion, clean: bool = False
) -> DataFrame:
    versioned = texts.withColumn("version", lit(model_version.version).cast("long"))
    return _score(versioned, model_version.model, clean)


def predict_texts(
    workspace: Workspace,
    path: str,
    model_name: str = SERVED_MODEL_NAME,
    stage: str = SERVED_STAGE,
    *,
    alias: str | None = None,
    clean: bool = False,
    run_id: str | None = None,
) -> Run:
    """Score the Parquet table of ``text_id`` and text at ``path`` with a registered model.

    The model is resolved by ``alias`` if given, otherwise by stage. Texts are scored as is unless
    ``clean`` is set, which applies the same cleaning used for the training data.
    """
    with workspace.log.start(PREDICTION_JOB, run_id) as run:
        run.model_name = model_name
        model_version = workspace.load_version(model_name, stage, alias)
        run.params.update(input_path=path, version=model_version.version, clean=clean)
        texts = as_text_frame(
            repartition_small_scan(workspace.spark.read.parquet(path)), TEXT_KEYS
        )
        predictions = _predict(texts, model_version, clean)
        predictions.write.parquet(f"{run.folder}/predictions.parquet")
        run.results["schema"] = predictions.schema.toDDL()
    return run


def predict_with_saved_models(
    workspace: Workspace,
    path: str,
    models: Iterable[str],
    *,
    clean: bool = False,
    run_id: str | None = None,
) -> Run:
    """Score the texts at ``path`` with each model, given by ID or folder, bypassing the registry.

    The output has ``model_id``, ``text_id`` and ``prediction``. Models are loaded and applied
    sequentially, each with its own saved lexicon.
    """
    spark = workspace.spark
    schema = StructType.fromDDL(_MODEL_PREDICTIONS_SCHEMA)
    with workspace.log.start(PREDICTION_JOB, run_id) as run:
        run.params.update(input_path=path, clean=clean)
        run.results["schema"], output_path = (
            _MODEL_PREDICTIONS_SCHEMA,
            f"{run.folder}/predictions.parquet",
        )
        texts = as_text_frame(
            repartition_small_scan(spark.read.parquet(path)), TEXT_KEYS
        )
        create_small_df(spark, [], schema).write.parquet(output_path)
        for model_id, model in map(workspace.load_saved, models):
            predictions = _score(texts, model, clean).withColumn(
                "model_id", lit(model_id)
            )
            predictions.to(schema).write.parquet(output_path, mode="append")
    return run


def predict_text_list(
    spark: SparkSession, texts: Sequence[str], model: Classifier, clean: bool = False
) -> list[str]:
    """Return predictions for a small in-memory list of texts, in input order."""
    records = [{"text_id": text_id, "text": text} for text_id, text in enumerate(texts)]
    predictions = _score(
        create_small_df(spark, records, SCHEMAS["new_texts"]), model, clean
    )
    return [row.prediction for row in sorted(predictions.collect())]


def read_predictions(spark: SparkSession, run: Run) -> DataFrame:
    """Read a scoring run's ``prediction`` for each text, with the model version or ID."""
    return spark.read.schema(run.results["schema"]).parquet(
        f"{run.folder}/predictions.parquet"
    )


class PredictionTable:
    """A table storing the current and previous prediction for each ``text_id``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_PREDICTIONS_SCHEMA}, previous_version bigint, previous_prediction string"
        self._table = SnapshotTable(spark, path, schema)

    def start_from(self, texts: DataFrame, model_version: ModelVersion) -> None:
        """Write the initial predictions, unless the table already exists."""
        self._table.write(1, _predict(texts, model_version))

    def rescore(self, model_version: ModelVersion) -> None:
        """Atomically rescore all rows that were scored by a different model version.

        Rows only ever scored by this version have their previous values set to the current ones.
        """
        is_current = col("version") == model_version.version
        backfill = {
            f"previous_{n}": coalesce(f"previous_{n}", n)
            for n in ("version", "prediction")
        }

        def upsert_predictions(existing: DataFrame) -> DataFrame:
            stale = existing.filter(~is_current).select(
                *TEXT_KEYS,
                "text",
                col("version").alias("previous_version"),
                col("prediction").alias("previous_prediction"),
            )
            return (
                existing.filter(is_current)
                .withColumns(backfill)
                .unionByName(_predict(stale, model_version))
            )

        self._table.update(upsert_predictions)

    def read(self) -> DataFrame:
        """Return all predictions with a ``changed`` flag, which is null before any rescoring."""
        changed = col("prediction") != col("previous_prediction")
        return self._table.read().withColumn("changed", changed)
