"""Save and load classifiers as three Parquet tables: models, model_terms and sentiment_lexicon.

A folder may contain a single model, as saved by training, or a catalog of models.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labelflow.cluster.session import run_concurrently, create_small_df
from labelflow.cluster.sizing import SizedFrame, measure_size
from labelflow.errors import ModelNotFoundError
from labelflow.operators.classifier import Classifier, ModelClass
from labelflow.operators.sentiment import SentimentScaling
from labelflow.settings import MAIN_RULES, TermSettings
from labelflow.sources.tables import SCHEMAS, read_table, table_path


def read_lexicon(
    spark: SparkSession, path: str, phrases_path: str | None = None
) -> SizedFrame:
    """Read a sentiment lexicon from Parquet, optionally adding phrases for the full rule set."""
    lexicon_df = spark.read.schema(SCHEMAS["sentiment_lexicon"]).parquet(path)
    if phrases_path:
        phrases_df = spark.read.schema(SCHEMAS["sentiment_phrases"]).parquet(
            phrases_path
        )
        lexicon_df = lexicon_df.union(phrases_df)
    return measure_size(lexicon_df)


def generate_model_id() -> str:
    """Generate a unique model ID."""
    return f"m-{uuid4().hex}"


def save_model(model: Classifier, model_id: str, folder: str) -> None:
    """Write all artifacts needed for scoring, including the lexicon, to a new folder."""
    spark = model.terms.frame.sparkSession
    metadata = {
        "model_id": model_id,
        "analyzer": model.term_settings.analyzer,
        "ngram_min": model.term_settings.ngram_min,
        "ngram_max": model.term_settings.ngram_max,
        "sentiment_weight": model.scaling.weight,
        "sentiment_mean": model.scaling.mean,
        "sentiment_scale": model.scaling.scale,
        "classes": [model_class._asdict() for model_class in model.classes],
        "sentiment_rules": model.sentiment_rules,
    }
    terms_df = model.terms.frame.select(
        lit(model_id).alias("model_id"), "term", "idf", "coefs"
    )
    tables = {
        "models": create_small_df(spark, [metadata], SCHEMAS["models"]),
        "model_terms": terms_df,
        "sentiment_lexicon": model.lexicon.frame,
    }
    write_tasks = [
        partial(df.write.parquet, table_path(folder, name))
        for name, df in tables.items()
    ]
    run_concurrently(spark, write_tasks)


def load_model(spark: SparkSession, folder: str, model_id: str) -> Classifier:
    """Load a model from a folder, keeping its terms in a DataFrame."""

    def read_model_rows(table: str) -> DataFrame:
        return read_table(spark, folder, table).filter(col("model_id") == model_id)

    read_tasks = [
        lambda: read_model_rows("models").first(),
        lambda: measure_size(read_model_rows("model_terms").drop("model_id")),
        partial(read_lexicon, spark, table_path(folder, "sentiment_lexicon")),
    ]
    try:
        metadata, terms, lexicon = run_concurrently(spark, read_tasks)
    except AnalysisException as error:
        raise ModelNotFoundError(f"cannot load {model_id}: {error}") from error
    if metadata is None:
        raise ModelNotFoundError(f"the model {model_id} is not stored in {folder}")
    return Classifier(
        TermSettings(
            metadata.analyzer or "word", metadata.ngram_min, metadata.ngram_max
        ),
        terms,
        lexicon,
        SentimentScaling(
            metadata.sentiment_weight, metadata.sentiment_mean, metadata.sentiment_scale
        ),
        tuple(ModelClass(**class_row.asDict()) for class_row in metadata.classes),
        metadata.sentiment_rules or MAIN_RULES,
    )


def get_single_model_id(spark: SparkSession, folder: str) -> str:
    """Return the model ID from a folder that must contain exactly one model."""
    try:
        model_rows = read_table(spark, folder, "models").select("model_id").take(2)
    except AnalysisException as error:
        raise ModelNotFoundError(
            f"cannot load a model from {folder}: {error}"
        ) from error
    if len(model_rows) != 1:
        raise ModelNotFoundError(f"{folder} does not hold exactly one model")
    return model_rows[0].model_id
