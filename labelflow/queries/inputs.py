"""Input loaders and output locations shared by the queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labelflow.cluster.files import make_timestamped_name, app_scoped_path
from labelflow.cluster.session import run_concurrently
from labelflow.cluster.sizing import SizedFrame, repartition_small_scan
from labelflow.operators.classifier import Classifier
from labelflow.operators.dedup import make_digest_cleaner
from labelflow.operators.prepare import PreparedData, prepare
from labelflow.sources.labelled import ROW_ID, LabelledData, read_parquet
from labelflow.sources.models import read_lexicon
from labelflow.sources.tables import read_table, table_path
from labelflow.sources.workspace import Workspace

ROW_KEYS = (ROW_ID,)


def statements_path(data_dir: str) -> str:
    """Return the path to the labelled dataset."""
    return table_path(data_dir, "statements")


def new_texts_path(data_dir: str) -> str:
    """Return the path to the unlabelled texts."""
    return table_path(data_dir, "new_texts")


def lexicon_path(data_dir: str) -> str:
    """Return the path to the sentiment lexicon."""
    return table_path(data_dir, "sentiment_lexicon")


def phrases_path(data_dir: str) -> str:
    """Return the path to the idioms and dampeners used by the full sentiment rules."""
    return table_path(data_dir, "sentiment_phrases")


def load_labelled_data(spark: SparkSession, data_dir: str) -> LabelledData:
    """Load the labelled dataset with its column mapping."""
    return read_parquet(spark, statements_path(data_dir))


def load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ``row_id``, ``text`` and ``label`` columns of the labelled dataset."""
    return load_labelled_data(spark, data_dir).rows.select(ROW_ID, "text", "label")


def prepared(spark: SparkSession, data_dir: str) -> PreparedData:
    """Load, clean, deduplicate and label-encode the labelled dataset."""
    return prepare(load_statements(spark, data_dir), ROW_KEYS)


def load_prepared_digests(spark: SparkSession, data_dir: str) -> PreparedData:
    """Load the same data as ``prepared``, with each text replaced by a short digest."""
    return prepare(load_statements(spark, data_dir), ROW_KEYS, make_digest_cleaner())


def new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unlabelled texts."""
    return repartition_small_scan(read_table(spark, data_dir, "new_texts"))


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of incoming CSV files."""
    return repartition_small_scan(read_table(spark, data_dir, "csv_files"))


def lexicon(spark: SparkSession, data_dir: str) -> SizedFrame:
    """Load the sentiment lexicon."""
    return read_lexicon(spark, lexicon_path(data_dir))


def load_prepared_with_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[PreparedData, SizedFrame]:
    """Load the prepared dataset and the sentiment lexicon concurrently."""
    load_tasks = [partial(loader, spark, data_dir) for loader in (prepared, lexicon)]
    return tuple(run_concurrently(spark, load_tasks))


def resolve_state_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new folder scoped to the application's lifetime."""
    return out_dir or app_scoped_path(spark, "output")


def make_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a new timestamped folder path so calls don't overwrite each other's reports."""
    return f"{resolve_state_folder(spark, out_dir)}/{make_timestamped_name()}"


def workspace(
    spark: SparkSession, out_dir: str | None, catalog: str | None = None
) -> Workspace:
    """Create a workspace rooted at the output folder."""
    return Workspace(spark, resolve_state_folder(spark, out_dir), catalog)


def staged_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Load the latest 'Staging' version of the served model."""
    return workspace(spark, None, data_dir).load_version().model
