"""Queries over raw labelled data, delivered as CSV files with varying headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.operators import deliveries
from labelflow.operators.fingerprints import file_fingerprints
from labelflow.plans import deliveries as jobs
from labelflow.plans.preprocess import read_splits
from labelflow.queries import inputs
from labelflow.settings import ValidationRules


def ingest_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the text and label of every record in the accepted files; log the rejected files."""
    return jobs.ingest(
        inputs.csv_files(spark, data_dir), inputs.make_output_folder(spark, out_dir)
    )


def csv_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each file is accepted, and which columns map to the text and the label."""
    return deliveries.get_column_mapping(
        deliveries.parse_deliveries(inputs.csv_files(spark, data_dir))
    )


def csv_schema_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each accepted file's columns and inferred types, and write them as JSON."""
    parsed = deliveries.stage_deliveries(
        inputs.csv_files(spark, data_dir), all_fields=True
    )
    return jobs.write_schema_reports(
        parsed, ValidationRules(), inputs.make_output_folder(spark, out_dir)
    )


def csv_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in each file that are not among that file's allowed labels."""
    parsed = deliveries.stage_deliveries(inputs.csv_files(spark, data_dir))
    return deliveries.unknown_labels(parsed, ValidationRules())


def dataset_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's size and SHA-256, and the first file with identical content."""
    return file_fingerprints(inputs.csv_files(spark, data_dir))


def validate_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each file independently, and return its profile and validation status."""
    run = jobs.validate_files(
        inputs.workspace(spark, out_dir), inputs.csv_files(spark, data_dir)
    )
    return jobs.read_file_profiles(spark, run)


def preprocess_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine all accepted files into one cleaned, deduplicated and split dataset; return it."""
    run = jobs.preprocess_files(
        inputs.workspace(spark, out_dir), inputs.csv_files(spark, data_dir)
    )
    return read_splits(spark, run).rows


def merge_new_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the deduplicated dataset, merge in new texts from deliveries, and return it."""
    dataset = jobs.IncrementalDataset(
        spark, f"{inputs.resolve_state_folder(spark, out_dir)}/data_set"
    )
    dataset.start_from(inputs.load_statements(spark, data_dir))
    dataset.merge(inputs.csv_files(spark, data_dir))
    return dataset.read()
