"""The validation job: profile a labelled dataset and report its anomalies and validation status."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from labelflow.cluster.ordering import sort_table
from labelflow.cluster.session import run_concurrently
from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.functions.common import sum_or_zero
from labelflow.operators import lengths, profile
from labelflow.operators.bad_rows import get_first_bad_rows
from labelflow.settings import VALIDATION_JOB, ValidationRules
from labelflow.sources import reports
from labelflow.sources.labelled import LabelledData, read_labelled
from labelflow.sources.run_log import Run
from labelflow.sources.workspace import Workspace


def validate(
    workspace: Workspace,
    path: str,
    rules: ValidationRules = ValidationRules(),
    *,
    file_format: str | None = None,
    run_id: str | None = None,
    write_reports: bool = True,
) -> Run:
    """Validate the CSV or Parquet data at ``path``. The profile is in the run's ``results``.

    Anomalies set the validation status to 'Failed', but the run still completes. Unreadable CSV
    files are listed in ``rejected_files.parquet`` with the reason, and the rest are validated.
    """
    with workspace.log.start(VALIDATION_JOB, run_id) as run:
        run.params.update(
            input_path=path,
            min_tokens=rules.min_tokens,
            max_tokens=rules.max_tokens,
            allowed_labels_used=",".join(sorted(rules.allowed_labels)),
        )
        data = read_labelled(workspace.spark, path, file_format, skip_broken_files=True)
        if data.files:
            _log_file_metrics(data, run)
        if write_reports:
            metrics = _profile_with_reports(data, rules, run.folder)
        else:
            metrics = _collect_profile(
                _aggregate_counts(profile.with_text_stats(data.rows)), data, rules
            )
        run.params.update(
            mapped_text_col=data.source_name("text"),
            mapped_label_col=data.source_name("label"),
            nunique_labels=metrics["nunique_labels"],
            validation_status=metrics["validation_status"],
        )
        run.metrics.update({name: metrics[name] for name in profile.PROFILE_METRICS})
        run.results["profile"] = metrics
    return run


def _log_file_metrics(data: LabelledData, run: Run) -> None:
    data.rejected_files().write.parquet(f"{run.folder}/rejected_files.parquet")
    rejected_count = data.files.figures["rejected"]
    run.metrics.update(
        files_read=data.files.rows - rejected_count,
        files_rejected=rejected_count,
        text_characters=data.rows.agg(sum_or_zero(length("text"))).first()[0],
    )


def stage_text_stats(data: LabelledData) -> DataFrame:
    """Scan the texts once and stage only the per-row statistics needed for validation."""
    text_stats = profile.with_text_stats(data.rows)
    return stage(
        text_stats.select(*data.order, "digest", "token_count", "label"), "described"
    ).frame


def write_length_stats(stats: DataFrame, folder: str) -> Row:
    """Write the single row of length statistics as JSON, and return it."""
    row = stats.first()
    document = {
        name.removesuffix("_tokens"): value for name, value in row.asDict().items()
    }
    reports.write_json(stats.sparkSession, f"{folder}/text_length_stats.json", document)
    return row


def write_label_counts(counts: SizedFrame, folder: str) -> None:
    """Write each label and its count as CSV, in descending order of count."""
    sorted_counts = sort_table(counts, desc("row_count"), "label").toDF(
        "label", "count"
    )
    reports.write_csv(sorted_counts, f"{folder}/label_counts.csv")


def write_unknown_labels(
    counts: SizedFrame, rules: ValidationRules, folder: str
) -> None:
    """Write the sorted labels that the rules do not allow as JSON, if there are any."""
    unknown = counts.derived(counts.frame.filter(~profile.is_allowed(rules)))
    document = {"unknown_labels": reports.json_list(col("label"))}
    reports.write_documents(
        unknown, folder, {"unknown_labels": document}, unless_empty=True
    )


def write_bad_row_sample(
    data: LabelledData, described: DataFrame, rules: ValidationRules, folder: str
) -> DataFrame:
    """Write the first bad rows as one CSV file, in order and with all columns; return them."""
    sample = stage(
        get_first_bad_rows(data.rows, described, data.order, rules), "bad-row-sample"
    )
    columns = [col(column.name).alias(column.reported_name) for column in data.columns]
    report = sort_table(sample, "position").select(
        *(column.cast("string") for column in columns)
    )
    reports.write_csv(report, f"{folder}/anomaly_rows_sample.csv")
    return sample.frame


def _aggregate_counts(described: DataFrame) -> DataFrame:
    return profile.tally(profile.count_pairs(described))


def _collect_profile(
    counts: DataFrame, data: LabelledData, rules: ValidationRules
) -> dict[str, Any]:
    return profile.build_profile(counts, rules, len(data.columns)).first().asDict()


def _profile_with_reports(
    data: LabelledData, rules: ValidationRules, folder: str
) -> dict[str, Any]:
    spark = data.rows.sparkSession
    text_stats = stage_text_stats(data)
    metrics, _ = run_concurrently(
        spark,
        [
            partial(_profile_with_distributions, data, text_stats, rules, folder),
            partial(write_bad_row_sample, data, text_stats, rules, folder),
        ],
    )
    schema = {
        "columns": {column.reported_name: column.dtype for column in data.columns},
        "required": ["text", "label"],
        "allowed_labels": sorted(rules.allowed_labels),
        "length_rules": {
            "min_tokens": rules.min_tokens,
            "max_tokens": rules.max_tokens,
        },
    }
    summary = {name.removeprefix("num_"): value for name, value in metrics.items()}
    reports.write_json(spark, f"{folder}/schema.json", schema)
    reports.write_json(spark, f"{folder}/anomalies.json", summary)
    return metrics


def _profile_with_distributions(
    data: LabelledData, described: DataFrame, rules: ValidationRules, folder: str
) -> dict[str, Any]:
    """Compute the profile and write the length and label reports from one small aggregate."""
    spark = described.sparkSession
    counts = stage(_aggregate_counts(described), "tally")
    row_count = F.sum("row_count").alias("row_count")
    by_length = counts.frame.groupBy("token_count").agg(row_count)
    by_label = counts.derived(
        counts.frame.dropna(subset="label").groupBy("label").agg(row_count)
    )

    def write_histogram() -> None:
        bins = [
            row.asDict()
            for row in sorted(lengths.build_length_histogram(by_length).collect())
        ]
        reports.write_json(spark, f"{folder}/text_length_histogram.json", bins)

    metrics, *_ = run_concurrently(
        spark,
        [
            partial(_collect_profile, counts.frame, data, rules),
            write_histogram,
            partial(
                write_length_stats, lengths.compute_length_stats(by_length), folder
            ),
            partial(write_label_counts, by_label, folder),
            partial(write_unknown_labels, by_label, rules, folder),
        ],
    )
    return metrics
