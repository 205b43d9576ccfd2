"""Test CSV ingestion against a character-by-character reference parser."""

import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest

from labelflow.queries import deliveries, streams
from labelflow.settings import PREPROCESSING_JOB
from labelflow.sources.workspace import Workspace
from tests import plain, support
from tests.samples import NOON, EDGE_CASE_CSV_FILES, generate_csv_files
from tests.support import assert_rows

EDGE_CASE_SETTINGS = [
    None,
    " \t",
    "[]",
    '["a", " b"]',
    "a, b,,",
    '["a", 1]',
    '["a"',
    '["a"] b',
    "['a']",
]


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """Write the supplied tables plus edge-case and random CSV files, and return their directory."""
    tables_dir = tmp_path_factory.mktemp("deliveries")
    synthetic_rows = [
        (
            -number,
            "odd.csv",
            NOON,
            EDGE_CASE_SETTINGS[number % len(EDGE_CASE_SETTINGS)],
            content,
        )
        for number, content in enumerate(
            EDGE_CASE_CSV_FILES + generate_csv_files(400), start=1
        )
    ]
    for table, extra_rows in (("csv_files", synthetic_rows), ("statements", [])):
        source_rows = [row.values() for row in support.read_rows(data_dir, table)]
        support.append_parquet_file(tables_dir, table, source_rows + extra_rows)
    return str(tables_dir)


class ReferenceFile:
    """A delivered CSV file as parsed by the reference implementation."""

    def __init__(self, row):
        self.id = row["file_id"]
        self.content = row["content"]
        self.allowed = plain.allowed_labels(row["allowed_labels"])
        self.header, self.records = plain.parse_csv(self.content) or (None, [])
        self.positions = self.header and plain.find_text_and_label_indices(self.header)
        self.outcome = (
            "mapped"
            if self.positions
            else "unmappable" if self.header else "unreadable"
        )
        mapped_records = self.records if self.positions else []
        self.pairs = [
            tuple(record[index] for index in self.positions)
            for record in mapped_records
        ]

    def name_at(self, position):
        return self.header[position] or f"Unnamed: {position}"


@pytest.fixture(scope="module")
def files(tables):
    return [ReferenceFile(row) for row in support.read_rows(tables, "csv_files")]


@pytest.fixture(scope="module")
def records(files):
    return [
        ((file.id, record_no), *pair)
        for file in files
        for record_no, pair in enumerate(file.pairs, start=1)
    ]


def write_sample_file(directory, name):
    (path,) = Path(directory).rglob(name)
    return str(path)


def test_ingest_loads_records_and_rejects_invalid_files(
    spark, tables, files, records, tmp_path
):
    ingested_df = deliveries.ingest_csv_files(spark, tables, str(tmp_path))
    assert_rows(ingested_df, [(*key, text, label) for key, text, label in records])
    rejected_rows = spark.read.parquet(
        write_sample_file(tmp_path, "rejected_files.parquet")
    ).collect()
    reasons = {row.file_id: row.reason for row in rejected_rows}
    assert set(reasons) == {file.id for file in files if not file.positions}
    assert [reasons[-number] for number in range(1, 8)] == [
        "no_data_record",
        "no_data_record",
        "broken_quoting",
        "invalid_utf8",
        "record_longer_than_header",
        "broken_quoting",
        "no_text_and_label_columns",
    ]


def test_column_mapping(spark, tables, files):
    def get_expected_mapping(file):
        mapping = [
            value
            for index in file.positions or ()
            for value in (index, file.name_at(index))
        ]
        return mapping or [None] * 4

    expected = [(file.id, file.outcome, *get_expected_mapping(file)) for file in files]
    assert_rows(deliveries.csv_column_mapping(spark, tables), expected)


def dtype(values):
    if all(re.fullmatch(r"[+-]?[0-9]{1,18}", value or "") for value in values):
        return "int64"
    float_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        "float64"
        if all(re.fullmatch(float_pattern, value or "0") for value in values)
        else "object"
    )


def test_schema_report(spark, tables, files, tmp_path):
    expected = []
    mapped_files = [file for file in files if file.positions]
    for file in mapped_files:
        roles = dict(zip(file.positions, ("text", "label")))
        for index, values in enumerate(zip(*file.records)):
            name = roles.get(index, file.name_at(index))
            expected.append(
                (
                    file.id,
                    index,
                    name,
                    dtype(values),
                    index in roles,
                    values.count(None),
                )
            )
    assert_rows(deliveries.csv_schema_report(spark, tables, str(tmp_path)), expected)
    documents = support.read_json_lines(write_sample_file(tmp_path, "schemas.jsonl"))
    allowed_labels = {
        document["file_id"]: document["allowed_labels"] for document in documents
    }
    assert allowed_labels == {file.id: sorted(file.allowed) for file in mapped_files}


def test_unknown_labels(spark, tables, files):
    unknown_label_counts = Counter(
        (file.id, label)
        for file in files
        for _, label in file.pairs
        if label is not None and label not in file.allowed
    )
    expected = [(*key, row_count) for key, row_count in unknown_label_counts.items()]
    assert_rows(deliveries.csv_unknown_labels(spark, tables), expected)


def test_validates_each_file_independently(spark, tables, files, tmp_path):
    def get_expected_profile(file):
        if not file.positions:
            return *[None] * 12, "Rejected"
        return plain.compute_profile(file.pairs, len(file.header), file.allowed)

    profiles_df = deliveries.validate_csv_files(spark, tables, str(tmp_path))
    assert_rows(profiles_df, [(file.id, *get_expected_profile(file)) for file in files])
    assert len(
        support.read_json_lines(write_sample_file(tmp_path, "summaries.jsonl"))
    ) == len(files)


def test_preprocesses_all_files_as_one_dataset(spark, tables, files, records, tmp_path):
    deduplicated = plain.deduplicate_valid_rows(records)
    label_counts = Counter(label for _, label in deduplicated.values())
    expected = [
        (*key, text, label, sorted(label_counts).index(label))
        for text, (key, label) in deduplicated.items()
        if label_counts[label] > 1
    ]
    prepared_df = deliveries.preprocess_csv_files(spark, tables, str(tmp_path))
    assert_rows(prepared_df.drop("split"), expected)
    assert prepared_df.filter("split = 'test'").count() == -(-len(expected) // 5)
    run = Workspace(spark, str(tmp_path)).log.require(PREPROCESSING_JOB)
    manifest_df = spark.read.parquet(f"{run.folder}/input_files.parquet").select(
        "file_id", "sha256"
    )
    assert_rows(
        manifest_df,
        [(file.id, hashlib.sha256(file.content).hexdigest()) for file in files],
    )


def test_merge_keeps_first_occurrence_and_is_idempotent(
    spark, tables, records, tmp_path
):
    existing = plain.deduplicate_valid_rows(
        tuple(r.values()) for r in support.read_rows(tables, "statements")
    )
    expected = {
        text: (label, None, *key)
        for text, (key, label) in plain.deduplicate_valid_rows(records).items()
    }
    expected |= {
        text: (label, key, None, None) for text, (key, label) in existing.items()
    }
    for _ in range(2):
        merged_df = deliveries.merge_new_deliveries(spark, tables, str(tmp_path))
        assert_rows(merged_df, [(text, *fields) for text, fields in expected.items()])


def test_streaming_ingest_logs_every_file(spark, tables, files):
    def count_rows_and_nulls(file):
        return len(file.pairs), *(
            sum(pair[index] is None for pair in file.pairs) for index in (0, 1)
        )

    expected = [(file.id, file.outcome, *count_rows_and_nulls(file)) for file in files]
    assert_rows(streams.stream_ingest_csv_files(spark, tables), expected)
