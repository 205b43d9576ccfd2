"""Test reading and rejecting CSV files by path. Files are synthetic, some deliberately corrupt."""

import gzip
import hashlib

import pytest
from labelflow.plans.validate import validate
from labelflow.sources.labelled import read_labelled
from labelflow.sources.workspace import Workspace
from tests import plain
from tests.samples import generate_separable_statements
from tests.support import assert_rows


def write_files(directory, contents):
    directory.mkdir()
    for file_no, content in enumerate(contents):
        (directory / f"{file_no:04d} é%20.csv").write_bytes(content)
    return str(directory)


def iter_expected_records(contents):
    for file_no, content in enumerate(contents):
        header, records = plain.parse_csv(content) or ([], [])
        if column_indices := plain.find_text_and_label_indices(header):
            for record_no, record in enumerate(records, start=1):
                yield file_no, record_no, *(record[index] for index in column_indices)


def test_reads_per_file_headers_and_compressed_files(spark, tmp_path):
    contents = [b'text,label,note\n"a\r\nb",x,1\n', b"note,label,text\n2,y,c"]
    path = write_files(tmp_path / "in", contents)
    (tmp_path / "in/z.csv.gz").write_bytes(gzip.compress(b"status,statement\nz,d\n"))
    expected = [
        ("a\r\nb", "x", "1", 0, 1),
        ("c", "y", "2", 1, 1),
        ("d", "z", None, 2, 1),
    ]
    assert_rows(read_labelled(spark, path).rows, expected)


@pytest.mark.parametrize("sound", [0, 2])
def test_validation_rejects_malformed_files(spark, tmp_path, sound):
    path = write_files(
        tmp_path / "in", [b"", b'a,b\n"', *[b'a,b\n"c\r\n\xc3\xa9",x\n'] * sound]
    )
    run = validate(Workspace(spark, str(tmp_path)), path)
    metric_names = (
        "files_read",
        "files_rejected",
        "text_characters",
        "duplicate_text_rows",
    )
    assert [run.metrics[name] for name in metric_names] == [sound, 2, 4 * sound, sound]
    rejected_df = spark.read.parquet(f"{run.folder}/rejected_files.parquet")
    expected = [(0, "no_data_record"), (1, "broken_quoting")]
    assert_rows(rejected_df.select("file_no", "reason"), expected)
