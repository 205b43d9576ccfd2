"""Test reports against hand-computed expected rows. All test data is synthetic."""

import pytest

from labelflow.cluster import sizing
from labelflow.operators.bad_rows import bad_rows
from labelflow.plans.validate import stage_text_stats
from labelflow.queries import (
    deliveries,
    inputs,
    preparation,
    scoring,
    tracking,
    validation,
)
from labelflow.settings import ValidationRules
from tests.samples import NOON, write_catalog
from tests.support import append_parquet_file, assert_rows, find_shuffles

LONG_TEXT = "w " * 201
STATEMENTS = [
    (9, "a b", "x"),
    (2, "a b", "x"),
    (3, "a b", "y"),
    (4, None, None),
    (5, None, "y"),
    (6, " ", "x"),
    (7, "c d e", "x"),
    (8, LONG_TEXT, "y"),
]
VERSIONS = [
    ("a", 9, "r9", None, "Staging", ["champion", "old"], NOON),
    ("a", 10, None, None, "None", [], NOON),
    ("a", 2, "r2", None, "Production", [], NOON),
    ("a", 3, "r3", None, "Staging", [], NOON),
    ("A", 1, "r1", None, "Staging", [None], NOON),
]


@pytest.fixture
def tables(spark, tmp_path):
    append_parquet_file(tmp_path, "statements", STATEMENTS)
    append_parquet_file(tmp_path, "model_versions", VERSIONS)
    return str(tmp_path)


def test_duplicate_text_groups(spark, tables):
    expected = [(2, "a b", 3, 2, 2), (4, None, 2, 1, 0)]
    assert_rows(validation.duplicate_text_groups(spark, tables), expected)


def test_quarantine_bad_rows(spark, tables, any_size):
    expected = [
        (9, "a b", "x", 2, ["duplicate_text"]),
        (2, "a b", "x", 2, ["duplicate_text"]),
        (3, "a b", "y", 2, ["duplicate_text"]),
        (
            4,
            None,
            None,
            0,
            ["missing_text", "missing_label", "too_short", "duplicate_text"],
        ),
        (5, None, "y", 0, ["missing_text", "too_short", "duplicate_text"]),
        (6, " ", "x", 0, ["empty_text", "too_short"]),
        (8, LONG_TEXT, "y", 201, ["too_long"]),
    ]
    assert_rows(validation.quarantine_bad_rows(spark, tables), expected)


def test_quarantine_filters_texts_before_shuffle(spark, tables, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data = inputs.load_labelled_data(session, tables)
    invalid_df = bad_rows(
        data.rows, stage_text_stats(data), data.order, ValidationRules()
    )
    (text_shuffle,) = [
        plan for columns, plan in find_shuffles(invalid_df) if "text" in columns
    ]
    assert "digest" not in text_shuffle and "LeftSemi" in text_shuffle


def test_quality_profile_by_label(spark, tables):
    expected = [
        ("x", 4, 0, 1, 0, 2, 3, 7 / 4, 2.0),
        ("y", 3, 1, 1, 1, 2, 3, 203 / 3, 2.0),
        (None, 1, 1, 1, 0, 1, 1, 0.0, 0.0),
    ]
    assert_rows(validation.quality_profile_by_label(spark, tables), expected)


def test_resolve_model_versions(spark, tables):
    expected = [
        ("a", 4, 10, None, 9, 2, 9, False),
        ("A", 1, 1, "r1", 1, None, None, True),
    ]
    assert_rows(tracking.resolve_model_versions(spark, tables), expected)


def test_promotes_alias_for_all_models(spark, tables):
    expected = [
        ("a", "champion", 10, 9),
        ("a", "old", 9, 9),
        ("A", "champion", 1, None),
    ]
    assert_rows(tracking.promote_model_alias(spark, tables), expected)


def test_dataset_fingerprints(spark, tmp_path):
    # The published SHA-256 digests of 'abc' and of empty input.
    abc_digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    empty_digest = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    files = [(5, b"abc"), (3, b"abc"), (4, b"")]
    append_parquet_file(
        tmp_path,
        "csv_files",
        [(n, f"{n}.csv", NOON, None, content) for n, content in files],
    )
    expected = [(5, 3, abc_digest, 3), (3, 3, abc_digest, 3), (4, 0, empty_digest, 4)]
    assert_rows(deliveries.dataset_fingerprints(spark, str(tmp_path)), expected)


def test_class_weights(spark, tmp_path):
    labels = "a" * 15 + "b" + "c" * 5
    append_parquet_file(
        tmp_path,
        "statements",
        [(n, f"text {n}", label) for n, label in enumerate(labels)],
    )
    expected = [("a", 0, 12, 16 / 24), ("c", 2, 4, 16 / 8)]
    assert_rows(preparation.class_weights(spark, str(tmp_path)), expected)


def test_skew_between_raw_and_cleaned_texts(spark, tmp_path):
    rows = [(1, "#worry", "Anxiety"), (2, "@worry", "Normal"), (3, "worry", "Anxiety")]
    append_parquet_file(write_catalog(tmp_path), "statements", [*rows, (4, None, None)])
    expected = [
        ("Anxiety", "Normal", 2, 1, 1),
        ("Anxiety", "Anxiety", 1, 1, 1),
        ("Normal", "Normal", 1, 0, 0),
    ]
    assert_rows(scoring.train_serve_skew(spark, str(tmp_path)), expected)
