"""Tests for profiling, duplicates, text lengths and the validation job. All data is synthetic."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from labelflow.cluster.sizing import measure_size
from labelflow.errors import ColumnMappingError, InputError
from labelflow.operators import bad_rows, duplicates, lengths, profile
from labelflow.operators.columns import find_columns
from labelflow.plans.validate import validate
from labelflow.queries import validation, validation_sql
from labelflow.settings import EXPECTED_LABELS, ValidationRules
from labelflow.sources.labelled import read_labelled
from labelflow.sources.workspace import Workspace
from tests import plain, support
from tests.support import assert_rows, frame, make_labelled_df

RULES = ValidationRules()
VALID_ROWS = [(f"about {label}", label) for label in EXPECTED_LABELS]
ROWS_WITH_DUPLICATES = [
    ("a b", "x"),
    ("a b", "y"),
    (None, "x"),
    (None, "x"),
    ("", None),
    ("b c", "x"),
]
DATA_SETS = {
    "healthy": VALID_ROWS,
    "no rows": [],
    "repeats": ROWS_WITH_DUPLICATES,
    "nulls and blanks": [(None, "Normal"), (" \u3000", "Normal"), ("so so", None)],
    "length limits": [("word " * tokens, "Normal") for tokens in (1, 2, 200, 201)],
    "share of exactly 0.6": [
        (f"text {n}", "Normal" if n < 3 else "Stress") for n in range(5)
    ],
}


@pytest.mark.parametrize("name", DATA_SETS)
def test_profile_matches_reference(spark, name):
    pair_counts = profile.count_pairs(
        profile.with_text_stats(make_labelled_df(spark, DATA_SETS[name]))
    )
    profile_df = profile.build_profile(profile.tally(pair_counts), RULES, num_cols=3)
    assert_rows(profile_df, [plain.compute_profile(DATA_SETS[name], 3)])


def test_flags_duplicates_in_skewed_data(spark, any_size):
    pairs = (
        ROWS_WITH_DUPLICATES
        + [("hot", label) for label in ("x", "y", None) * 40]
        + VALID_ROWS
    )
    text_counts = Counter(text for text, _ in pairs)
    pair_counts = Counter(pairs)
    counts_by_row = [(text_counts[pair[0]], pair_counts[pair]) for pair in pairs]
    expected = [
        (row_id, *counts, counts[0] > 1, counts[1] > 1)
        for row_id, counts in enumerate(counts_by_row)
    ]
    assert_rows(
        duplicates.flag_duplicates(make_labelled_df(spark, pairs), ["row_id"]), expected
    )


def test_bad_row_sampling_detects_duplicates_outside_sample(spark, monkeypatch):
    monkeypatch.setattr(bad_rows, "SAMPLE_ROWS", 3)
    texts = [
        "a a",
        "b b",
        "fine one",
        "a a",
        "c c",
        "d d",
        "short",
        "d d",
        "c c",
        "b b",
    ]
    df = make_labelled_df(spark, [(text, "x") for text in texts])
    sample_df = bad_rows.get_first_bad_rows(
        df, profile.with_text_stats(df), ["row_id"], RULES
    )
    assert_rows(sample_df.select("row_id", "position"), [(0, 1), (1, 2), (3, 3)])


def test_label_distribution(spark, any_size):
    row_counts = [16351, 15404, 10653, 3888, 2877, 2669, 1201]
    labels = ["Normal", "b", "c", "d", "e", "f", "a"]
    label_counts = measure_size(
        frame(spark, zip(labels, row_counts), "label string, row_count bigint")
    )
    ranked = enumerate(zip(labels, row_counts), start=1)
    expected = [(label, n, n / 53043, rank, rank == 1) for rank, (label, n) in ranked]
    assert_rows(profile.compute_label_distribution(label_counts, RULES), expected)


@pytest.mark.parametrize("tokens", [[0, 1, 1, 5, 20, 40, 80], [7, 7]])
def test_length_stats_and_histogram_match_numpy(spark, tokens):
    length_counts = lengths.count_by_length(
        support.make_texts_df(spark, ["w " * n for n in tokens])
    )
    quartiles = np.percentile(tokens, [25, 50, 75])
    expected_stats = (
        min(tokens),
        *quartiles,
        max(tokens),
        np.mean(tokens),
        np.std(tokens),
    )
    assert_rows(lengths.compute_length_stats(length_counts), [expected_stats])
    bin_counts, edges = np.histogram(tokens, bins=40)
    assert_rows(
        lengths.build_length_histogram(length_counts),
        zip(range(40), edges, edges[1:], bin_counts.tolist()),
    )


@pytest.mark.parametrize(
    ("header", "positions"),
    [
        ("Text,Label", (0, 1)),
        (",statement,status", (1, 2)),
        ("a,b,c", (0, 1)),
        ("statement,text,status,label", (1, 3)),
        ("text,label,TEXT", (2, 1)),
    ],
)
def test_column_mapping(header, positions):
    assert find_columns(header.split(",")) == positions


@pytest.mark.parametrize("header", ["label,foo", "text", "foo,text"])
def test_ambiguous_columns_are_rejected(header):
    with pytest.raises(ColumnMappingError):
        find_columns(header.split(","))


def test_validation_writes_all_reports_for_csv_input(spark, tmp_path):
    input_path = tmp_path / "input.csv"
    input_path.write_bytes(
        b'\xef\xbb\xbf,statement,status\r\n0,"say ""hi"",\nthen go",Calm\r\n1,N/A,Calm\r\n'
        b"2, padded text ,Tense\r\n3,same old,Calm\r\n4,same old,\r\n"
    )
    run = validate(
        Workspace(spark, str(tmp_path)),
        str(input_path),
        ValidationRules(2, 3, ("Calm",)),
    )
    run_dir = Path(run.folder)

    assert support.read_csv(run_dir / "anomaly_rows_sample.csv") == [
        ["Unnamed: 0", "text", "label"],
        ["0", 'say "hi",\nthen go', "Calm"],
        ["1", "", "Calm"],
        ["3", "same old", "Calm"],
        ["4", "same old", ""],
    ]
    expected_counts = [["label", "count"], ["Calm", "3"], ["Tense", "1"]]
    assert support.read_csv(run_dir / "label_counts.csv") == expected_counts
    assert support.read_json(run_dir / "unknown_labels.json") == {
        "unknown_labels": ["Tense"]
    }
    assert support.read_json(run_dir / "schema.json") == {
        "columns": {"Unnamed: 0": "int64", "text": "object", "label": "object"},
        "required": ["text", "label"],
        "allowed_labels": ["Calm"],
        "length_rules": {"min_tokens": 2, "max_tokens": 3},
    }
    expected_stats = {
        "min": 0,
        "p25": 2,
        "median": 2,
        "p75": 2,
        "max": 4,
        "mean": 2,
        "std": 1.6**0.5,
    }
    assert support.read_json(run_dir / "text_length_stats.json") == pytest.approx(
        expected_stats
    )
    assert len(support.read_json(run_dir / "text_length_histogram.json")) == 40
    summary = support.read_json(run_dir / "anomalies.json")
    assert (summary["rows"], summary["cols"], summary["nunique_labels"]) == (5, 3, 2)
    assert "too_long_text" in summary["anomalies"]
    assert run.params["mapped_text_col"] == "statement"
    assert (run.status, run.params["validation_status"]) == ("FINISHED", "Failed")
    assert run.metrics["duplicate_text_rows"] == 2


def test_valid_data_without_row_ids_passes_validation(spark, tmp_path):
    support.append_parquet_file(
        tmp_path, "input", VALID_ROWS, "Text string, Label string"
    )
    run = validate(Workspace(spark, str(tmp_path)), f"{tmp_path}/input.parquet")
    assert (run.params["validation_status"], run.metrics["num_cols"]) == ("Success", 2)
    assert not Path(run.folder, "unknown_labels.json").exists()
    assert support.read_csv(f"{run.folder}/anomaly_rows_sample.csv") == [
        ["text", "label"]
    ]


@pytest.mark.parametrize("file_format", ["csv", "csv-lines"])
def test_csv_rows_are_ordered_by_file_name_and_position(spark, tmp_path, file_format):
    (tmp_path / "a.csv").write_text("text,label\none,x\n")
    (tmp_path / "b.csv").write_text("text,label\ntwo,x\nthree,x\nfour,x\n")
    dataset = read_labelled(spark, str(tmp_path), file_format)
    texts = [row.text for row in dataset.rows.orderBy(*dataset.order).collect()]
    assert texts == ["one", "two", "three", "four"]


def test_csv_allows_duplicate_headers_but_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text,label,TEXT\nfirst,x,last\n")
    (tmp_path / "b.csv").write_text("text,label\nan unquoted, comma,x\n")
    df = read_labelled(spark, f"{tmp_path}/a.csv").rows
    assert_rows(df.select("text", "label"), [("last", "x")])
    with pytest.raises(InputError, match="more fields than the header"):
        read_labelled(spark, f"{tmp_path}/b.csv")


def test_run_logging_is_idempotent_and_preserves_history(
    spark, small_data_dir, tmp_path
):
    logged_rows = validation.log_validation_run(
        spark, small_data_dir, str(tmp_path)
    ).collect()
    assert_rows(
        validation.log_validation_run(spark, small_data_dir, str(tmp_path)), logged_rows
    )
    (values,), columns = support.run_sql(small_data_dir, validation_sql.PROFILE_SQL)
    expected_metrics = {name: value for (name, _), value in zip(columns, values)}
    history = support.read_rows(small_data_dir, "run_metrics")
    assert len(logged_rows) == 10
    assert all(
        row.metric_value == expected_metrics[row.metric_key] for row in logged_rows
    )
    assert {row[2:] for row in logged_rows} == {
        (0, logged_rows[0].run_id, len(history))
    }
    assert logged_rows[0].run_id not in {record["run_id"] for record in history}
