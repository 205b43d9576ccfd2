"""End-to-end CLI tests, from CSV input to served predictions. All test data is synthetic."""

import csv
import json

import pytest

from labelflow.cli import main
from tests.samples import LEXICON_ROWS, NOON, generate_separable_statements
from tests.support import append_parquet_file, assert_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(name, *options):
        main([name, "--workspace", f"{tmp_path}/workspace", *map(str, options)])
        return json.loads(capsys.readouterr().out)

    return run_command


def write_csv(path, header, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return path


def test_end_to_end_from_csv_to_predictions(spark, run, tmp_path):
    csv_path = write_csv(
        tmp_path / "data.csv",
        ["", "statement", "status"],
        generate_separable_statements(),
    )
    append_parquet_file(tmp_path, "sentiment_lexicon", LEXICON_ROWS)
    append_parquet_file(
        tmp_path, "new_texts", [(1, "#calm #walk #lunch EXAM deadline")]
    )
    append_parquet_file(
        tmp_path, "score_requests", [(1, NOON, "/", "user_text=fear+and+panic")]
    )

    validation_run = run(
        "validate", "--input", csv_path, "--allowed-labels", "Stress, Normal"
    )
    assert validation_run["params"]["allowed_labels_used"] == "Normal,Stress"
    run("preprocess", "--input", csv_path, "--split-format", "csv", "--seed", 1)
    lexicon_path = tmp_path / "sentiment_lexicon.parquet"
    training_run = run("train", "--lexicon", lexicon_path, "--c", 0.5, "--ngram-max", 1)
    assert (
        training_run["params"]["ngram_range"],
        training_run["results"]["version"],
    ) == ("(1, 1)", 1)

    with pytest.raises(SystemExit, match="has no version in 'Staging'"):
        run("classify", "--text", "calm walk")
    model_id = training_run["results"]["model_id"]
    saved_model_results = run("classify", "--text", "panic", "--saved-model", model_id)
    assert saved_model_results == [{"text": "panic", "prediction": "Anxiety"}]
    run("stage")
    staged_results = run("classify", "--text", "calm walk", "panic")
    assert [result["prediction"] for result in staged_results] == ["Normal", "Anxiety"]

    run("promote", "--alias", "live")
    texts_path = tmp_path / "new_texts.parquet"
    scoring_run = run("predict", "--texts", texts_path, "--by-alias", "live", "--clean")
    predictions_df = spark.read.parquet(f"{scoring_run['folder']}/predictions.parquet")
    assert_rows(predictions_df.drop("text"), [(1, 1, "exam deadline", "Stress")])
    serve_output = run("serve", "--tables", tmp_path, "--endpoint", "/")
    responses_df = spark.read.parquet(serve_output["answers"], recursiveFileLookup=True)
    assert_rows(responses_df, [(1, True, "fear and panic", "Anxiety")])


def test_processes_directory_with_mixed_csv_headers(run, tmp_path):
    rows = generate_separable_statements()
    input_dir = tmp_path / "deliveries"
    write_csv(input_dir / "a.csv", ["id", "Statement", "Status"], rows[:90])
    write_csv(
        input_dir / "b.csv", ["label", "text", "id"], [row[::-1] for row in rows[80:]]
    )
    write_csv(input_dir / "c.csv", ["label", "other"], [["x", "y"]])

    status_counts = run("validate-files", "--input", input_dir)["metrics"]
    assert status_counts == {"files_success": 0, "files_failed": 2, "files_rejected": 1}
    counts = run("preprocess-files", "--input", input_dir)["metrics"]
    assert (counts["raw_rows"], counts["dropped_duplicates"], counts["files"]) == (
        190,
        10,
        3,
    )
