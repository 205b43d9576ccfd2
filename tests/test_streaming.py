"""Tests that streaming results are unaffected by batching, late data, redeliveries or restarts.

All test data is synthetic.
"""

import json
from collections import Counter
from datetime import timedelta
from urllib.parse import urlencode

import pytest
from pyspark.errors import StreamingQueryException

from labelflow.queries import (
    features_sql,
    preparation_sql,
    streams,
    tracking_sql,
    validation_sql,
)
from labelflow.settings import SERVED_MODEL_NAME
from labelflow.sources.models import load_model
from labelflow.sources.stored import AppendTable
from labelflow.sources.tables import read_table_stream
from labelflow.streaming.counts import StreamingConfusionMatrix, StreamingTermStats
from labelflow.streaming.deliveries import StreamingIngestion
from labelflow.streaming.labelled import StreamingDeduplication, StreamingValidation
from labelflow.streaming.serving import DailyPredictionCounts, EndpointServer
from tests import plain
from tests.samples import NOON, predict_with_sample_model, write_catalog
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows,
    read_rows,
    run_sql,
)

STATEMENT_BATCHES = [
    [
        (7, "Same text", "Normal"),
        (8, None, "Normal"),
        (9, "twice now", "Stress"),
        (10, "twice now", None),
    ],
    [(2, "same text", "Stress"), (11, "Same text", "Anxiety"), (12, None, "Normal")],
    [
        (1, "SAME text", None),
        (13, "Same text", "Normal"),
        (14, "a b", "Bipolar"),
        (15, " ", "odd"),
    ],
]
TEXT_BATCHES = [
    [(1, "one two one"), (2, None)],
    [(3, "Three")],
    [(4, "one two"), (5, "three"), (6, "four")],
]
OUTCOME_BATCHES = [
    [("a", 1, "x", "x"), ("a", 2, "x", "y"), ("a", 2, "x", "y")],
    [("a", 1, "x", "x"), ("b", 1, "x", "x"), ("b", 2, None, "x")],
    [("a", 2, "x", "y"), ("b", 1, "x", "x"), ("a", 0, "x", "x")],
]
REQUESTS = [
    (1, NOON, "/predict", json.dumps({"text": ["worry", "", "worry", "deadline"]})),
    (2, NOON, "/predict", '{"text": ["cut'),
    (3, NOON, "/", urlencode({"user_text": "not good & worry"})),
    (4, NOON + timedelta(hours=12), "/", "user_text="),
    (5, NOON + timedelta(hours=12), "/predict", json.dumps({"text": ["calm"]})),
    (
        6,
        NOON,
        "/invocations",
        json.dumps({"dataframe_records": [{"a": "deadline"}, {"a": "worry"}]}),
    ),
    (7, NOON, "/invocations", None),
    (8, NOON - timedelta(days=400), "/predict", json.dumps({"text": ["very BAD day"]})),
    (9, NOON, "/elsewhere", json.dumps({"text": ["worry"]})),
]
REQUEST_BATCHES = [REQUESTS[:3], REQUESTS[:6], REQUESTS[::-1]]
TEXTS_BY_REQUEST_ID = {
    request[0]: plain.parse_request_texts(*request[2:]) or [] for request in REQUESTS
}


@pytest.fixture
def tables(spark, tmp_path):
    return write_catalog(tmp_path / "tables")


@pytest.fixture
def run_with_a_crash(spark, tables, tmp_path, monkeypatch):
    """Return a runner that streams three files, crashing after the second file's first write."""
    original_write = AppendTable.write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    def run(job_type, table, batches, *job_args):
        def process_batch(rows):
            append_parquet_file(tables, table, rows)
            job = job_type(spark, f"{tmp_path}/job", *job_args)
            job.catch_up(read_table_stream(spark, tables, table, files_per_batch=1))
            return job

        process_batch(batches[0])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(AppendTable, "write", write_then_fail)
            process_batch(batches[1])
        return process_batch(batches[2])

    return run


@pytest.mark.parametrize(
    ("job_type", "table", "files", "sql"),
    [
        (
            StreamingValidation,
            "statements",
            STATEMENT_BATCHES,
            validation_sql.PROFILE_SQL,
        ),
        (
            StreamingDeduplication,
            "statements",
            STATEMENT_BATCHES,
            preparation_sql.DEDUPLICATED_ROWS,
        ),
        (
            StreamingTermStats,
            "new_texts",
            TEXT_BATCHES,
            features_sql.NEW_TEXT_TERM_STATS,
        ),
        (
            StreamingConfusionMatrix,
            "run_predictions",
            OUTCOME_BATCHES,
            tracking_sql.CONFUSION_COUNTS,
        ),
    ],
    ids=["validation", "deduplication", "terms", "confusion"],
)
def test_streaming_result_matches_batch_result(
    run_with_a_crash, tables, job_type, table, files, sql
):
    assert_matches_sql(run_with_a_crash(job_type, table, files).result(), tables, sql)


def test_each_file_is_ingested_exactly_once(run_with_a_crash):
    contents = [b"text,label\na,\n", b"text,label\nb,x\nNA,y\n", b'text,label\n"cut']
    batches = [
        [(file_id, "f.csv", NOON, None, content)]
        for file_id, content in enumerate(contents)
    ]
    job = run_with_a_crash(StreamingIngestion, "csv_files", batches)
    assert_rows(
        job.records.read(), [(0, 1, "a", None), (1, 1, "b", "x"), (1, 2, None, "y")]
    )
    audit_df = job.result().select(
        "file_id", "landed_rows", "missing_text", "missing_label"
    )
    assert_rows(audit_df, [(0, 1, 0, 1), (1, 2, 1, 0), (2, 0, 0, 0)])
    assert_rows(job.rejected().select("file_id", "reason"), [(2, "broken_quoting")])


def get_expected_predict_responses():
    return [
        (request_id, position, text, predict_with_sample_model(text))
        for request_id in (1, 5, 8)
        for position, text in enumerate(TEXTS_BY_REQUEST_ID[request_id])
    ]


EXPECTED_FORM_RESPONSES = [
    (3, True, "not good & worry", "Anxiety"),
    (4, False, None, None),
]
EXPECTED_TABLE_RESPONSES = [(6, True, ["Stress", "Anxiety"]), (7, False, None)]


@pytest.mark.parametrize(
    ("endpoint", "answers", "rejected"),
    [
        ("/predict", get_expected_predict_responses(), (2, '{"text": ["cut')),
        ("/", EXPECTED_FORM_RESPONSES, (4, "user_text=")),
        ("/invocations", EXPECTED_TABLE_RESPONSES, (7, None)),
    ],
)
def test_each_request_is_served_or_rejected_exactly_once(
    spark, run_with_a_crash, tables, endpoint, answers, rejected
):
    model = load_model(spark, tables, "m-1")
    job = run_with_a_crash(
        EndpointServer, "score_requests", REQUEST_BATCHES, model, endpoint
    )
    assert_rows(job.result(), answers)
    assert_rows(job.rejected.read().select("request_id", "body"), [rejected])


def get_expected_daily_counts():
    text_counts, request_counts = Counter(), Counter()
    for request_id, received_at, _, _ in REQUESTS:
        keys = [
            (received_at.date(), predict_with_sample_model(text))
            for text in TEXTS_BY_REQUEST_ID[request_id]
        ]
        text_counts.update(keys)
        request_counts.update(set(keys))
    return [(*key, text_counts[key], request_counts[key]) for key in text_counts]


def test_late_requests_are_counted_by_event_date(spark, run_with_a_crash, tables):
    model = load_model(spark, tables, "m-1")
    job = run_with_a_crash(
        DailyPredictionCounts, "score_requests", REQUEST_BATCHES, model
    )
    assert_rows(job.result(), get_expected_daily_counts())


def test_all_endpoints_with_non_utc_session_time_zone(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    append_parquet_file(tables, "score_requests", REQUESTS * 2)
    assert_rows(
        streams.serve_predict_stream(session, tables), get_expected_predict_responses()
    )
    assert_rows(streams.serve_form_stream(session, tables), EXPECTED_FORM_RESPONSES)
    assert_rows(
        streams.serve_invocations_stream(session, tables), EXPECTED_TABLE_RESPONSES
    )
    assert_rows(
        streams.stream_prediction_counts(session, tables), get_expected_daily_counts()
    )


def test_logged_requests_are_scored_with_staging_model(spark, data_dir, tmp_path):
    staging_sql = "SELECT arg_max(model_id, version) FROM model_versions WHERE current_stage = 'Staging'"
    [(model_id,)], _ = run_sql(
        data_dir, f"{staging_sql} AND name = '{SERVED_MODEL_NAME}'"
    )
    (model_row,) = [
        row for row in read_rows(data_dir, "models") if row["model_id"] == model_id
    ]
    terms = {
        r["term"]: r
        for r in read_rows(data_dir, "model_terms")
        if r["model_id"] == model_id
    }
    lexicon_rows = read_rows(data_dir, "sentiment_lexicon")
    lexicon = {row["token"]: (row["kind"], row["strength"]) for row in lexicon_rows}
    requests = [
        row
        for row in read_rows(data_dir, "score_requests")
        if row["endpoint"] == "/predict"
    ]

    expected = set()
    for request in requests:
        for position, text in enumerate(
            plain.parse_request_texts("/predict", request["body"]) or []
        ):
            scores = plain.compute_class_scores(text, model_row, terms, lexicon)
            expected.add(
                (request["request_id"], position, text, max(scores, key=scores.get))
            )
    assert_rows(streams.serve_predict_stream(spark, data_dir, str(tmp_path)), expected)
    assert any(
        tmp_path.glob("checkpoint/state/**/*.changelog")
    ), "the state is kept in RocksDB"
