"""Test that scoring request parsing matches Python's JSON and form parsers."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, spark_partition_id

from labelflow.functions.labels import allowed_labels
from labelflow.operators.requests import parse_requests, explode_texts
from labelflow.queries import scoring
from labelflow.sources.tables import SCHEMAS
from tests import plain
from tests.samples import NOON
from tests.support import assert_rows, frame, read_rows, make_texts_df

# Synthetic request bodies; most are deliberately malformed.
REQUEST_BODIES = {
    "/predict": [
        '{"text": ["a", "", "\\u00e9\\n\\ud83d\\ude00"], "other": {"text": 1}}',
        ' {"text": ["a"]}\n',
        '{"text": ["a"], "text": ["b"]}',
        '{"text": ["a"], "other": {"k": 1, "k": 2}}',
        '{"text": []}',
        '{"text": "a"}',
        '{"text": "[\\"a\\"]"}',
        '{"text": ["a", null]}',
        '{"text": ["a", 1]}',
        '{"text": [["a"]]}',
        '{"Text": ["a"]}',
        '[{"text": ["a"]}]',
        '{"text": ["a"]',
        '{"text": ["a"], "cut',
        '{"text": ["a"]} trailing',
        '{"text": ["a"]}, {"text": ["b"]}',
        '{"text": ["a"],}',
        '{"text": ["raw\nbreak"]}',
        "{'text': ['a']}",
        "null",
        '{"text":["a"]}],"x":[',
    ],
    "/": [
        "user_text=a+b%20c%C3%A9",
        "user_text=first&x=1&user_text=last=",
        "user_text=first&user_text=",
        "user_text=first&user_text",
        "user%5Ftext=encoded+name",
        "user_text=100%&y=%",
        "user_text=%zz%4%%41%-1%+1",
        "user_text=%FF%C3%E2%82a%ED%A0%80%F0%9F%98",
        "user_text=é%C3é😀",
        "user_text=+",
        "User_text=a;user_text=b",
    ],
    "/invocations": [
        '{"dataframe_records": [{"text": "a", "n": 1}, {"only": "b"}]}',
        '{"dataframe_records": [{"a": "x", "b": "y"}]}',
        '{"dataframe_records": [{"text": null, "b": "y"}]}',
        '{"dataframe_records": [{"text": 5}]}',
        '{"dataframe_records": [{}]}',
        '{"dataframe_records": ["a"]}',
        '{"dataframe_records": {"text": "a"}}',
        '{"dataframe_records": [], "dataframe_split": {"columns": ["text"], "data": [["a"]]}}',
        '{"dataframe_split": {"columns": ["n", "text"], "data": [[1, "a"], [null, ""]]}}',
        '{"dataframe_split": {"columns": [0], "data": [["a"]], "index": [7]}}',
        '{"dataframe_split": {"columns": ["a", "b"], "data": [["x", "y"]]}}',
        '{"dataframe_split": {"columns": ["text", "n"], "data": [["a", 1], ["b"]]}}',
        '{"dataframe_split": {"columns": ["text"], "data": ["a"]}}',
        '{"dataframe_split": {"columns": [], "data": [[]]}}',
        '{"dataframe_split": {"data": [["a"]]}}',
        '{"inputs": ["a"]}',
        '{"dataframe_records": [{"text": "a", "other": {"k": 1, "k": 2}}]}',
    ],
    "/predict/": ['{"text": ["a"]}'],
}


def decode_request(request_id, endpoint, body):
    texts = plain.parse_request_texts(endpoint, body)
    return request_id, endpoint, texts is not None, texts


def test_parses_and_deduplicates_edge_case_requests(spark):
    requests = [
        (endpoint, body)
        for endpoint, bodies in REQUEST_BODIES.items()
        for body in [None, "", *bodies]
    ]
    rows = [(request_id, NOON, *request) for request_id, request in enumerate(requests)]
    parsed_df = parse_requests(frame(spark, rows * 2, SCHEMAS["score_requests"]))
    expected = [
        decode_request(request_id, *request)
        for request_id, request in enumerate(requests)
    ]
    assert_rows(
        parsed_df.select("request_id", "endpoint", "accepted", "texts"), expected
    )


def test_parses_logged_requests(spark, data_dir):
    logged_rows = read_rows(data_dir, "score_requests")
    requests = {
        (row["request_id"], row["endpoint"], row["body"]) for row in logged_rows
    }
    assert_rows(
        scoring.parse_score_requests(spark, data_dir),
        [decode_request(*request) for request in requests],
    )


def fuzz_documents(documents, count):
    """Yield sampled documents with up to two JSON fragments appended or randomly inserted."""
    rng = random.Random(9)
    fragments = [
        *'[]{}",: \\',
        '],"x":[',
        ']},{"value":[',
        '"text":',
        ',"k":1,"k":2',
        "NaN",
        '"b",',
    ]
    for document in rng.choices(documents, k=count):
        for _ in range(rng.randrange(3)):
            offset = rng.choice([len(document), rng.randrange(len(document))])
            document = document[:offset] + rng.choice(fragments) + document[offset:]
        yield document


def test_parses_fuzzed_requests(spark):
    endpoints = "/predict", "/invocations"
    requests = [
        (endpoint, body)
        for endpoint in endpoints
        for body in fuzz_documents(REQUEST_BODIES[endpoint], 3000)
    ]
    rows = [(request_id, NOON, *request) for request_id, request in enumerate(requests)]
    parsed_df = parse_requests(frame(spark, rows, SCHEMAS["score_requests"]))
    expected = [
        decode_request(request_id, *request)
        for request_id, request in enumerate(requests)
    ]
    assert_rows(
        parsed_df.select("request_id", "endpoint", "accepted", "texts"), expected
    )


def test_parses_fuzzed_label_settings(spark):
    settings = [
        '["a"]],"x":[',
        *fuzz_documents(['["a"]', '[ "a\\n" , "\\u00e9"]', "[]"], 3000),
    ]
    parsed_df = make_texts_df(spark, settings).select(
        "row_id", allowed_labels(col("text"))
    )
    assert_rows(
        parsed_df,
        enumerate(sorted(plain.allowed_labels(setting)) for setting in settings),
    )


def test_large_requests_are_accepted_and_spread_across_partitions(spark):
    text_batches = [["a" * 21_000_000], ["b"] * 1000, ["half a pair: \ud800"]]
    rows = [
        (n, NOON, "/predict", json.dumps({"text": texts}))
        for n, texts in enumerate(text_batches)
    ]
    texts_df = explode_texts(
        parse_requests(frame(spark, rows, SCHEMAS["score_requests"]))
    )
    by_request = texts_df.withColumn("task", spark_partition_id()).groupBy("request_id")
    stats_df = by_request.agg(F.sum(length("text")), count_distinct("task") > 1)
    assert_rows(stats_df, [(0, 21_000_000, False), (1, 1000, True), (2, 14, False)])
