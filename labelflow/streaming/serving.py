"""Streaming jobs that serve scoring requests with a model loaded once at startup."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from labelflow.cluster.session import run_concurrently
from labelflow.functions.common import utc_date
from labelflow.functions.requests import (
    FORM_ENDPOINT,
    INVOCATIONS_ENDPOINT,
    PREDICT_ENDPOINT,
)
from labelflow.operators.classifier import Classifier
from labelflow.operators.requests import (
    REQUEST_TEXT_KEYS,
    parse_requests,
    explode_texts,
)
from labelflow.operators.scoring import predict
from labelflow.sources.stored import AppendTable, UpsertTable, make_sum_merger
from labelflow.streaming.job import StatefulJob


def _build_predict_responses(requests: DataFrame, predicted: DataFrame) -> DataFrame:
    return predicted


def _build_form_responses(requests: DataFrame, predicted: DataFrame) -> DataFrame:
    responses = predicted.withColumnsRenamed(
        {"text": "user_text", "prediction": "result"}
    )
    return _union_rejected_requests(responses, requests)


def _build_table_responses(requests: DataFrame, predicted: DataFrame) -> DataFrame:
    ordered_predictions = sort_array(collect_list(struct("position", "prediction")))[
        "prediction"
    ]
    return _union_rejected_requests(
        predicted.groupBy("request_id").agg(ordered_predictions.alias("predictions")),
        requests,
    )


def _union_rejected_requests(responses: DataFrame, requests: DataFrame) -> DataFrame:
    rejected = requests.filter(~col("accepted")).select("request_id", "accepted")
    return responses.withColumn("accepted", lit(True)).unionByName(rejected, True)


class _ResponseSpec(NamedTuple):
    schema: str
    build: Callable[[DataFrame, DataFrame], DataFrame]


_RESPONSE_SPECS = {
    PREDICT_ENDPOINT: _ResponseSpec(
        "position int, text string, prediction string", _build_predict_responses
    ),
    FORM_ENDPOINT: _ResponseSpec(
        "accepted boolean, user_text string, result string", _build_form_responses
    ),
    INVOCATIONS_ENDPOINT: _ResponseSpec(
        "accepted boolean, predictions array<string>", _build_table_responses
    ),
}
ENDPOINTS = tuple(_RESPONSE_SPECS)


class EndpointServer(StatefulJob):
    """Serves each request to a single endpoint exactly once, even with late or duplicate delivery."""

    def __init__(
        self, spark: SparkSession, folder: str, model: Classifier, endpoint: str
    ):
        super().__init__(spark, folder)
        self.model = model
        self.endpoint = endpoint
        self._reply = _RESPONSE_SPECS[endpoint]
        schema = f"request_id bigint, {self._reply.schema}"
        self.answers = AppendTable(spark, f"{folder}/answers", schema)
        self.rejected = AppendTable(
            spark,
            f"{folder}/rejected",
            "request_id bigint, received_at timestamp, body string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        requests = parse_requests(stream.filter(col("endpoint") == self.endpoint))
        return requests.withColumn("body", when(~col("accepted"), col("body")))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        predicted = predict(explode_texts(batch), REQUEST_TEXT_KEYS, self.model)
        run_concurrently(
            self.spark,
            [
                partial(
                    self.answers.write, batch_id, self._reply.build(batch, predicted)
                ),
                partial(self.rejected.write, batch_id, batch.filter(~col("accepted"))),
            ],
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class DailyPredictionCounts(StatefulJob):
    """Counts texts and requests across all endpoints by UTC day and prediction."""

    def __init__(self, spark: SparkSession, folder: str, model: Classifier):
        super().__init__(spark, folder)
        self.model = model
        schema = "day date, prediction string, text_count bigint, request_count bigint"
        self.counts = UpsertTable(
            spark, f"{folder}/counts", schema, make_sum_merger("day", "prediction")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        day = utc_date(col("received_at"))
        return parse_requests(stream).select("request_id", day.alias("day"), "texts")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        counts = (
            predict(explode_texts(batch, "day"), REQUEST_TEXT_KEYS, self.model)
            .groupBy("day", "prediction")
            .agg(
                count("*").alias("text_count"),
                count_distinct("request_id").alias("request_count"),
            )
        )
        self.counts.write(batch_id, counts)

    def result(self) -> DataFrame:
        return self.counts.read()
