"""Parse scoring request bodies into lists of texts."""

from __future__ import annotations

import json
import sys
from typing import Any, NoReturn

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    get,
    lit,
    regexp_replace,
    split,
    transform,
    try_element_at,
    url_decode,
    when,
)

from labelflow.functions.common import let

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREDICT_ENDPOINT = "/predict"
FORM_ENDPOINT = "/"
INVOCATIONS_ENDPOINT = "/invocations"


def form_decode(value: Column) -> Column:
    """Decode a form-encoded value. An unescaped '%' is kept, and invalid UTF-8 becomes U+FFFD."""
    escaped = regexp_replace(value, r"%(?!\p{XDigit}{2})", "%25")
    # Java decodes the three bytes of an encoded surrogate as one U+FFFD; browsers produce three.
    return url_decode(regexp_replace(escaped, r"(?i)%ED(?=%[AB])", "%FF"))


def form_texts(body: Column) -> Column:
    """Return the last ``user_text`` form field as a one-element array; null if missing or empty."""
    fields = transform(split(body, "&"), lambda field: split(field, "=", 2))
    text_fields = F.filter(fields, lambda field: form_decode(field[0]) == "user_text")
    value = get(try_element_at(text_fields, lit(-1)), 1)
    return let(form_decode(value), lambda text: when(text != "", array(text)))


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


def _extract_table_texts(payload: Any) -> list | None:
    """Extract each row's ``text`` column, or its only column, from a tabular payload."""
    match payload:
        case {"dataframe_records": records}:
            if isinstance(records, list) and all(
                isinstance(row, dict) for row in records
            ):
                return [
                    row.popitem()[1] if len(row) == 1 else row.get("text")
                    for row in records
                ]
        case {"dataframe_split": {"columns": list(names), "data": list(rows)}}:
            text_indices = [
                i for i, name in enumerate(names) if name == "text" or len(names) == 1
            ]
            if text_indices and all(
                isinstance(row, list) and len(row) == len(names) for row in rows
            ):
                return [row[text_indices[-1]] for row in rows]
    return None


def _parse_json_request(endpoint: str | None, body: str | None) -> list[str] | None:
    try:
        payload = json.loads(
            body or "", parse_constant=_reject_json_constant, parse_int=float
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(payload, dict):
        return None
    texts = (
        payload.get("text")
        if endpoint == PREDICT_ENDPOINT
        else _extract_table_texts(payload)
    )
    if not (
        texts
        and isinstance(texts, list)
        and all(isinstance(text, str) for text in texts)
    ):
        return None
    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
    return [
        text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        for text in texts
    ]


def _parse_json_requests(endpoints: pa.Array, bodies: pa.Array) -> pa.Array:
    """Parse requests in Python, as Spark's parser accepts broken JSON and rejects long strings."""
    requests = zip(endpoints.to_pylist(), bodies.to_pylist())
    return pa.array(
        [_parse_json_request(*request) for request in requests], pa.list_(pa.string())
    )


def request_texts(endpoint: Column, body: Column) -> Column:
    """Extract the texts from a request to any endpoint; null if it is malformed or has none."""
    json_body = when(endpoint.isin(PREDICT_ENDPOINT, INVOCATIONS_ENDPOINT), body)
    json_texts = arrow_udf(_parse_json_requests, "array<string>")(endpoint, json_body)
    return when(endpoint == FORM_ENDPOINT, form_texts(body)).otherwise(json_texts)
