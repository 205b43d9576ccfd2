"""Write reports as JSON and CSV."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    count,
    create_map,
    length,
    lit,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)

from labelflow.cluster import files
from labelflow.cluster.sizing import SizedFrame, measure_size

# RFC 4180 quoting that preserves surrounding whitespace and distinguishes empty strings from null.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MAX_SINGLE_ROW_BYTES = 16 * 2**20


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a fixed-size document as a single JSON file."""
    files.write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    return json.loads(files.read_bytes(spark, path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    df.write.json(path, ignoreNullFields=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files, each with a header."""
    df.write.options(**CSV_DIALECT).csv(path)


class JsonContainer(NamedTuple):
    """A JSON object or array with one member for each row whose ``text`` is not null."""

    brackets: str
    text: Column
    order: Column


JsonDocument = JsonContainer | Mapping[str, JsonContainer]


def _strip_brackets(collection: Column) -> Column:
    json_text = to_json(collection)
    return substr(json_text, lit(2), length(json_text) - 2)


def json_object(key: Column, value: Column, *order: Column) -> JsonContainer:
    """Build a JSON object from rows with a non-null key, sorted ascending by ``order`` and key."""
    string_key = key.cast("string")
    member = when(key.isNotNull(), _strip_brackets(create_map(string_key, value)))
    return JsonContainer("{}", member, struct(*order, string_key.alias("name")))


def json_list(value: Column) -> JsonContainer:
    """Build a JSON array of the non-null values in ascending order."""
    return JsonContainer(
        "[]", when(value.isNotNull(), _strip_brackets(array(value))), value
    )


def _flatten_document(document: JsonDocument) -> list[str | JsonContainer]:
    """Flatten a document into a template of literal JSON text and container placeholders."""
    if isinstance(document, JsonContainer):
        return [document.brackets[0], document, document.brackets[1]]
    fields = (
        [",", f"{json.dumps(name)}:", *_flatten_document(container)]
        for name, container in document.items()
    )
    return ["{", *list(chain.from_iterable(fields))[1:], "}"]


def _write_sorted_parts(
    entries_df: DataFrame, container: JsonContainer
) -> list[files.FileHead]:
    """Write sorted, comma-separated members and return byte ranges excluding the final comma."""
    spark = entries_df.sparkSession
    members_df = entries_df.select(
        container.order.alias("order"), container.text.alias("text")
    )
    path = files.scratch_path(spark, "members")
    members_df.dropna(subset="text").orderBy("order").select("text").write.text(
        path, lineSep=","
    )
    parts = [part for part in files.list_file_sizes(spark, path, "part-*") if part.size]
    return parts[:-1] + [
        last_part._replace(size=last_part.size - 1) for last_part in parts[-1:]
    ]


def write_documents(
    entries: SizedFrame,
    folder: str,
    documents: Mapping[str, JsonDocument],
    unless_empty: bool = False,
) -> None:
    """Render each document from ``entries`` and write it as a single-line ``<name>.json`` file.

    Small inputs are aggregated into one row. Large inputs are range-partitioned and sorted, and the
    part files are streamed into the output in order. Both paths produce identical bytes.
    """
    spark = entries.frame.sparkSession
    templates = list(map(_flatten_document, documents.values()))
    containers = [
        segment
        for template in templates
        for segment in template
        if isinstance(segment, JsonContainer)
    ]
    if entries.bytes > MAX_SINGLE_ROW_BYTES:
        entries = measure_size(entries.frame)
    with files.scratch_scope():
        if entries.bytes > MAX_SINGLE_ROW_BYTES:
            row_count, contents = entries.rows, (
                _write_sorted_parts(entries.frame, container)
                for container in containers
            )
        else:
            pairs = (
                struct(container.order.alias("order"), container.text.alias("text"))
                for container in containers
            )
            agg_exprs = (
                array_join(sort_array(collect_list(pair))["text"], ",")
                for pair in pairs
            )
            row_count, *texts = entries.frame.agg(count("*"), *agg_exprs).collect()[0]
            contents = ([text.encode()] for text in texts)
        for name, template in zip(
            documents, templates if row_count or not unless_empty else []
        ):
            chunks = (
                [segment.encode()] if isinstance(segment, str) else next(contents)
                for segment in template
            )
            files.write_bytes(
                spark, f"{folder}/{name}.json", *chain.from_iterable(chunks)
            )
