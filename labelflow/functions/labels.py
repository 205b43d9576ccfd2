"""Parse the allowed-labels validation setting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    from_json,
    sort_array,
    split,
    transform,
    when,
)

from labelflow.functions.common import string_array
from labelflow.functions.text import or_empty, strip_space
from labelflow.settings import EXPECTED_LABELS

# Match exactly one JSON string array. Spark's parser alone would partially parse malformed input.
_JSON_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_LIST = rf"\A\[{_JSON_WHITESPACE}(?:{_STRING}{_JSON_WHITESPACE}(?:,{_JSON_WHITESPACE}{_STRING}{_JSON_WHITESPACE})*+)?\]\z"


def allowed_labels(setting: Column, default: Sequence[str] = EXPECTED_LABELS) -> Column:
    """Parse a setting into a sorted array of distinct allowed labels.

    A blank setting falls back to ``default``, and a JSON string array is used as is. Anything else
    is parsed as a comma-separated list, with items trimmed and empty items dropped.
    """
    trimmed = strip_space(or_empty(setting))
    json_labels = from_json(when(trimmed.rlike(_JSON_LIST), trimmed), "array<string>")
    csv_labels = array_remove(transform(split(trimmed, ","), strip_space), "")
    labels = coalesce(
        when(trimmed == "", string_array(default)), json_labels, csv_labels
    )
    return sort_array(array_distinct(labels))
