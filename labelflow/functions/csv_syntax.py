"""Parse RFC 4180 CSV in a string column, where each value is a file with its own header.

Spark's CSV reader requires one schema for all files and silently repairs malformed quoting, so it
cannot validate files individually. All quantifiers here are possessive, so matching takes linear
time and constant stack space regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    substr,
    transform,
    try_validate_utf8,
    when,
)

# Field values that are treated as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_END = r"(?:\r?\n)"
_FIELD = r'(?>(?:"[^"]*+")++|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_INTEGER = r"\A[+-]?\d{1,18}\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def decode_file(content: Column) -> Column:
    """Decode file bytes as UTF-8 and strip any leading BOM. Return null for invalid UTF-8."""
    text = content.cast("string")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return try_validate_utf8(without_bom)


def is_well_formed(text: Column, max_fields: Column | None = None) -> Column:
    """Return whether all quoting is valid and no record exceeds ``max_fields``, if given."""
    max_delimiters = lit("") if max_fields is None else (max_fields - 1).cast("string")
    prefix = rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"
    suffix = rf"}}+(?:{_LINE_END}|\z))*+\z"
    return regexp_like(text, concat(lit(prefix), max_delimiters, lit(suffix)))


def first_record(text: Column) -> Column:
    """Return the first record, skipping empty lines."""
    return regexp_extract(text, _RECORD, 0)


def has_second_record(text: Column) -> Column:
    """Return whether anything other than empty lines follows the first record."""
    return text.rlike(rf"\A{_LINE_END}*+{_RECORD}{_LINE_END}++(?!\z)")


def split_records(text: Column) -> Column:
    """Split a well-formed file into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record into unquoted field values, preserving whitespace."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return transform(fields, _unquote)


def null_if_missing(value: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~value.isin(*MISSING_MARKERS), value)


def column_name(name: Column, position: Column) -> Column:
    """Return the header name unchanged, or ``Unnamed: <position>`` if it is empty."""
    return when(
        name == "", concat(lit("Unnamed: "), position.cast("string"))
    ).otherwise(name)


def inferred_type(value: Column) -> Column:
    """Aggregate a column to infer its dtype: 'int64' (only without nulls), 'float64' or 'object'."""
    all_integers = bool_and(value.isNotNull() & value.rlike(_INTEGER))
    all_numeric = bool_and(value.isNull() | value.rlike(_DECIMAL))
    return when(all_integers, "int64").when(all_numeric, "float64").otherwise("object")
