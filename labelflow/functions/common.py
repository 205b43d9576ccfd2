"""Small building blocks for column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    convert_timezone,
    from_json,
    lit,
    transform,
    try_divide,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``.

    An expression is otherwise evaluated again wherever it is used, and for every element inside a
    lambda. A column of its own is no safeguard, since the optimizer may inline it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """The quotient as a double, or 0 where the denominator is 0 or either side is null."""
    return coalesce(try_divide(numerator, denominator).cast("double"), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """A sum that is 0, not null, over no values."""
    return coalesce(F.sum(value), lit(0))


def literal(value: object, data_type: str) -> Column:
    """Lists and dictionaries of any size as one constant."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array(values: Iterable[str]) -> Column:
    """A literal array of strings, which may be empty."""
    return literal(list(values), "array<string>")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """The names whose condition is true, in the order given."""
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )


def utc_date(instant: Column) -> Column:
    """The calendar day of an instant in UTC, whatever the session's time zone."""
    return convert_timezone(None, lit("UTC"), instant).cast("date")
