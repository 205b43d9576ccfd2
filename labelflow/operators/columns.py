"""Finding the text and label columns of an input whose header is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    nullifzero,
    reverse,
    size,
    transform,
)

from labelflow.errors import ColumnMappingError


@dataclass(frozen=True)
class ColumnRole:
    """The names that a column goes by, best first, and where to look if none is present.

    Names are compared ignoring case; among equal names the last one counts.
    """

    names: tuple[str, ...]
    default_position: int

    def position_in(self, header: Sequence[str]) -> int:
        """The column's position in one header. It may lie beyond the header's end."""
        positions = {name.lower(): position for position, name in enumerate(header)}
        return next(
            (positions[n] for n in self.names if n in positions), self.default_position
        )

    def position_column(self, header: Column) -> Column:
        """The same for a column of headers."""
        backwards = reverse(transform(header, lambda name: lower(name)))
        found = [
            size(header) - nullifzero(array_position(backwards, n)) for n in self.names
        ]
        return coalesce(*found, lit(self.default_position)).cast("int")


TEXT = ColumnRole(("text", "statement"), 0)
LABEL = ColumnRole(("label", "status"), 1)


def find_columns(header: Sequence[str]) -> tuple[int, int]:
    """The positions of the text and the label column."""
    text = TEXT.position_in(header)
    label = LABEL.position_in(header)
    if text == label or max(text, label) >= len(header):
        raise ColumnMappingError(
            f"cannot tell a text and a label column among {list(header)}"
        )
    return text, label


def as_text_frame(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys and the text to score: the column ``text``, else the only other column."""
    others = [name for name in frame.columns if name not in keys]
    if "text" not in others and len(others) != 1:
        raise ColumnMappingError(
            f"expected a column 'text' or a single column, found {others}"
        )
    named = frame if "text" in others else frame.withColumnRenamed(others[0], "text")
    return named.select(*keys, col("text").cast("string"))
