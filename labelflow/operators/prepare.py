"""Prepare raw labelled rows for dataset splitting and model training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, count_if, md5, when

from labelflow.cluster.joins import join_lookup
from labelflow.cluster.ordering import with_rank
from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.functions.common import sum_or_zero
from labelflow.functions.text import clean_strict, is_placeholder_text
from labelflow.operators.dedup import MIN_CLASS_ROWS, Cleaner, clean_rows, group_by_text


@dataclass(frozen=True)
class FunnelCounts:
    """Counts of rows dropped at each stage. ``n_classes`` includes classes dropped as too small."""

    raw_rows: int
    dropped_bad_text: int
    dropped_label_na: int
    dropped_duplicates: int
    n_classes: int
    dropped_tiny_class_rows: int
    rows_after_clean: int


@dataclass(frozen=True)
class PreparedData:
    """Cleaned, deduplicated and encoded rows.

    ``rows`` has the order columns, ``text``, its MD5 ``text_hash``, ``label`` and ``label_id``.
    ``labels`` has ``label``, ``label_id``, ``row_count`` and ``dropped`` for every encoded label.
    ``classes`` is the subset of labels that were not dropped.
    """

    rows: DataFrame
    order: tuple[str, ...]
    labels: SizedFrame
    classes: SizedFrame
    funnel: FunnelCounts


def _sum_where(condition: Column, col_name: str) -> Column:
    return sum_or_zero(when(condition, col(col_name)))


def _encode_labels(label_counts: SizedFrame) -> SizedFrame:
    """Assign label IDs in code-point order, before small classes are dropped."""
    encoded = with_rank(label_counts, ["label"], "place").select(
        "label",
        (col("place") - 1).cast("int").alias("label_id"),
        "row_count",
        (col("row_count") < MIN_CLASS_ROWS).alias("dropped"),
    )
    is_retained = ~col("dropped")
    return stage(
        encoded,
        "labels",
        classes=count_if(is_retained),
        class_rows=_sum_where(is_retained, "row_count"),
    )


def prepare(
    df: DataFrame, order: Sequence[str], cleaner: Cleaner = clean_strict
) -> PreparedData:
    """Clean, filter, deduplicate and encode labelled rows, shuffling the texts only once."""
    groups = stage(
        group_by_text(clean_rows(df, order, cleaner), order).withColumn(
            "text_hash", md5("text")
        ),
        "prepared",
        raw=sum_or_zero("raw_rows"),
        bad=_sum_where(is_placeholder_text(col("text")), "raw_rows"),
        usable=sum_or_zero("copies"),
        kept=count("label"),
        # Only used to choose the label sort strategy, so an approximate count is enough.
        labels=approx_count_distinct("label", rsd=0.2),
    )
    metrics = groups.figures
    deduplicated = groups.frame.filter(col("label").isNotNull())
    label_counts = deduplicated.groupBy("label").agg(count("*").alias("row_count"))
    labels = _encode_labels(replace(groups, frame=label_counts, rows=metrics["labels"]))
    retained_row_count = labels.figures["class_rows"]
    classes = replace(
        labels,
        frame=labels.frame.filter(~col("dropped")).drop("dropped"),
        rows=labels.figures["classes"],
    )
    encoded = join_lookup(
        deduplicated,
        classes.derived(classes.frame.select("label", "label_id")),
        ["label"],
    )
    funnel = FunnelCounts(
        raw_rows=metrics["raw"],
        dropped_bad_text=metrics["bad"],
        dropped_label_na=metrics["raw"] - metrics["bad"] - metrics["usable"],
        dropped_duplicates=metrics["usable"] - metrics["kept"],
        n_classes=labels.rows,
        dropped_tiny_class_rows=metrics["kept"] - retained_row_count,
        rows_after_clean=retained_row_count,
    )
    prepared_rows = encoded.select(*order, "text", "text_hash", "label", "label_id")
    return PreparedData(prepared_rows, tuple(order), labels, classes, funnel)
