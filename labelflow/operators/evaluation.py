"""Classification metrics.

Predictions are aggregated once into confusion counts, and every metric is derived from those.
``group_cols`` names the columns that identify separately evaluated runs or models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from labelflow.functions.common import safe_ratio
from labelflow.operators.redeliveries import deduplicate_by_keys
from labelflow.settings import QualityGate

TEST_METRICS = ("test_accuracy", "test_macro_f1")
OUTCOME_COLUMNS = ("true_label", "predicted_label")

_LABEL_METRICS = ("precision", "recall", "f1")
# Added to each row total of the confusion matrix, so that an empty row normalizes to 0.
_ROW_SUM_EPSILON = 1e-9


def get_distinct_outcomes(run_predictions: DataFrame) -> DataFrame:
    """Deduplicate saved test predictions, dropping any with a null label. Supports streaming."""
    return deduplicate_by_keys(
        run_predictions.dropna(subset=OUTCOME_COLUMNS),
        ["run_id", "row_no", *OUTCOME_COLUMNS],
    )


def compute_confusion_counts(
    outcomes: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of each observed (true label, predicted label) pair."""
    return outcomes.groupBy(*group_cols, *OUTCOME_COLUMNS).agg(
        count("*").alias("row_count")
    )


def _correct_row_count() -> Column:
    return when(
        col("true_label") == col("predicted_label"), col("row_count")
    ).otherwise(0)


def with_accuracy(
    counts: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each group's accuracy to its confusion counts."""
    accuracy = F.sum(_correct_row_count()) / F.sum("row_count")
    return counts.join(
        counts.groupBy(*group_cols).agg(accuracy.alias(output_col)), list(group_cols)
    )


def compute_label_scores(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 for every true or predicted label; 0 where undefined."""
    row_count, support, predicted, correct = map(
        col, ("row_count", "support", "predicted", "correct")
    )
    is_true_label = col("side") == 0
    exploded = counts.select(
        "*", posexplode(array(*OUTCOME_COLUMNS)).alias("side", "label")
    )
    marginals = exploded.groupBy(*group_cols, "label").agg(
        F.sum(when(is_true_label, row_count).otherwise(0)).alias("support"),
        F.sum(when(~is_true_label, row_count).otherwise(0)).alias("predicted"),
        F.max(_correct_row_count()).alias("correct"),
    )
    return marginals.withColumns(
        {
            "precision": safe_ratio(correct, predicted),
            "recall": safe_ratio(correct, support),
            "f1": safe_ratio(2 * correct, support + predicted),
        }
    )


def _accuracy() -> Column:
    return safe_ratio(F.sum("correct"), F.sum("support"))


def _macro_f1() -> Column:
    """Average F1 as decimals, so a score at the gate threshold does not depend on row order."""
    twice_correct = (2 * col("correct")).cast("decimal(18, 0)")
    f1 = twice_correct / (col("support") + col("predicted")).cast("decimal(18, 0)")
    return avg(f1.cast("decimal(20, 19)")).cast("double")


def compute_overall_scores(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, accuracy and macro F1 of each group."""
    return (
        compute_label_scores(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("test_rows"),
            _accuracy().alias("test_accuracy"),
            _macro_f1().alias("test_macro_f1"),
        )
    )


def passes_quality_gate(gate: QualityGate) -> Column:
    """Return whether both test metrics meet their thresholds. A null metric fails."""
    meets_accuracy = col("test_accuracy") >= gate.min_accuracy
    meets_macro_f1 = col("test_macro_f1") >= gate.min_macro_f1
    return coalesce(meets_accuracy & meets_macro_f1, lit(False))


def _build_average_aggregates() -> dict[str, list[Column]]:
    """Build the precision, recall, F1 and support aggregates for macro and weighted averages."""
    support = F.sum("support")
    weighted = [F.sum(col(name) * col("support")) / support for name in _LABEL_METRICS]
    return {
        "macro avg": [avg("precision"), avg("recall"), _macro_f1(), support],
        "weighted avg": [*weighted, support],
    }


def _named_struct(names: Sequence[str], values: Sequence[Column]) -> Column:
    return struct(*(value.alias(name) for name, value in zip(names, values)))


def build_classification_report(
    scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return per-label scores together with their macro and support-weighted averages."""
    columns = ["entry", *_LABEL_METRICS, "support"]
    entries = [
        _named_struct(columns, [lit(name), *values])
        for name, values in _build_average_aggregates().items()
    ]
    averages = scores.groupBy(*group_cols).agg(array(*entries).alias("entries"))
    label_scores = scores.withColumnRenamed("label", "entry")
    return label_scores.select(
        *group_cols, lit(False).alias("is_average"), *columns
    ).unionByName(
        averages.select(*group_cols, lit(True).alias("is_average"), inline("entries"))
    )


def build_nested_reports(
    scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's classification report as one nested row, ready to be written as JSON."""
    keys = ["precision", "recall", "f1-score", "support"]
    entry = struct(
        "label",
        _named_struct(keys, [col(name) for name in (*_LABEL_METRICS, "support")]),
    )
    return scores.groupBy(*group_cols).agg(
        map_from_entries(sort_array(collect_list(entry))).alias("labels"),
        _accuracy().alias("accuracy"),
        *(
            _named_struct(keys, values).alias(name)
            for name, values in _build_average_aggregates().items()
        ),
    )


def build_confusion_matrix(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's dense confusion matrix, with a count and row-normalized value per cell.

    The matrix is partitioned by row, and each row is zero-filled in the task that holds it.
    """
    cell = struct("predicted_label", "row_count")
    sparse_rows = counts.groupBy(*group_cols, "true_label").agg(
        map_from_entries(collect_list(cell)).alias("cells"),
        F.sum("row_count").alias("total"),
    )
    all_rows = (
        counts.select(*group_cols, explode(array(*OUTCOME_COLUMNS)).alias("label"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_set("label")).alias("labels"))
        .select("*", posexplode("labels").alias("true_index", "true_label"))
    )
    cell_count = coalesce(try_element_at("cells", col("predicted_label")), lit(0))
    row_share = cell_count / (coalesce("total", lit(0)) + _ROW_SUM_EPSILON)
    return (
        all_rows.join(
            sparse_rows.hint("shuffle_hash"), [*group_cols, "true_label"], "left"
        )
        .select("*", posexplode("labels").alias("predicted_index", "predicted_label"))
        .withColumns({"row_count": cell_count, "row_share": row_share})
        .select(
            *group_cols,
            *OUTCOME_COLUMNS,
            "true_index",
            "predicted_index",
            "row_count",
            "row_share",
        )
    )
