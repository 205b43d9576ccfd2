"""DuckDB SQL equivalents of the scoring queries."""

from labelflow.queries.features_sql import (
    NEW_TEXTS,
    RAW_STATEMENTS,
    compounds_sql,
    word_counts_sql,
)
from labelflow.queries.preparation_sql import PREPARATION_CTES, clean_text_sql
from labelflow.queries.tracking_sql import LABEL_SCORES_CTES

_SERVED_VERSIONS = "FROM model_versions WHERE name = 'statement-classifier'"
_STAGED_VERSION = (
    f"{_SERVED_VERSIONS} AND current_stage = 'Staging' ORDER BY version DESC LIMIT 1"
)
_LATEST_VERSION = f"{_SERVED_VERSIONS} ORDER BY version DESC LIMIT 1"


def _scores_sql(texts: str, versions: str) -> str:
    """Build SQL for each ``label``'s ``score`` and ``rank`` per text and model ``version``."""
    return f"""
    WITH chosen AS (FROM ({versions}) JOIN models USING (model_id)),
    weighted AS (
        SELECT row_id, version, coefs, (1 + ln(occurrences)) * idf AS raw
        FROM ({word_counts_sql(texts, "(SELECT max(ngram_max) FROM chosen)")})
        JOIN model_terms USING (term) JOIN chosen USING (model_id)
        WHERE n BETWEEN ngram_min AND ngram_max
    ),
    products AS (
        SELECT row_id, version, place, sum(raw * coef) / sqrt(sum(raw * raw)) AS product
        FROM (SELECT *, unnest(coefs) AS coef, generate_subscripts(coefs, 1) AS place FROM weighted)
        GROUP BY ALL
    ),
    class_rows AS (
        SELECT *, unnest(classes, recursive := true), generate_subscripts(classes, 1) AS place
        FROM chosen
    )
    SELECT row_id, version, label,
        intercept
            + sentiment_coef * (compound * sentiment_weight - sentiment_mean) / sentiment_scale
            + coalesce(product, 0) AS score,
        (row_number() OVER (PARTITION BY row_id, version ORDER BY score DESC, place))::INTEGER
            AS rank
    FROM (SELECT *, unnest((SELECT list(version) FROM chosen)) AS version FROM ({compounds_sql(texts)}))
    JOIN class_rows USING (version) LEFT JOIN products USING (row_id, version, place)"""


def _predictions_sql(texts: str, versions: str = _STAGED_VERSION) -> str:
    scores_query = _scores_sql(texts, versions)
    return f"(SELECT row_id, version, label AS prediction FROM ({scores_query}) WHERE rank = 1)"


STAGED_PREDICTIONS = f"""
SELECT text_id, text, version, prediction
FROM new_texts JOIN {_predictions_sql(NEW_TEXTS)} ON row_id = text_id"""

PREDICTIONS_AFTER_CLEANING = f"""
WITH tidy AS (SELECT text_id AS row_id, {clean_text_sql("text")} AS text FROM new_texts)
SELECT row_id AS text_id, text AS cleaned_text, prediction
FROM tidy JOIN {_predictions_sql("tidy")} USING (row_id)"""

DECISION_SCORES = f"""
SELECT row_id AS text_id, label, score, rank FROM ({_scores_sql(NEW_TEXTS, _STAGED_VERSION)})"""

CLEANING_SHIFT = f"""
WITH {PREPARATION_CTES}
SELECT served.prediction AS raw_prediction, tidied.prediction AS cleaned_prediction,
    count(*) AS row_count, count(*) FILTER (status = served.prediction) AS raw_correct,
    count(*) FILTER (status = tidied.prediction) AS cleaned_correct
FROM statements
JOIN {_predictions_sql(RAW_STATEMENTS)} AS served USING (row_id)
JOIN {_predictions_sql("cleaned")} AS tidied USING (row_id)
GROUP BY ALL"""


def _evaluation_sql(versions: str) -> str:
    return f"""{PREPARATION_CTES},
    outcomes AS (
        SELECT version AS run_id, row_id, label AS true_label, prediction AS predicted_label
        FROM prepared JOIN {_predictions_sql("prepared", versions)} USING (row_id)
    ), {LABEL_SCORES_CTES}"""


STAGED_LABEL_SCORES = f"WITH {_evaluation_sql(_STAGED_VERSION)} SELECT * EXCLUDE (run_id) FROM label_scores"

VERSION_COMPARISON = f"""
WITH {_evaluation_sql(_SERVED_VERSIONS)},
overall AS (
    SELECT run_id AS version, sum(support)::BIGINT AS row_count,
        sum(correct) / sum(support) AS accuracy, avg(f1) AS macro_f1
    FROM label_scores GROUP BY run_id
),
baseline AS (FROM outcomes WHERE run_id = (SELECT version {_STAGED_VERSION})),
changes AS (
    SELECT outcomes.run_id AS version,
        sum((outcomes.predicted_label <> baseline.predicted_label)::INTEGER)::BIGINT AS changed_rows
    FROM outcomes LEFT JOIN baseline USING (row_id) GROUP BY ALL
)
FROM (SELECT version, current_stage {_SERVED_VERSIONS})
JOIN overall USING (version) JOIN changes USING (version)"""

RESCORED_PREDICTIONS = f"""
SELECT row_id AS text_id, later.version, later.prediction, earlier.version AS previous_version,
    earlier.prediction AS previous_prediction, later.prediction <> earlier.prediction AS changed
FROM {_predictions_sql(NEW_TEXTS, _LATEST_VERSION)} AS later
JOIN {_predictions_sql(NEW_TEXTS)} AS earlier USING (row_id)"""
