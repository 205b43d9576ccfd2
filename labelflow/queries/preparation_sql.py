"""DuckDB SQL equivalents of the preparation queries."""

from labelflow.queries.validation_sql import WHITESPACE_CHARS

_PLACEHOLDERS = "('', 'nan', 'none', 'null')"


def lowercase_sql(text: str) -> str:
    """Build SQL for full Unicode lowercasing, including two cases DuckDB's lower() misses."""
    dotted_i_sql = f"replace(coalesce({text}, ''), 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_sql}, '([\p{{Lu}}\p{{Ll}}])Σ(\PL|$)', '\1ς\2', 'g'))"


def clean_text_sql(text: str) -> str:
    """Build the SQL expression for strict text cleaning."""
    result = lowercase_sql(text)
    for pattern in (
        rf"(http|www\.)[^{WHITESPACE_CHARS}]+",
        r"@[\pL\pN_]+",
        r"#[\pL\pN_]+",
        r"""[^a-z0-9.,!?''"-]+""",
    ):
        result = f"regexp_replace({result}, '{pattern}', ' ', 'g')"
    return f"trim({result}, ' ')"


# Preprocessing steps as a chain of CTEs, ending in `prepared`.
PREPARATION_CTES = f"""
cleaned AS MATERIALIZED (
    SELECT row_id, {clean_text_sql("statement")} AS text, status AS label FROM statements
),
usable AS (FROM cleaned WHERE text NOT IN {_PLACEHOLDERS} AND label IS NOT NULL),
kept AS (
    SELECT min(row_id) AS row_id, text, arg_min(label, row_id) AS label, count(*) AS copies
    FROM usable GROUP BY text
),
label_ids AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id,
        count(*) AS row_count, count(*) < 2 AS dropped
    FROM kept GROUP BY label
),
prepared AS (
    SELECT row_id, text, label, label_id FROM kept JOIN label_ids USING (label) WHERE NOT dropped
)"""

STRICTLY_CLEANED = f"WITH {PREPARATION_CTES} SELECT row_id, text FROM cleaned"

LIGHTLY_CLEANED = f"""
SELECT row_id,
    trim(
        regexp_replace(replace(coalesce(statement, ''), chr(8203), ''), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' '
    ) AS text,
    lower(text) IN {_PLACEHOLDERS} AS bad_text
FROM statements"""

DEDUPLICATED_ROWS = f"WITH {PREPARATION_CTES} FROM kept"

LABEL_MAPPING = f"WITH {PREPARATION_CTES} FROM label_ids"

PREPARED_ROWS = f"WITH {PREPARATION_CTES} FROM prepared"

ROW_OUTCOMES = f"""
WITH {PREPARATION_CTES}
SELECT cleaned.row_id,
    CASE WHEN text IN {_PLACEHOLDERS} THEN 'bad_text'
        WHEN cleaned.label IS NULL THEN 'missing_label'
        WHEN kept.row_id < cleaned.row_id THEN 'duplicate'
        WHEN dropped THEN 'tiny_class'
        ELSE 'kept' END AS outcome,
    CASE WHEN outcome = 'duplicate' THEN kept.row_id END AS duplicate_of
FROM cleaned LEFT JOIN label_ids USING (label) LEFT JOIN kept USING (text)"""

LABEL_CONFLICTS = f"""
WITH {PREPARATION_CTES}
SELECT kept.row_id AS kept_row_id, text, kept.label AS kept_label,
    list_sort(list(DISTINCT usable.label)) AS labels, count(*) AS row_count,
    count(*) FILTER (usable.label <> kept.label) AS overruled_rows
FROM usable JOIN kept USING (text) GROUP BY ALL HAVING overruled_rows > 0"""

FUNNEL = f"""
SELECT count(*) AS raw_rows,
    count(*) FILTER (outcome = 'bad_text') AS dropped_bad_text,
    count(*) FILTER (outcome = 'missing_label') AS dropped_label_na,
    count(*) FILTER (outcome = 'duplicate') AS dropped_duplicates,
    (SELECT count(*) FROM ({LABEL_MAPPING})) AS n_classes,
    count(*) FILTER (outcome = 'tiny_class') AS dropped_tiny_class_rows,
    count(*) FILTER (outcome = 'kept') AS rows_after_clean,
    (rows_after_clean * 4 // 5) * 9 // 10 AS train_rows,
    rows_after_clean * 4 // 5 - train_rows AS val_rows,
    rows_after_clean - train_rows - val_rows AS test_rows
FROM ({ROW_OUTCOMES})"""


def _apportion_sql(source: str, count_col: str, fraction: str, alias: str) -> str:
    return f"""
    SELECT * EXCLUDE (total, wanted, whole, remainder),
        (whole + (row_number() OVER (ORDER BY remainder DESC, label_id)
            <= wanted - sum(whole) OVER ())::INTEGER)::BIGINT AS {alias}
    FROM (
        SELECT *, sum({count_col}) OVER () AS total, total * {fraction} AS wanted,
            {count_col} * wanted // total AS whole, {count_col} * wanted % total AS remainder
        FROM {source}
    )"""


SPLIT_CLASS_COUNTS = f"""
WITH {PREPARATION_CTES},
fitted AS ({_apportion_sql("label_ids WHERE NOT dropped", "row_count", "4 // 5", "fit_rows")}),
trained AS ({_apportion_sql("fitted", "fit_rows", "9 // 10", "train_rows")})
SELECT label_id, label, train_rows, fit_rows - train_rows AS val_rows,
    row_count - fit_rows AS test_rows
FROM trained"""

CLASS_WEIGHTS = f"""
SELECT label, label_id, train_rows + val_rows AS fit_rows,
    sum(train_rows + val_rows) OVER () / (count(*) OVER () * fit_rows) AS weight
FROM ({SPLIT_CLASS_COUNTS})"""
