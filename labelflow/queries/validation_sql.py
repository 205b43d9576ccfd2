"""The validation queries in DuckDB SQL."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

_ALLOWED_LABELS = """
('Anxiety', 'Bipolar', 'Depression', 'Normal', 'Personality disorder', 'Stress', 'Suicidal')"""

_TEXT_STATS_CTE = f"""
measured AS (
    SELECT row_id, statement AS text, status AS label,
        len(regexp_extract_all(coalesce(statement, ''), '[^{WHITESPACE_CHARS}]+')) AS token_count,
        count(*) OVER (PARTITION BY statement) AS text_copies,
        count(*) OVER (PARTITION BY statement, status) AS pair_copies
    FROM statements
)"""

PROFILE_SQL = f"""
WITH {_TEXT_STATS_CTE},
label_counts AS (SELECT label, count(*) AS n FROM measured WHERE label IS NOT NULL GROUP BY label),
figures AS (
    SELECT count(*) AS num_rows,
        (SELECT count(*) FROM (DESCRIBE statements))::INTEGER AS num_cols,
        count(*) - count(text) AS missing_text,
        count(*) - count(label) AS missing_label,
        count(text) FILTER (token_count = 0) AS empty_after_strip,
        count(DISTINCT label) AS nunique_labels,
        count(*) FILTER (text_copies > 1) AS duplicate_text_rows,
        count(*) FILTER (pair_copies > 1) AS duplicate_text_label_rows,
        count(*) FILTER (token_count < 2) AS too_short_text_rows,
        count(*) FILTER (token_count > 200) AS too_long_text_rows,
        (SELECT coalesce(max(n) / sum(n), 0) FROM label_counts) AS majority_class_proportion,
        count(*) FILTER (label NOT IN {_ALLOWED_LABELS}) AS unknown_rows
    FROM measured
)
SELECT * EXCLUDE (unknown_rows),
    list_filter([
        CASE WHEN missing_text + empty_after_strip > 0 THEN 'empty_text' END,
        CASE WHEN missing_label > 0 THEN 'missing_label' END,
        CASE WHEN nunique_labels < 5 THEN 'too_few_classes' END,
        CASE WHEN unknown_rows > 0 THEN 'unknown_labels' END,
        CASE WHEN duplicate_text_rows > 0 THEN 'duplicate_text' END,
        CASE WHEN duplicate_text_label_rows > 0 THEN 'duplicate_text_label' END,
        CASE WHEN too_short_text_rows > 0 THEN 'too_short_text' END,
        CASE WHEN too_long_text_rows > 0 THEN 'too_long_text' END,
        CASE WHEN majority_class_proportion >= 0.6 AND nunique_labels >= 2
            THEN 'class_imbalance_gt_60pct' END
    ], lambda name: name IS NOT NULL) AS anomalies,
    CASE WHEN len(anomalies) > 0 THEN 'Failed' ELSE 'Success' END AS validation_status
FROM figures"""

LENGTH_STATS_SQL = f"""
WITH {_TEXT_STATS_CTE}
SELECT min(token_count) AS min_tokens, quantile_cont(token_count, 0.25) AS p25,
    quantile_cont(token_count, 0.5) AS median, quantile_cont(token_count, 0.75) AS p75,
    max(token_count) AS max_tokens, avg(token_count) AS mean, stddev_pop(token_count) AS std
FROM measured"""

LENGTH_HISTOGRAM_SQL = f"""
WITH {_TEXT_STATS_CTE},
ranged AS (
    SELECT token_count,
        CASE WHEN min(token_count) OVER () = max(token_count) OVER () THEN 0.5 ELSE 0 END AS pad,
        min(token_count) OVER () - pad AS low, max(token_count) OVER () + pad - low AS width
    FROM measured
),
tried AS (
    SELECT *, unnest(range(40))::INTEGER AS bin, (token_count - low) * 40 AS scaled FROM ranged
)
SELECT bin, low + bin * width / 40 AS bin_low, low + (bin + 1) * width / 40 AS bin_high,
    count(*) FILTER (scaled >= bin * width AND (scaled < (bin + 1) * width OR bin = 39))
        AS row_count
FROM tried GROUP BY ALL"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT status AS label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, status) AS rank, status IN {_ALLOWED_LABELS} AS allowed
FROM statements WHERE status IS NOT NULL GROUP BY status"""

DUPLICATE_FLAGS_SQL = f"""
WITH {_TEXT_STATS_CTE}
SELECT row_id, text_copies, pair_copies,
    text_copies > 1 AS duplicate_text, pair_copies > 1 AS duplicate_text_label
FROM measured"""

DUPLICATE_GROUPS_SQL = f"""
WITH {_TEXT_STATS_CTE}
SELECT min(row_id) AS first_row_id, text, count(*) AS row_count,
    count(DISTINCT label) AS label_count, count(*) FILTER (pair_copies > 1) AS same_label_rows
FROM measured GROUP BY text HAVING count(*) > 1"""

INVALID_ROWS_SQL = f"""
WITH {_TEXT_STATS_CTE}
SELECT row_id, text, label, token_count,
    list_filter([
        CASE WHEN text IS NULL THEN 'missing_text' END,
        CASE WHEN text IS NOT NULL AND token_count = 0 THEN 'empty_text' END,
        CASE WHEN label IS NULL THEN 'missing_label' END,
        CASE WHEN token_count < 2 THEN 'too_short' END,
        CASE WHEN token_count > 200 THEN 'too_long' END,
        CASE WHEN text_copies > 1 THEN 'duplicate_text' END
    ], lambda name: name IS NOT NULL) AS reasons
FROM measured WHERE len(reasons) > 0"""

FIRST_INVALID_ROWS_SQL = f"""
SELECT row_id, (row_number() OVER (ORDER BY row_id))::INTEGER AS position, text, label
FROM ({INVALID_ROWS_SQL}) ORDER BY row_id LIMIT 2000"""

PROFILE_BY_LABEL_SQL = f"""
WITH {_TEXT_STATS_CTE}
SELECT label, count(*) AS row_count, count(*) - count(text) AS missing_text,
    count(*) FILTER (token_count < 2) AS too_short_rows,
    count(*) FILTER (token_count > 200) AS too_long_rows,
    count(*) FILTER (text_copies > 1) AS duplicate_text_rows,
    count(*) FILTER (token_count NOT BETWEEN 2 AND 200 OR text_copies > 1 OR label IS NULL)
        AS bad_rows,
    avg(token_count) AS mean_tokens, quantile_cont(token_count, 0.5) AS median_tokens
FROM measured GROUP BY label"""
