"""DuckDB SQL equivalents of the feature queries. ``texts`` tables have ``row_id`` and ``text``."""

from labelflow.queries.preparation_sql import PREPARATION_CTES, lowercase_sql
from labelflow.queries.validation_sql import WHITESPACE_CHARS

RAW_STATEMENTS = "(SELECT row_id, statement AS text FROM statements)"
NEW_TEXTS = "(SELECT text_id AS row_id, text FROM new_texts)"


def _ngram_counts_sql(
    units: str, term_template: str, ngram_min: int, ngram_max: int | str
) -> str:
    """Build SQL that counts n-grams per row. ``units`` selects word lists or character strings."""
    return f"""
    SELECT row_id, {term_template.format("units[start:start + n - 1]")} AS term, n::INTEGER AS n,
        count(*) AS occurrences
    FROM (
        SELECT *, unnest(range(1, len(units) - n + 2)) AS start
        FROM (SELECT *, unnest(generate_series({ngram_min}, {ngram_max})) AS n FROM ({units}))
    ) GROUP BY ALL"""


def word_counts_sql(texts: str, ngram_max: int | str = 2) -> str:
    """Build SQL that counts the ``occurrences`` of each ``n``-word ``term`` per text."""
    words = rf"regexp_extract_all({lowercase_sql('text')}, '[\pL\pN_]{{2,}}')"
    units = f"SELECT row_id, {words} AS units FROM {texts}"
    return _ngram_counts_sql(units, "array_to_string({}, ' ')", 1, ngram_max)


def compounds_sql(texts: str) -> str:
    """Build SQL that computes the ``compound`` sentiment score of each text."""
    value = """
        strength + CASE WHEN capitals AND NOT bool_and(capitals) OVER (PARTITION BY row_id)
            THEN sign(strength) * 0.733 ELSE 0 END"""
    for distance, decay in ((1, 1), (2, 0.95), (3, 0.9)):
        kind, strength = (
            f"lag({name}, {distance}) OVER in_text" for name in ("kind", "strength")
        )
        value = f"""
        (({value}) * CASE WHEN {kind} = 'negation' THEN {strength} ELSE 1 END
            + sign({value}) * CASE WHEN {kind} = 'booster' THEN {strength} * {decay} ELSE 0 END)"""
    return rf"""
    WITH pieces AS (
        SELECT row_id, list_filter(list_transform(
            regexp_split_to_array(text, '[{WHITESPACE_CHARS}]+'),
            lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
        ), lambda piece: piece <> '') AS tokens
        FROM {texts}
    ),
    placed AS (
        SELECT row_id, unnest(tokens) AS written, generate_subscripts(tokens, 1) AS place
        FROM pieces
    ),
    marked AS (
        SELECT row_id, place, {lowercase_sql("written")} AS token,
            regexp_matches(written, '\p{{Lu}}')
                AND NOT regexp_matches(written, '\p{{Ll}}') AS capitals,
            min(place) FILTER (lower(written) = 'but') OVER (PARTITION BY row_id) AS first_but
        FROM placed
    ),
    valued AS (
        SELECT row_id, kind, {value}
            * CASE WHEN place < first_but THEN 0.5 WHEN place > first_but THEN 1.5 ELSE 1 END
            AS value
        FROM marked LEFT JOIN sentiment_lexicon USING (token)
        WINDOW in_text AS (PARTITION BY row_id ORDER BY place)
    ),
    sums AS (SELECT row_id, sum(value) AS total FROM valued WHERE kind = 'valence' GROUP BY row_id),
    stressed AS (
        SELECT row_id, total, len(regexp_extract_all(text, '\?')) AS questions,
            total + sign(total) * (least(len(regexp_extract_all(text, '!')), 4) * 0.292
                + CASE WHEN questions > 3 THEN 0.96
                    WHEN questions > 1 THEN questions * 0.18 ELSE 0 END
            ) AS moved
        FROM {texts} LEFT JOIN sums USING (row_id)
    )
    SELECT row_id,
        CASE WHEN abs(total) >= 1e-9 THEN moved / sqrt(moved * moved + 15) ELSE 0 END AS compound
    FROM stressed"""


def _vocabulary_sql(counts: str, limit: int = 60_000) -> str:
    return f"""{PREPARATION_CTES},
    counts AS ({counts}),
    frequent AS (
        SELECT term, sum(occurrences)::BIGINT AS total_count, count(*) AS doc_count
        FROM counts GROUP BY term HAVING doc_count >= 2
        ORDER BY total_count DESC, term LIMIT {limit}
    ),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, total_count,
            doc_count, ln((1 + (SELECT count(*) FROM prepared)) / (1 + doc_count)) + 1 AS idf
        FROM frequent
    )"""


def _tfidf_weights_sql(counts: str, key: str) -> str:
    return f"""
    SELECT row_id AS {key}, term, term_index,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
    FROM (
        SELECT *, (1 + ln(occurrences)) * idf AS raw FROM {counts} JOIN vocabulary USING (term)
    )"""


_WORD_VOCABULARY = _vocabulary_sql(word_counts_sql("prepared"))
_WHOLE_TEXTS = "SELECT row_id, text AS units FROM prepared"
_PADDED_WORDS = """
SELECT row_id, ' ' || unnest(string_split(text, ' ')) || ' ' AS units FROM prepared"""
_SCALING_CTES = f"""
fitted AS ({compounds_sql("prepared")}),
scaling AS (
    SELECT avg(compound) AS fit_mean,
        CASE WHEN min(compound) < max(compound) THEN stddev_pop(compound) ELSE 1 END AS fit_scale
    FROM fitted
)"""
_FIT_MEAN = "(SELECT fit_mean FROM scaling)"
_FIT_SCALE = "(SELECT fit_scale FROM scaling)"

WORD_TERM_COUNTS = (
    f"SELECT row_id, term, occurrences FROM ({word_counts_sql(RAW_STATEMENTS)})"
)

CORPUS_TERM_STATS = f"""
WITH {PREPARATION_CTES}
SELECT term, n AS n_words, sum(occurrences)::BIGINT AS total_count, count(*) AS doc_count
FROM ({word_counts_sql("prepared")}) GROUP BY ALL"""

NEW_TEXT_TERM_STATS = f"""
SELECT term, sum(occurrences)::BIGINT AS total_count, count(*) AS doc_count,
    ln((1 + (SELECT count(*) FROM new_texts)) / (1 + count(*))) + 1 AS idf
FROM ({word_counts_sql(NEW_TEXTS)}) GROUP BY term HAVING count(*) >= 2"""

WORD_VOCABULARY = f"WITH {_WORD_VOCABULARY} FROM vocabulary"
WIDE_VOCABULARY = (
    f"WITH {_vocabulary_sql(word_counts_sql('prepared', 4), 800_000)} FROM vocabulary"
)
CHAR_VOCABULARY = f"WITH {_vocabulary_sql(_ngram_counts_sql(_WHOLE_TEXTS, '{}', 3, 5))} FROM vocabulary"
CHAR_WB_VOCABULARY = f"WITH {_vocabulary_sql(_ngram_counts_sql(_PADDED_WORDS, '{}', 2, 5))} FROM vocabulary"

TFIDF_WEIGHTS = f"WITH {_WORD_VOCABULARY} {_tfidf_weights_sql('counts', 'row_id')}"
NEW_TEXT_WEIGHTS = f"WITH {_WORD_VOCABULARY} {_tfidf_weights_sql(f'({word_counts_sql(NEW_TEXTS)})', 'text_id')}"

SENTIMENT_COMPOUNDS = compounds_sql(RAW_STATEMENTS)

STANDARDIZED_SENTIMENT = f"""
WITH {PREPARATION_CTES}, {_SCALING_CTES}
SELECT row_id AS text_id, (compound - {_FIT_MEAN}) / {_FIT_SCALE} AS sentiment_z,
    {_FIT_MEAN} AS fit_mean, {_FIT_SCALE} AS fit_scale
FROM ({compounds_sql(NEW_TEXTS)}) WHERE EXISTS (FROM prepared)"""

FEATURE_VECTORS = f"""
WITH {_WORD_VOCABULARY}, {_SCALING_CTES},
entries AS (
    SELECT row_id, term_index, weight FROM ({_tfidf_weights_sql("counts", "row_id")})
    UNION ALL
    SELECT row_id, (SELECT count(*) FROM vocabulary)::INTEGER,
        (compound - {_FIT_MEAN}) / {_FIT_SCALE}
    FROM fitted
)
SELECT row_id, label_id, max(term_index) + 1 AS size,
    list(term_index ORDER BY term_index) AS indices, list(weight ORDER BY term_index) AS weights
FROM entries JOIN prepared USING (row_id) GROUP BY ALL"""
