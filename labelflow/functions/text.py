"""Column expressions for text cleaning and text statistics.

Regex character classes list their members individually: Java matches such a class with one table
lookup, whereas a class of several ranges is five to ten times slower.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    trim,
    unhex,
)

# Whitespace: Unicode White_Space plus the four ASCII separators. Excludes U+200B.
SPACE = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"

# Characters retained by strict cleaning.
_ALLOWED_CHARS = ascii_lowercase + digits + r""".,!?\-'\""""

# Cleaned texts that represent a missing value.
PLACEHOLDER_TEXTS = ("", "nan", "none", "null")

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def or_empty(text: Column) -> Column:
    """Cast to string, replacing null with the empty string."""
    return coalesce(text.cast("string"), lit(""))


def clean_strict(text: Column) -> Column:
    """Lowercase text and remove URLs, mentions, hashtags and characters outside the allowlist."""
    lowercased = lower(or_empty(text))
    # A pattern with a literal prefix matches much faster than an alternation, so rewrite
    # 'www.' URLs to the 'http' form first and then remove both together.
    with_normalized_urls = regexp_replace(lowercased, rf"www\.[^{SPACE}]+", "http:")
    without_urls = regexp_replace(with_normalized_urls, rf"http[^{SPACE}]+", " ")
    # Collapse each run of disallowed characters and tags to a space; single spaces need no rewrite.
    rest_of_run = rf"(?:(?<=[@#])[\p{{L}}\p{{N}}_]++|[^{_ALLOWED_CHARS}])++"
    return trim(
        regexp_replace(
            without_urls, f"[^{_ALLOWED_CHARS}](?:{rest_of_run}|(?<! ))", " "
        )
    )


def clean_light(text: Column) -> Column:
    """Remove zero-width spaces and normalize whitespace, preserving case, accents and scripts."""
    without_zwsp = replace(or_empty(text), lit(_ZERO_WIDTH_SPACE), lit(""))
    return trim(regexp_replace(without_zwsp, f"[{SPACE}](?:[{SPACE}]+|(?<! ))", " "))


CLEANERS = {"strict": clean_strict, "light": clean_light}


def is_placeholder_text(cleaned: Column) -> Column:
    """Check whether a cleaned text is empty or a missing-value placeholder, ignoring case."""
    max_length = max(map(len, PLACEHOLDER_TEXTS))
    return (octet_length(cleaned) <= max_length) & lower(cleaned).isin(
        *PLACEHOLDER_TEXTS
    )


def strip_space(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return regexp_extract(text, f"(?s)[^{SPACE}](?:.*[^{SPACE}])?", 0)


def token_count(text: Column) -> Column:
    """Count non-empty whitespace-delimited tokens, returning 0 for null."""
    return size(array_remove(split(or_empty(text), f"[{SPACE}]"), "")).cast("long")


def count_character(character: str, text: Column) -> Column:
    """Count the occurrences of an ASCII character in a text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def text_digest(text: Column) -> Column:
    """Return a text's SHA-256 digest, or null for null. Group by it to avoid shuffling texts."""
    return unhex(sha2(text, 256))
