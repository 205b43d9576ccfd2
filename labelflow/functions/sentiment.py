"""Lexicon-based sentiment scoring rules, following VADER (Hutto and Gilbert, 2014).

The rules operate on lexicon *hits*. A hit is a sentiment word with its context: its ``valence``,
whether it is emphasized in all caps (``shouted``), its ``side`` of the first 'but' (negative
before, positive after), and the booster and negation strengths of the token d positions earlier
(``boost_d`` and ``negation_d``, null if not applicable).
"""

from __future__ import annotations

from string import punctuation

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    least,
    lit,
    regexp_replace,
    signum,
    sqrt,
    trim,
    when,
)

from labelflow.functions.text import SPACE

# Published VADER constants.
CAPITALS_BOOST = 0.733
BOOSTER_DECAY = {1: 1.0, 2: 0.95, 3: 0.9}
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION_MARK = 0.292
MAX_EXCLAMATION_MARKS = 4
PER_QUESTION_MARK = 0.18
MANY_QUESTION_MARKS = 0.96
NORMALIZING_CONSTANT = 15

# Sums closer to zero than this are rounding error, so they are neutral and get no emphasis.
NEUTRAL_BELOW = 1e-9

_PUNCTUATION = "".join(f"\\{char}" for char in punctuation)
_SEPARATOR = f"[{SPACE}{_PUNCTUATION}]"
# Matches a run of whitespace and ASCII punctuation between tokens, unless it is a single space.
# The pattern fails fast on the first character and never re-enters a run, so it takes linear time.
_IRREGULAR_SEPARATOR = (
    f"{_SEPARATOR}(?:(?<! )|(?={_SEPARATOR}))(?<!{_SEPARATOR}{_SEPARATOR})"
    f"(?:(?<=[{SPACE}])|[{_PUNCTUATION}]*+[{SPACE}]){_SEPARATOR}*+"
)


def normalize_token_spacing(text: Column) -> Column:
    """Trim ASCII punctuation from whitespace-delimited tokens and join them with single spaces."""
    padded = concat_ws("", lit(" "), text, lit(" "))
    return trim(regexp_replace(padded, _IRREGULAR_SEPARATOR, " "))


def is_all_caps(token: Column) -> Column:
    """Check whether a token has uppercase letters and no lowercase or titlecase ones."""
    return ~token.rlike(r"[\p{IsLowercase}\p{IsTitlecase}]") & token.rlike(
        r"\p{IsUppercase}"
    )


def apply_caps_boost(valence: Column, has_caps_emphasis: Column) -> Column:
    """Increase the magnitude of a valence if its token is emphasized in all caps."""
    return when(
        has_caps_emphasis, valence + signum(valence) * CAPITALS_BOOST
    ).otherwise(valence)


def contrast_factor(side: Column) -> Column:
    """Return the multiplier for a token before or after the first 'but' in the text."""
    return when(side < 0, BEFORE_BUT).when(side > 0, AFTER_BUT).otherwise(1.0)


def lexicon_hit_score(hit: Column) -> Column:
    """Return a hit's contribution to the text score, adjusted for the three preceding tokens."""
    score = apply_caps_boost(hit["valence"], hit["shouted"])
    for distance, decay in BOOSTER_DECAY.items():
        boost = coalesce(hit[f"boost_{distance}"], lit(0.0)) * decay
        negation_factor = coalesce(hit[f"negation_{distance}"], lit(1.0))
        score = score * negation_factor + signum(score) * boost
    return score * contrast_factor(hit["side"])


def punctuation_emphasis(exclamation_count: Column, question_count: Column) -> Column:
    """Return the magnitude that exclamation and question marks add to a text's valence sum."""
    question_boost = when(question_count > 3, MANY_QUESTION_MARKS)
    question_boost = question_boost.when(
        question_count > 1, question_count * PER_QUESTION_MARK
    ).otherwise(0.0)
    return (
        least(exclamation_count, lit(MAX_EXCLAMATION_MARKS)) * PER_EXCLAMATION_MARK
        + question_boost
    )


def compound_score(valence_sum: Column, emphasis: Column) -> Column:
    """Apply emphasis to a valence sum and normalize it to [-1, 1]. A null sum scores 0."""
    magnitude = F.abs(valence_sum) + emphasis
    normalized = (
        signum(valence_sum)
        * magnitude
        / sqrt(magnitude * magnitude + NORMALIZING_CONSTANT)
    )
    return when(F.abs(valence_sum) >= NEUTRAL_BELOW, normalized).otherwise(0.0)
