"""Lexicon-based sentiment scoring and feature scaling.

The lexicon is a table of ``token``, ``kind`` ('valence', 'booster' or 'negation') and ``strength``.
If it is small enough to broadcast, lexicon hits are looked up map-side. Otherwise every token and
its neighbours are joined to it. Both paths apply the same scoring rules to the hits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_remove,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    exists,
    lit,
    lower,
    nullifzero,
    posexplode_outer,
    size,
    split,
    stddev_pop,
    struct,
    when,
)

from labelflow.cluster.joins import join_lookup
from labelflow.cluster.sizing import SizedFrame, measure_size
from labelflow.functions import sentiment as rules
from labelflow.functions.common import let
from labelflow.functions.ngrams import split_on_whitespace
from labelflow.functions.text import count_character
from labelflow.operators.terms import apply_in_slices

_DISTANCES = tuple(rules.BOOSTER_DECAY)
_MODIFIERS = {"boost": "booster", "negation": "negation"}
_HIT_SCHEMA = "valence double, shouted boolean, side bigint, " + ", ".join(
    f"{name}_{distance} double" for distance in _DISTANCES for name in _MODIFIERS
)


def _compute_compound_map_side(lexicon: SizedFrame) -> Column:
    broadcast_lexicon = lexicon.shared

    def find_hits(texts: pa.Array) -> pa.Array:
        tokens, codes, row_indices = split_on_whitespace(texts, stripped_of=punctuation)
        cased_tokens = tokens.to_numpy(zero_copy_only=False)
        words = np.array([token.lower() for token in cased_tokens], object)
        entries = broadcast_lexicon.value.take(
            pc.index_in(pa.array(words, "string"), broadcast_lexicon.value["token"])
        )
        kinds = entries["kind"].to_numpy()
        strengths = entries["strength"].to_numpy()

        hit_pos, but_pos = (
            np.flatnonzero(mask[codes]) for mask in (kinds == "valence", words == "but")
        )
        is_all_caps = np.array([token.isupper() for token in cased_tokens], bool)[codes]
        mixed_case = np.bincount(row_indices[~is_all_caps], minlength=len(texts)) > 0
        first_but = np.full(len(texts), len(codes))
        np.minimum.at(first_but, row_indices[but_pos], but_pos)
        fields = {
            "valence": strengths[codes[hit_pos]],
            "shouted": is_all_caps[hit_pos] & mixed_case[row_indices[hit_pos]],
            "side": np.sign(hit_pos - first_but[row_indices[hit_pos]])
            * (first_but[row_indices[hit_pos]] < len(codes)),
        }
        for distance in _DISTANCES:
            preceding_codes = codes.take(hit_pos - distance, mode="clip")
            out_of_bounds = hit_pos - distance < np.searchsorted(
                row_indices, row_indices[hit_pos]
            )
            for name, kind in _MODIFIERS.items():
                null_mask = out_of_bounds | (kinds != kind)[preceding_codes]
                fields[f"{name}_{distance}"] = pa.array(
                    strengths[preceding_codes], mask=null_mask
                )
        offsets = np.searchsorted(row_indices[hit_pos], np.arange(len(texts) + 1))
        hits = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        punctuation_counts = [pc.count_substring(texts, mark) for mark in "!?"]
        return pa.StructArray.from_arrays(
            [hits, *punctuation_counts], ["hits", "exclamations", "questions"]
        )

    def score_hits(matches: Column) -> Column:
        emphasis = rules.punctuation_emphasis(
            matches["exclamations"], matches["questions"]
        )
        return aggregate(
            matches["hits"],
            lit(0.0),
            lambda total, hit: total + rules.lexicon_hit_score(hit),
            lambda total: rules.compound_score(total, emphasis),
        )

    schema = f"hits array<struct<{_HIT_SCHEMA}>>, exclamations int, questions int"
    return let(apply_in_slices(find_hits, schema), score_hits)


def shift_array(array_col: str, offset: int) -> Column:
    """Shift an array right by ``offset``, padding with nulls; a negative offset shifts it left."""
    if offset < 0:
        return F.slice(array_col, 1 - offset, size(array_col))
    padding = array_repeat(lit(None).cast("string"), offset)
    return F.slice(concat(padding, array_col), 1, size(array_col))


def _join_lexicon(
    df: DataFrame, lexicon: SizedFrame, word_col: str, kind_by_col: Mapping[str, str]
) -> DataFrame:
    """Add a column per entry of ``kind_by_col`` with the word's lexicon strength for that kind."""
    kind, strength = col("kind"), col("strength")
    entries_df = lexicon.frame.filter(kind.isin(*kind_by_col.values())).select(
        col("token").alias(word_col),
        *(
            when(kind == target_kind, strength).alias(name)
            for name, target_kind in kind_by_col.items()
        ),
    )
    return join_lookup(df, lexicon.derived(entries_df), [word_col], "left")


def find_hits_by_join(
    texts: DataFrame,
    keys: Sequence[str],
    lexicon: SizedFrame,
    normalized_text: Column,
    context_arrays: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per lexicon hit in ``normalized_text``, and at least one row per text.

    Each row has the hit fields, with a null valence for a non-hit; the token's lowercase ``word``
    and ``before_1`` to ``before_3``; and the text's ``emphasis`` and ``token_count``.
    ``context_arrays`` names extra arrays, built from ``tokens`` and ``words``, to zip and explode.
    """
    preceding_words = {
        f"before_{distance}": shift_array("words", distance) for distance in _DISTANCES
    }
    arrays = {
        "token": col("tokens"),
        "word": col("words"),
        **preceding_words,
        **(context_arrays or {}),
    }
    context_windows = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    tokenized_df = texts.withColumn("spaced", normalized_text).select(
        *keys,
        "text",
        split("spaced", " ").alias("tokens"),
        array_remove(split(lower("spaced"), " "), "").alias("words"),
    )
    # The lambda keeps this projection out of the generated loop over the tokens, where these
    # columns would be recomputed for every token.
    text_stats = {
        "emphasis": rules.punctuation_emphasis(
            count_character("!", col("text")), count_character("?", col("text"))
        ),
        "mixed_case": exists("tokens", lambda token: ~rules.is_all_caps(token)),
        "first_but": nullifzero(array_position("words", "but")) - 1,
        "token_count": size("words"),
    }
    exploded_df = tokenized_df.withColumns(text_stats).select(
        *keys, *text_stats, posexplode_outer(context_windows)
    )
    tokens_df = exploded_df.select(
        *keys, *text_stats, coalesce("pos", lit(0)).alias("pos"), "col.*"
    )
    hits_df = _join_lexicon(tokens_df, lexicon, "word", {"valence": "valence"})
    hits_df = hits_df.filter(col("valence").isNotNull() | (col("pos") == 0))
    for distance in _DISTANCES:
        kind_by_col = {f"{name}_{distance}": kind for name, kind in _MODIFIERS.items()}
        hits_df = _join_lexicon(hits_df, lexicon, f"before_{distance}", kind_by_col)
    has_caps_emphasis = col("mixed_case") & rules.is_all_caps(col("token"))
    return hits_df.withColumns(
        {"shouted": has_caps_emphasis, "side": col("pos") - col("first_but")}
    )


def with_compound(
    texts: DataFrame, keys: Sequence[str], lexicon: SizedFrame
) -> DataFrame:
    """Add a ``compound`` sentiment score from -1 to 1. ``keys`` must uniquely identify a row."""
    if lexicon.fits_broadcast:
        return texts.withColumn("compound", _compute_compound_map_side(lexicon))
    hits_df = find_hits_by_join(
        texts, keys, lexicon, rules.normalize_token_spacing(col("text"))
    )
    compound = rules.compound_score(
        F.sum(rules.lexicon_hit_score(col("hit"))), F.max("emphasis")
    )
    scores_df = (
        hits_df.withColumn("hit", struct("*"))
        .groupBy(*keys)
        .agg(compound.alias("compound"))
    )
    return texts.join(scores_df, list(keys), "left").fillna({"compound": 0.0})


def compound_moments() -> dict[str, Column]:
    """Return the aggregates over ``compound`` needed to fit a :class:`SentimentScaling`."""
    return {
        "mean": avg("compound"),
        "deviation": stddev_pop("compound"),
        "varies": F.min("compound") < F.max("compound"),
    }


def compute_compound_stats(
    texts: DataFrame, keys: Sequence[str], lexicon: SizedFrame
) -> SizedFrame:
    """Count the texts and compute the moments of their compound scores."""
    return measure_size(
        with_compound(texts, keys, lexicon).select("compound"), **compound_moments()
    )


@dataclass(frozen=True)
class SentimentScaling:
    """Scaling parameters for the sentiment feature: ``(compound * weight - mean) / scale``."""

    weight: float
    mean: float
    scale: float

    def apply(self, compound: Column) -> Column:
        """Return the standardised sentiment feature."""
        return (compound * self.weight - self.mean) / self.scale

    @classmethod
    def fit(cls, compound_stats: SizedFrame, weight: float) -> SentimentScaling:
        """Fit the mean and population standard deviation, using a scale of 1 for zero variance."""
        moments = compound_stats.figures
        stddev = abs(weight) * moments["deviation"] if moments["varies"] else 0.0
        return cls(float(weight), weight * (moments["mean"] or 0.0), stddev or 1.0)
