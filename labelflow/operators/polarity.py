"""Sentiment scoring with the full VADER rule set (Hutto and Gilbert, 2014).

In addition to the main rules in :mod:`labelflow.functions.sentiment`, it skips single-character
tokens, amplifies all-caps boosters, negates after any "n't" and after "least", treats "never so" as
an intensifier, matches dampeners and idioms of two or three words, and reports the proportion of
each polarity. Multi-word phrases are lexicon entries of kind 'booster' or 'idiom'.

If the lexicon is small enough to broadcast, each text's lexicon hits are looked up map-side.
Otherwise its tokens are joined to the lexicon. The same scoring rules apply in both cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode_outer,
    lit,
    regexp_replace,
    rtrim,
    signum,
    struct,
    when,
    zeroifnull,
)

from labelflow.cluster.joins import join_lookup
from labelflow.cluster.session import create_small_df
from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.functions import sentiment
from labelflow.functions.common import let, safe_ratio
from labelflow.functions.ngrams import split_on_whitespace
from labelflow.operators.sentiment import find_hits_by_join, shift_array, with_compound
from labelflow.operators.terms import apply_in_slices
from labelflow.settings import MAIN_RULES

# Constants and phrases from the published VADER method.
NEGATION_FACTOR = -0.74
DAMPENER_INCREMENT = -0.293
NEVER_SO_FACTORS = {2: 1.5, 3: 1.25}
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}

_CONTEXT_COLUMNS = ("before_3", "before_2", "before_1", "word", "after_1", "after_2")
# Inclusive (start, end) phrase offsets from a sentiment word. The first match takes precedence.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_BOOSTER_SPANS = ((-2, -1), (-3, -1), (-3, -2))
_SPANS = {"idiom": _IDIOM_SPANS, "booster": _BOOSTER_SPANS}

_DISTANCES = tuple(sentiment.BOOSTER_DECAY)
_HIT_SCHEMA = ", ".join(
    [
        "valence double, shouted boolean, side bigint, after_least boolean, hedges boolean",
        *(f"boost_{d} double, negation_{d} double" for d in _DISTANCES),
        *(f"shouted_{d} boolean, contracted_{d} boolean" for d in _DISTANCES),
        *(f"never_so_{d} boolean" for d in NEVER_SO_FACTORS),
        *(f"{kind} double" for kind in _SPANS),
    ]
)


def _build_phrase(start: int, end: int) -> Column:
    """Concatenate the words at offsets ``start`` through ``end``; null if out of bounds."""
    centre = _CONTEXT_COLUMNS.index("word")
    word_cols = _CONTEXT_COLUMNS[centre + start : centre + end + 1]
    in_bounds = col(word_cols[0]).isNotNull() & col(word_cols[-1]).isNotNull()
    return when(in_bounds, concat_ws(" ", *word_cols))


def _get_default_phrases() -> list[dict]:
    idioms = [
        {"token": phrase, "kind": "idiom", "strength": v}
        for phrase, v in IDIOMS.items()
    ]
    dampeners = [
        {"token": p, "kind": "booster", "strength": DAMPENER_INCREMENT}
        for p in DAMPENING_PHRASES
    ]
    return idioms + dampeners


def _merge_phrases(lexicon: SizedFrame) -> SizedFrame:
    """Merge the default phrases with the lexicon's multi-word entries, which take precedence."""
    defaults = _get_default_phrases()
    custom = lexicon.frame.filter(col("token").contains(" "))
    missing_defaults = create_small_df(
        custom.sparkSession, defaults, custom.schema
    ).join(custom, "token", "left_anti")
    return stage(custom.union(missing_defaults), "phrases")


def _with_phrases(hits: DataFrame, phrases: SizedFrame) -> DataFrame:
    """Add the valence of an ``idiom`` around each token and the increment of a prior ``booster``."""
    for kind, spans in _SPANS.items():
        entries = (
            phrases.frame.filter(col("kind") == kind)
            .drop("kind")
            .toDF("phrase", "strength")
        )
        hits = hits.withColumn(kind, lit(None).cast("double"))
        for span in spans:
            candidates = hits.withColumn("phrase", _build_phrase(*span))
            joined = join_lookup(
                candidates, phrases.derived(entries), ["phrase"], "left"
            )
            hits = joined.withColumn(kind, coalesce(kind, "strength")).drop(
                "phrase", "strength"
            )
    return hits


def _find_hits_by_join(
    texts: DataFrame, keys: Sequence[str], lexicon: SizedFrame
) -> DataFrame:
    """Return one row per ``hit``, at least one per text, with ``emphasis`` and ``token_count``."""
    normalized_text = sentiment.normalize_token_spacing(col("text"))
    multi_char_tokens = rtrim(
        regexp_replace(normalized_text, r"(?<![^ ])[^ ](?: |\z)", "")
    )
    neighbours = {
        f"after_{distance}": shift_array("words", -distance) for distance in (1, 2)
    }
    follows_at_or_very = coalesce(col("before_2").isin("at", "very"), lit(False))
    context_flags = {
        "after_least": (col("before_1") == "least") & ~follows_at_or_very,
        "hedges": _build_phrase(0, 1).eqNullSafe("kind of"),
    }
    for distance in _DISTANCES:
        neighbours[f"token_before_{distance}"] = shift_array("tokens", distance)
        is_all_caps = sentiment.is_all_caps(col(f"token_before_{distance}"))
        context_flags[f"shouted_{distance}"] = col("mixed_case") & is_all_caps
        context_flags[f"contracted_{distance}"] = col(f"before_{distance}").contains(
            "n't"
        )
    for distance in NEVER_SO_FACTORS:
        words_between = array(*(f"before_{d}" for d in range(1, distance)))
        has_intensifier = arrays_overlap(words_between, array(lit("so"), lit("this")))
        context_flags[f"never_so_{distance}"] = (
            col(f"before_{distance}") == "never"
        ) & has_intensifier
    hits = find_hits_by_join(texts, keys, lexicon, multi_char_tokens, neighbours)
    hits = _with_phrases(hits, _merge_phrases(lexicon)).withColumns(context_flags)
    return hits.withColumn("hit", struct("*"))


def _find_hits_map_side(lexicon: SizedFrame) -> Column:
    """Return each text's ``hits``, ``token_count``, ``exclamations`` and ``questions``."""
    broadcast_lexicon = lexicon.shared
    default_phrases = _get_default_phrases()

    def find_batch_hits(texts: pa.Array) -> pa.Array:
        tokens, token_ids, row_ids = split_on_whitespace(texts, stripped_of=punctuation)
        is_multi_char = (pc.utf8_length(tokens).to_numpy() > 1)[token_ids]
        token_ids = token_ids[is_multi_char]
        row_ids = row_ids[is_multi_char]
        token_list = tokens.to_pylist()
        # Append a null sentinel for positions outside the bounds of a text.
        words = pa.array([*map(str.lower, token_list), None], pa.string())
        is_all_caps = np.array([*map(str.isupper, token_list), False])
        lexicon_table = broadcast_lexicon.value
        entries = pa.concat_tables(
            [lexicon_table, pa.Table.from_pylist(default_phrases, lexicon_table.schema)]
        )
        entry_indices = pc.index_in(words, entries["token"])

        def get_strength(kind: str, indices: pa.Array) -> pa.Array:
            strengths = pc.if_else(
                pc.equal(entries["kind"], kind), entries["strength"], None
            )
            return strengths.combine_chunks().take(indices)

        hit_pos = np.flatnonzero(
            np.asarray(get_strength("valence", entry_indices).is_valid())[token_ids]
        )
        hit_rows = row_ids[hit_pos]
        row_bounds = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        context_ids = {}
        for offset in range(-3, 3):
            in_bounds = (row_bounds[hit_rows] <= hit_pos + offset) & (
                hit_pos + offset < row_bounds[hit_rows + 1]
            )
            context_ids[offset] = np.where(
                in_bounds, token_ids.take(hit_pos + offset, mode="clip"), len(tokens)
            )

        def is_one_of(ids: np.ndarray, *candidates: str) -> np.ndarray:
            return np.asarray(pc.is_in(words, pa.array(candidates)))[ids]

        mixed_case = (
            np.bincount(row_ids[~is_all_caps[token_ids]], minlength=len(texts)) > 0
        )[hit_rows]
        but_pos = np.flatnonzero(is_one_of(token_ids, "but"))
        first_but = np.full(len(texts), len(token_ids))
        np.minimum.at(first_but, row_ids[but_pos], but_pos)
        fields = {
            "valence": get_strength("valence", entry_indices.take(context_ids[0])),
            "shouted": is_all_caps[context_ids[0]] & mixed_case,
            "side": np.sign(hit_pos - first_but[hit_rows])
            * (first_but[hit_rows] < len(token_ids)),
            "after_least": is_one_of(context_ids[-1], "least")
            & ~is_one_of(context_ids[-2], "at", "very"),
            "hedges": is_one_of(context_ids[0], "kind")
            & is_one_of(context_ids[1], "of"),
        }
        for distance in _DISTANCES:
            fields[f"boost_{distance}"] = get_strength(
                "booster", entry_indices.take(context_ids[-distance])
            )
            fields[f"negation_{distance}"] = get_strength(
                "negation", entry_indices.take(context_ids[-distance])
            )
        is_contraction = np.asarray(pc.match_substring(words, "n't").fill_null(False))
        for distance in _DISTANCES:
            fields[f"shouted_{distance}"] = (
                is_all_caps[context_ids[-distance]] & mixed_case
            )
            fields[f"contracted_{distance}"] = is_contraction[context_ids[-distance]]
        for distance in NEVER_SO_FACTORS:
            intensifier_masks = [
                is_one_of(context_ids[-d], "so", "this") for d in range(1, distance)
            ]
            fields[f"never_so_{distance}"] = is_one_of(
                context_ids[-distance], "never"
            ) & np.any(intensifier_masks, 0)

        phrase_indices = {}
        context_words = {
            offset: words.take(context_ids[offset]) for offset in context_ids
        }
        for start, end in {*_IDIOM_SPANS, *_BOOSTER_SPANS}:
            phrase = pc.binary_join_element_wise(
                *map(context_words.get, range(start, end + 1)), " "
            )
            phrase_indices[start, end] = pc.index_in(phrase, entries["token"])
        for kind, spans in _SPANS.items():
            fields[kind] = pc.coalesce(
                *(get_strength(kind, phrase_indices[span]) for span in spans)
            )

        list_offsets = np.searchsorted(hit_rows, np.arange(len(texts) + 1))
        result = {
            "hits": pa.ListArray.from_arrays(
                list_offsets, pa.record_batch(fields).to_struct_array()
            ),
            "token_count": np.diff(row_bounds),
            "exclamations": pc.count_substring(texts, "!"),
            "questions": pc.count_substring(texts, "?"),
        }
        return pa.record_batch(result).to_struct_array()

    counts_schema = "token_count bigint, exclamations int, questions int"
    return apply_in_slices(
        find_batch_hits, f"hits array<struct<{_HIT_SCHEMA}>>, {counts_schema}"
    )


def _negation_factor(hit: Column, distance: int) -> Column:
    contraction_factor = when(hit[f"contracted_{distance}"], NEGATION_FACTOR)
    factor = coalesce(hit[f"negation_{distance}"], contraction_factor, lit(1.0))
    if distance not in NEVER_SO_FACTORS:
        return factor
    return when(hit[f"never_so_{distance}"], NEVER_SO_FACTORS[distance]).otherwise(
        factor
    )


def _hit_value(hit: Column) -> Column:
    """Return a hit's contribution to its text's score, or 0 if it is not a sentiment word."""

    def apply_modifiers(value: Column, distance: int) -> Column:
        caps_boost = when(
            hit[f"shouted_{distance}"], sentiment.CAPITALS_BOOST
        ).otherwise(0.0)
        increment = coalesce(hit[f"boost_{distance}"] + caps_boost, lit(0.0))
        decay = sentiment.BOOSTER_DECAY[distance]
        factor = _negation_factor(hit, distance)
        return let(value, lambda acc: (acc + signum(acc) * increment * decay) * factor)

    value = sentiment.apply_caps_boost(hit["valence"], hit["shouted"])
    value = coalesce(hit["idiom"], reduce(apply_modifiers, _DISTANCES, value))
    value = let(value, lambda acc: acc + signum(acc) * zeroifnull(hit["booster"]))
    least_factor = when(hit["after_least"], NEGATION_FACTOR).otherwise(1.0)
    is_sentiment_word = hit["valence"].isNotNull() & ~hit["hedges"]
    return when(
        is_sentiment_word, value * least_factor * sentiment.contrast_factor(hit["side"])
    ).otherwise(0.0)


def _emphasis(found: Column) -> Column:
    return sentiment.punctuation_emphasis(found["exclamations"], found["questions"])


def _find_hits(texts: DataFrame, keys: Sequence[str], lexicon: SizedFrame) -> DataFrame:
    if not lexicon.fits_broadcast:
        return _find_hits_by_join(texts, keys, lexicon)
    matches = texts.select(*keys, _find_hits_map_side(lexicon).alias("found"))
    emphasis = _emphasis(col("found")).alias("emphasis")
    return matches.select(*keys, emphasis, "found.token_count", "found.hits").select(
        *keys, "emphasis", "token_count", explode_outer("hits").alias("hit")
    )


def compute_polarity_scores(
    texts: DataFrame, keys: Sequence[str], lexicon: SizedFrame
) -> DataFrame:
    """Compute each text's ``compound``, ``positive``, ``neutral`` and ``negative`` scores.

    The last three are proportions that sum to 1, or are all 0 for a text without tokens.
    """
    value = col("value")
    emphasis = col("emphasis")
    scored_hits = _find_hits(texts, keys, lexicon).withColumn(
        "value", _hit_value(col("hit"))
    )
    sums = scored_hits.groupBy(*keys).agg(
        F.sum(value).alias("total"),
        F.sum(when(value > 0, value + 1).otherwise(0.0)).alias("praise"),
        F.sum(when(value < 0, 1 - value).otherwise(0.0)).alias("blame"),
        (F.max("token_count") - count_if(value != 0)).alias("plain"),
        F.max(emphasis).alias("emphasis"),
    )
    net_score = col("praise") - col("blame")
    positive = col("praise") + when(
        net_score >= sentiment.NEUTRAL_BELOW, emphasis
    ).otherwise(0.0)
    negative = col("blame") + when(
        -net_score >= sentiment.NEUTRAL_BELOW, emphasis
    ).otherwise(0.0)
    denominator = positive + negative + col("plain")
    return sums.select(
        *keys,
        sentiment.compound_score(col("total"), emphasis).alias("compound"),
        safe_ratio(positive, denominator).alias("positive"),
        safe_ratio(col("plain"), denominator).alias("neutral"),
        safe_ratio(negative, denominator).alias("negative"),
    )


def _compound(found: Column) -> Column:
    return aggregate(
        found["hits"],
        lit(0.0),
        lambda total, hit: total + _hit_value(hit),
        lambda total: sentiment.compound_score(total, _emphasis(found)),
    )


def with_sentiment(
    texts: DataFrame, keys: Sequence[str], lexicon: SizedFrame, rules: str
) -> DataFrame:
    """Add each text's ``compound`` score using the 'main' or 'full' rule set."""
    if rules == MAIN_RULES:
        return with_compound(texts, keys, lexicon)
    if lexicon.fits_broadcast:
        return texts.withColumn(
            "compound", let(_find_hits_map_side(lexicon), _compound)
        )
    return texts.join(
        compute_polarity_scores(texts, keys, lexicon).select(*keys, "compound"),
        list(keys),
    )
