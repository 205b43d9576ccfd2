"""Tests for lexicon-based sentiment scoring. All sentences are synthetic."""

import math
import random

import pytest

from labelflow.cluster.sizing import measure_size
from labelflow.operators.polarity import compute_polarity_scores, with_sentiment
from labelflow.operators.sentiment import (
    SentimentScaling,
    compute_compound_stats,
    with_compound,
)
from labelflow.sources.tables import SCHEMAS
from tests import plain
from tests.samples import LEXICON, LEXICON_ROWS, generate_noisy_texts
from tests.support import (
    append_parquet_file,
    assert_rows,
    frame,
    read_rows,
    make_texts_df,
)

MAIN_RULE_SUMS = {
    "it is good": 1.9,
    "it is GOOD": 1.9 + 0.733,
    "IT IS GOOD": 1.9,
    "very bad": -2.5 - 0.293,
    "not very good": (1.9 + 0.293) * -0.74,
    "very much not good": 1.9 * -0.74 - 0.293 * 0.9,
    "good, but bad": 1.9 * 0.5 - 2.5 * 1.5,
    "good!!!!!!": 1.9 + 4 * 0.292,
    "bad??": -2.5 - 0.36,
    "calm and bad!": 0,
    "nothing known": 0,
}
FURTHER_RULE_SUMS = {
    "VERY good": 1.9 + 0.293 + 0.733,
    "it wasn't good": 1.9 * -0.74,
    "never so good": 1.9 * 1.5,
    "never been this good": 1.9 * 1.25,
    "the least good": 1.9 * -0.74,
    "at least good": 1.9,
    "kind of good": 1.9 - 0.293,
    "it was the bomb": 3.0,
    "not a b c good": 1.9 * -0.74,
}


def squeezed(total):
    return total / math.sqrt(total * total + 15)


@pytest.fixture
def lexicon(spark):
    return measure_size(frame(spark, LEXICON_ROWS, SCHEMAS["sentiment_lexicon"]))


def test_compound_score_follows_main_rules(spark, lexicon, any_size):
    expected = [(text, squeezed(total)) for text, total in MAIN_RULE_SUMS.items()]
    expected += [
        (text, plain.compute_compound_score(text, LEXICON))
        for text in generate_noisy_texts(3000)
    ]
    texts_df = make_texts_df(spark, [text for text, _ in expected])
    assert_rows(with_compound(texts_df, ["row_id"], lexicon).drop("row_id"), expected)


def test_compound_score_is_zero_without_tokens_or_lexicon_entries(spark):
    empty_lexicon = measure_size(frame(spark, [], SCHEMAS["sentiment_lexicon"]))
    scored_df = with_compound(
        make_texts_df(spark, [None, "", "good!"]), ["row_id"], empty_lexicon
    )
    assert_rows(scored_df.select("compound"), [(0.0,)] * 3)


def test_full_rules_extend_main_rules(spark, lexicon, any_size):
    sums = MAIN_RULE_SUMS | FURTHER_RULE_SUMS
    scored_df = compute_polarity_scores(make_texts_df(spark, sums), ["row_id"], lexicon)
    assert_rows(
        scored_df.select("row_id", "compound"), enumerate(map(squeezed, sums.values()))
    )


def test_full_rules_avoid_join_and_shuffle_with_small_lexicon(spark, lexicon, capsys):
    with_sentiment(
        make_texts_df(spark, ["good"]), ["row_id"], lexicon, "full"
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Join" not in plan


def test_full_rules_add_compound_score_to_every_row(spark, lexicon, any_size):
    rng = random.Random(6)
    phrases = [
        *LEXICON,
        *"so,this,least,at,kind of,the bomb,bad ass,VERY,but,a,don't,!".split(","),
    ]
    texts = [None, "", *generate_noisy_texts(200)]
    texts += [" ".join(rng.choices(phrases, k=6)) for _ in range(1500)]
    scored_df = with_sentiment(make_texts_df(spark, texts), ["row_id"], lexicon, "full")
    expected = [
        (row_id, text, plain.polarity(text, LEXICON)[0])
        for row_id, text in enumerate(texts)
    ]
    assert_rows(scored_df, expected)


def test_polarity_proportions(spark, lexicon):
    scored_df = compute_polarity_scores(
        make_texts_df(spark, ["good and bad", "so so", None]), ["row_id"], lexicon
    )
    expected = [
        (0, 2.9 / 7.4, 1 / 7.4, 3.5 / 7.4),
        (1, 0.0, 1.0, 0.0),
        (2, 0.0, 0.0, 0.0),
    ]
    assert_rows(scored_df.drop("compound"), expected)


def test_scaling_uses_population_stddev_or_falls_back_to_one(spark, lexicon):
    varied_stats = compute_compound_stats(
        make_texts_df(spark, ["calm", "bad"]), ["row_id"], lexicon
    )
    constant_stats = compute_compound_stats(
        make_texts_df(spark, ["good"] * 7), ["row_id"], lexicon
    )
    assert SentimentScaling.fit(varied_stats, 2).scale == pytest.approx(
        2 * squeezed(2.5)
    )
    assert SentimentScaling.fit(varied_stats, 0).scale == 1
    assert SentimentScaling.fit(constant_stats, 1) == SentimentScaling(
        1, pytest.approx(squeezed(1.9)), 1
    )
