"""Test vocabulary fitting, TF-IDF weights and scoring on both the broadcast and join paths."""

import math
import random
from collections import Counter

import pytest

from labelflow.cluster.sizing import measure_size, stage
from labelflow.errors import ColumnMappingError
from labelflow.operators import scoring, terms, tfidf
from labelflow.operators.columns import as_text_frame
from labelflow.operators.vocabulary import fit_vocabulary
from labelflow.settings import TermSettings
from labelflow.sources.models import load_model
from tests import plain, samples
from tests.support import assert_rows, frame, make_texts_df

TEXTS = samples.generate_noisy_texts(300)


@pytest.fixture
def model(spark, tmp_path):
    return load_model(spark, samples.write_catalog(tmp_path), "m-1")


def test_vocabulary_breaks_ties_at_limit_and_weights_are_l2_normalized(spark, any_size):
    texts = [f"t{n % 20:02} t{n % 7:02} t{n % 7:02} only{n}" for n in range(40)] + [
        None,
        "unknown",
    ]
    term_counts = [plain.terms(text) for text in texts]
    totals = sum(term_counts, Counter())
    doc_counts = Counter(term for counts in term_counts for term in counts)
    ranked = sorted(
        (term for term in totals if doc_counts[term] >= 2),
        key=lambda t: (-totals[t], t),
    )
    assert totals[ranked[17]] == totals[ranked[18]]
    top_terms = sorted(ranked[:18])
    idf = {
        term: math.log((1 + len(texts)) / (1 + doc_counts[term])) + 1
        for term in top_terms
    }

    settings = TermSettings(max_features=18)
    texts_df = make_texts_df(spark, texts)
    vocabulary = stage(fit_vocabulary(texts_df, len(texts), settings), "vocabulary")
    expected_vocabulary = [
        (term, i, totals[term], doc_counts[term], idf[term])
        for i, term in enumerate(top_terms)
    ]
    assert_rows(vocabulary.frame, expected_vocabulary)
    expected_weights = [
        (row_id, term, top_terms.index(term), weight)
        for row_id, counts in enumerate(term_counts)
        for term, weight in plain.compute_normalized_tfidf(counts, idf).items()
    ]
    assert_rows(
        tfidf.compute_tfidf_weights(texts_df, ["row_id"], vocabulary, settings),
        expected_weights,
    )


def test_empty_vocabulary_produces_empty_vectors(spark):
    texts_df = make_texts_df(spark, ["one", "two"])
    settings = TermSettings()
    vocabulary = stage(fit_vocabulary(texts_df, 2, settings), "vocabulary")
    vectors_df = tfidf.build_term_vectors(texts_df, ["row_id"], vocabulary, settings)
    assert_rows(vectors_df, [(0, [], []), (1, [], [])])


def test_scores_ranks_and_predictions(spark, model, any_size):
    texts_df, expected_scores = make_texts_df(spark, TEXTS), []
    for row_id, scores in enumerate(map(samples.sample_scores, TEXTS)):
        ranked = enumerate(sorted(scores, key=lambda label: -scores[label]), start=1)
        expected_scores += [
            (row_id, label, scores[label], rank) for rank, label in ranked
        ]
    assert_rows(
        scoring.compute_decision_scores(texts_df, ["row_id"], model), expected_scores
    )
    expected_predictions = [
        (row_id, TEXTS[row_id], label)
        for row_id, label, _, rank in expected_scores
        if rank == 1
    ]
    assert_rows(scoring.predict(texts_df, ["row_id"], model), expected_predictions)


def test_predict_breaks_ties_by_class_order(spark, model):
    assert samples.sample_scores("")["Normal"] == samples.sample_scores("")["Stress"]
    assert (
        scoring.predict(make_texts_df(spark, [""]), ["row_id"], model)
        .first()
        .prediction
        == "Normal"
    )


def test_broadcast_model_scores_without_shuffle(spark, model, capsys):
    scoring.predict(make_texts_df(spark, TEXTS), ["row_id"], model).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_as_text_frame_selects_text_or_sole_non_key_column(spark):
    df = frame(spark, [(1, "a", 2)], "id int, text string, other int")
    assert_rows(as_text_frame(df, ["id"]), [(1, "a")])
    assert_rows(as_text_frame(df.drop("text"), ["id"]), [(1, "2")])
    with pytest.raises(ColumnMappingError):
        as_text_frame(df.withColumnRenamed("text", "body"), ["id"])


@pytest.mark.parametrize("limit", [30, 10_000])
def test_ngram_pruning_by_frequent_bigrams_is_lossless(spark, limit):
    rng = random.Random(2)
    phrases = ["aa bb cc dd", "bb cc", "cc aa", *(f"w{n}" for n in range(12))]
    texts = [" ".join(rng.choices(phrases, k=6)) for _ in range(60)]
    term_counts = [plain.terms(text, "word", 1, 4) for text in texts]
    totals = sum(term_counts, Counter())
    doc_counts = Counter(term for counts in term_counts for term in counts)
    ranked = sorted(
        (term for term in totals if doc_counts[term] >= 2),
        key=lambda t: (-totals[t], t),
    )
    vocabulary_df = fit_vocabulary(
        make_texts_df(spark, texts), len(texts), TermSettings("word", 1, 4, limit)
    )
    expected = [(term, totals[term], doc_counts[term]) for term in ranked[:limit]]
    assert_rows(vocabulary_df.select("term", "total_count", "doc_count"), expected)


def test_ngram_is_counted_only_if_prefix_and_suffix_are_frequent(spark):
    frequent_trigrams = measure_size(
        frame(spark, [("aa bb cc",), ("bb cc dd",)], "term string")
    )
    texts_df = make_texts_df(
        spark, ["aa bb cc dd", "aa bb cc aa", "dd bb cc dd", "aa bb cc", "dd"]
    )
    stats_df = terms.term_stats(
        texts_df.coalesce(1), TermSettings("word", 4, 4), frequent_trigrams
    )
    assert_rows(stats_df, [("aa bb cc dd", 1, 1)])


def test_aggregation_partitions_scale_with_corpus_size(spark):
    texts_df = make_texts_df(spark, ["aa bb", "aa aa", None])
    stats_dfs = [
        terms.term_stats(texts_df, TermSettings(), text_bytes=n * 72 * 2**20)
        for n in (1, 4)
    ]
    assert [df.rdd.getNumPartitions() for df in stats_dfs] == [6, 24]
    assert_rows(
        stats_dfs[1], [("aa", 3, 2), ("bb", 1, 1), ("aa aa", 1, 1), ("aa bb", 1, 1)]
    )
