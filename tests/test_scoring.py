"""Test multi-model scoring, prediction explanations and input drift. All test data is synthetic."""

import json
import math
import random
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pyarrow as pa
import pytest

from labelflow.errors import ModelNotFoundError
from labelflow.functions.ngrams import TermIndex
from labelflow.operators.catalog import ModelCatalog, predict_with_catalog
from labelflow.plans.predict import predict_with_saved_models
from labelflow.queries import inputs, scoring
from labelflow.settings import SERVED_MODEL_NAME
from labelflow.sources.tables import read_table
from labelflow.sources.workspace import Workspace
from tests import plain, samples
from tests.samples import LEXICON, MODEL, MODEL_TERMS, NOON, write_catalog
from tests.support import append_parquet_file, assert_rows

STATEMENTS = samples.generate_separable_statements(per_label=8)
TEXTS = [
    None,
    "",
    "unknown",
    "worry worry, not good!",
    *(text for _, text, _ in STATEMENTS),
]


def write_random_catalog(directory, model_count):
    """Write random models as versions from 0, stage version 1 and return a predictor for each."""
    rng, predictors = random.Random(8), []
    vocabulary = sorted(
        {term for text in TEXTS for term in plain.terms(text, "word", 1, 3)}
    )
    for version in range(model_count):
        classes = MODEL["classes"][: 2 + version % 2]
        metadata = dict(
            MODEL, model_id=f"m/{version}", ngram_max=1 + version % 3, classes=classes
        )
        terms = {
            term: {"idf": 1 + rng.random(), "coefs": [rng.gauss() for _ in classes]}
            for term in rng.sample(vocabulary, 100 * bool(version))
        }
        stage = "Staging" if version == 1 else "None"
        append_parquet_file(directory, "models", [metadata.values()])
        append_parquet_file(
            directory,
            "model_terms",
            [(f"m/{version}", t, *r.values()) for t, r in terms.items()],
        )
        append_parquet_file(
            directory,
            "model_versions",
            [(SERVED_MODEL_NAME, version, None, f"m/{version}", stage)],
        )

        def predict(text, metadata=metadata, terms=terms):
            scores = plain.compute_class_scores(text, metadata, terms, LEXICON)
            return max(scores, key=scores.get)

        predictors.append(predict)
    append_parquet_file(directory, "sentiment_lexicon", samples.LEXICON_ROWS)
    append_parquet_file(directory, "statements", STATEMENTS)
    append_parquet_file(directory, "new_texts", enumerate(TEXTS))
    return predictors


def test_compares_twenty_model_versions(spark, tmp_path, any_size):
    predictors = write_random_catalog(tmp_path, 20)
    expected = []
    for version, predict in enumerate(predictors):
        correct_count = sum(predict(text) == label for _, text, label in STATEMENTS)
        changed_count = sum(
            predict(text) != predictors[1](text) for _, text, _ in STATEMENTS
        )
        expected.append((version, correct_count / len(STATEMENTS), changed_count))
    comparison_df = scoring.compare_model_versions(spark, str(tmp_path))
    assert_rows(comparison_df.select("version", "accuracy", "changed_rows"), expected)


def test_plan_does_not_grow_with_model_count_and_tokenizes_once(
    spark, tmp_path, any_size
):
    def get_analyzed_plan(model_count):
        directory = str(tmp_path / str(model_count))
        write_random_catalog(directory, model_count)
        tables = (
            read_table(spark, directory, name) for name in ("models", "model_terms")
        )
        catalog = ModelCatalog(*tables, inputs.lexicon(spark, directory))
        predictions_df = predict_with_catalog(
            inputs.new_texts(spark, directory), ["text_id"], catalog
        )
        return predictions_df._jdf.queryExecution().analyzed().toString()

    few_models_plan = get_analyzed_plan(2)
    many_models_plan = get_analyzed_plan(20)
    assert (
        few_models_plan.count("\n") == many_models_plan.count("\n")
        and many_models_plan.count("MapInArrow") == 1
    )


def test_each_model_predicts_from_its_own_directory(spark, tmp_path):
    expected = [
        (f"m/{version}", text_id, predict(text))
        for version, predict in enumerate(write_random_catalog(tmp_path, 3))
        for text_id, text in enumerate(TEXTS)
    ]
    assert_rows(scoring.predict_from_model_folder(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("model", ["m-gone", "{}/nowhere", "{}"])
def test_missing_or_ambiguous_saved_model_raises_not_found(spark, tmp_path, model):
    write_random_catalog(tmp_path, 2)
    workspace = Workspace(spark, f"{tmp_path}/workspace")
    with pytest.raises(ModelNotFoundError):
        predict_with_saved_models(
            workspace, f"{tmp_path}/new_texts.parquet", [model.format(tmp_path)]
        )


def test_term_index_is_cached_per_worker():
    terms = [
        "a",
        "a\x00",
        "eight by",
        "eight byt",
        "a much longer term than eight bytes",
        "é",
    ]
    fake_broadcast = SimpleNamespace(value=pa.table({"term": terms}))
    assert TermIndex.of(fake_broadcast) is TermIndex.of(fake_broadcast)
    lookup_terms = pa.array(["skipped", "", "b", *terms[::-1]])[1:]
    assert TermIndex.of(fake_broadcast).places(lookup_terms).tolist() == [
        -1,
        -1,
        5,
        4,
        3,
        2,
        1,
        0,
    ]


def compute_expected_explanation(text_id, text, metadata, terms):
    scores = plain.compute_class_scores(text, metadata, terms, LEXICON)
    label = max(scores, key=scores.get)
    class_index = list(scores).index(label)
    vector = plain.compute_normalized_tfidf(
        plain.terms(text), {t: row["idf"] for t, row in terms.items()}
    )
    contributions = {
        term: weight * terms[term]["coefs"][class_index]
        for term, weight in vector.items()
    }
    sentiment = (
        scores[label]
        - metadata["classes"][class_index]["intercept"]
        - sum(contributions.values())
    )
    ranked = sorted(
        (contributions | {"<sentiment>": sentiment}).items(),
        key=lambda kv: (round(-kv[1], 9), kv[0]),
    )
    return [
        (text_id, label, rank, *contribution)
        for rank, contribution in enumerate(ranked[:5], start=1)
    ]


def test_explanations_rank_feature_contributions(spark, tmp_path, any_size):
    tied_terms = {
        word: {"idf": 1.0, "coefs": [0.5, 0.0, -0.5]}
        for word in "the day was at home".split()
    }
    append_parquet_file(write_catalog(tmp_path), "new_texts", enumerate(TEXTS))
    append_parquet_file(
        tmp_path,
        "model_terms",
        [("m-1", term, *row.values()) for term, row in tied_terms.items()],
    )
    expected = [
        r
        for pair in enumerate(TEXTS)
        for r in compute_expected_explanation(*pair, MODEL, MODEL_TERMS | tied_terms)
    ]
    assert_rows(scoring.explain_predictions(spark, str(tmp_path)), expected)


def compute_js_divergence(p_counts, q_counts):
    def entropy(distribution):
        return -sum(prob * math.log2(prob) for prob in distribution.values())

    p, q = (
        Counter({k: n / counts.total() for k, n in counts.items()})
        for counts in (p_counts, q_counts)
    )
    mixture = {term: prob / 2 for term, prob in (p + q).items()}
    return entropy(mixture) - (entropy(p) + entropy(q)) / 2


@pytest.mark.parametrize("has_training_terms", [True, False])
def test_daily_input_drift_from_training_data(spark, tmp_path, has_training_terms):
    training_texts = ["Worry, worry", "calm"] if has_training_terms else ["a", "b"]
    daily_texts = [["worry", "worry", "so so"], ["deadline"], ["", "a " * 201]]
    requests = [
        (n, NOON + timedelta(days=n), "/predict", json.dumps({"text": texts}))
        for n, texts in enumerate([*daily_texts, []])
    ]
    append_parquet_file(write_catalog(tmp_path), "score_requests", requests * 2)
    append_parquet_file(
        tmp_path,
        "statements",
        [(n, text, "x") for n, text in enumerate(training_texts)],
    )
    first_day_divergence = compute_js_divergence(
        Counter(worry=2, unknown=3), Counter(worry=2, calm=1, unknown=1)
    )
    metrics = [(0.25, 0.0), (0.6, first_day_divergence), (0.0, 1.0)]
    metrics = (
        metrics if has_training_terms else [(None, None), (0.6, None), (0.0, None)]
    )
    expected = [
        (
            "training",
            2,
            2 - has_training_terms,
            0,
            2 * (not has_training_terms),
            *metrics[0],
        ),
        ("2025-03-01", 3, 2, 0, 1, *metrics[1]),
        ("2025-03-02", 1, 1, 0, 0, *metrics[2]),
        ("2025-03-03", 2, 1, 1, 2, None, None),
    ]
    assert_rows(scoring.serving_input_drift(spark, str(tmp_path)), expected)
