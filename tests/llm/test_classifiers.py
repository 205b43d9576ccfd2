"""Classifier tests. All insults and threats are synthetic test data and target no one."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from labelflow.llm import abuse_grammar, quality, queries, toxicity
from labelflow.llm.supervision import get_training_labels
from tests.llm.samples import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXT_ROWS,
    make_documents_df,
    replace_words,
    prose,
)
from tests.support import assert_rows, frame, read_rows

AUTOMATON = abuse_grammar.Automaton()
CUE_WORD_SYMBOLS = {
    words.split()[0]: symbol for symbol, words in abuse_grammar.WORDS_BY_SYMBOL.items()
}
CLASSIFIERS = {
    "quality": (quality.fit_quality, quality.score_quality),
    "toxicity": (toxicity.fit_toxicity, toxicity.score_toxicity),
}


def make_labels_df(spark, rows):
    return frame(spark, rows, "doc_id bigint, label int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_training_labels_exclude_held_out_fold_and_nulls(spark):
    rows = [
        *((n, n % 2) for n in range(-20, 20)),
        (None, 1),
        (30, None),
        (31, 0),
        (31, 1),
    ]
    expected = [row for row in [*rows[:40], (31, 1)] if not is_held_out(row[0])]
    assert_rows(get_training_labels(make_labels_df(spark, rows), "label"), expected)


@pytest.mark.parametrize(
    ("query", "name", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy(spark, data_dir, query, name, threshold):
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "documents"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    true_labels = {row["doc_id"]: row[name] for row in read_rows(data_dir, "labels")}
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.8 * len(predictions) > 0


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(
    "classes", [[], [1], [0, 1]], ids=["no labels", "one class", "both"]
)
def test_scores_edge_case_rows_for_any_label_set(spark, name, classes):
    (fit, score), rows = CLASSIFIERS[name], [*EDGE_CASE_TEXT_ROWS, *EDGE_CASE_ID_ROWS]
    labels_df = make_labels_df(
        spark, zip([row[0] for row in EDGE_CASE_TEXT_ROWS], classes * len(rows))
    )
    model = fit(make_documents_df(spark, rows), labels_df)
    scores = (
        score(make_documents_df(spark, rows), model).select("doc_id", "score").collect()
    )
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[EDGE_CASE_TEXT_ROWS[0][0]] == pytest.approx(
        dict(scores)[EDGE_CASE_TEXT_ROWS[1][0]]
    )
    assert score(make_documents_df(spark, []), model).count() == 0


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = quality.FourierFeatures.draw(scales, 20_000, seed=1).of(points)[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / scales) ** 2).sum(axis=2))
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_calibration_pools_decreasing_bins():
    bins = np.array([(2, 0.2, 0), (2, 0.8, 2), (2, 1.2, 0), (4, 3.6, 4)])
    scores, probabilities = quality.fit_isotonic_curve(bins)
    assert scores == pytest.approx([0.1, 0.5, 0.9]) and probabilities == pytest.approx(
        [0, 0.5, 1]
    )


def test_summed_normal_equations_yield_ridge_optimum(spark, any_size):
    texts = [prose(n) if n % 3 else prose(n).replace(" ", " ### ") for n in range(60)]
    labels = np.array([n % 3 > 0 for n in range(60)], int)
    docs_df = make_documents_df(spark, enumerate(texts)).repartition(5)
    model = quality.fit_quality(
        docs_df, make_labels_df(spark, enumerate(labels)), ridge=0.1
    )
    features = model.features.of(quality.compute_text_statistics(pa.array(texts)))
    assert (
        np.abs(
            features.T @ (features @ model.weights - labels) + 0.1 * model.weights
        ).max()
        < 1e-8
    )


@given(st.lists(st.sampled_from(abuse_grammar.SYMBOLS), max_size=12))
def test_composed_automaton_matches_transducer_cascade(symbols):
    outputs, weights = symbols, np.ones(len(symbols))
    for transducer in abuse_grammar.CASCADE:
        state = transducer.start
        inputs = outputs
        outputs = []
        for position, symbol in enumerate(inputs):
            state, output, weight = transducer.step(state, symbol)
            outputs.append(output)
            weights[position] *= weight
    expected = weights[np.equal(outputs, abuse_grammar.ABUSE)].sum()
    assert AUTOMATON.score(symbols, [1] * len(symbols)) == pytest.approx(expected)


@given(st.lists(st.sampled_from([*CUE_WORD_SYMBOLS, *["plain"] * 20]), max_size=30))
def test_skipping_words_far_from_cues_preserves_score(words):
    symbols = [CUE_WORD_SYMBOLS.get(word, abuse_grammar.OTHER) for word in words]
    model = toxicity.ToxicityModel(automaton=AUTOMATON)
    features, _ = model.clause_figures(pa.array([" ".join(words)]))
    assert np.expm1(features[0, 1]) == pytest.approx(
        AUTOMATON.score(symbols, [1] * len(words))
    )


def test_toxicity_depends_on_clause_context(spark):
    expected_by_text = {
        "You are an idiot.": True,
        "You are not an idiot.": False,
        "You aren’t an idiot.": False,
        "No, you idiot!": True,
        "Thank you. Idiot lights are on the dashboard.": False,
        "You can put the old boxes in the trash": False,
        "The witness said you are an idiot.": False,
        "“You are an idiot” is a rude thing to say.": False,
        '"Hello" yourself, you total moron': True,
        "I will kill you.": True,
        "I'll really hurt your family": True,
        "I will never hurt you.": False,
        "I will kill the process that you started.": False,
        "Kill yourself.": True,
        "Nice try. Go kill yourself": True,
        "Don't kill yourself.": False,
        "You hurt yourself?": False,
        "Ten easy ways to hurt yourself on a ladder": False,
        "I hope you die.": True,
        "I hope you don't die.": False,
        "Fuck you.": True,
        "You're such a complete and utter scumbag": True,
        "You are nothing but trash": True,
        "Can you take out the trash?": False,
        "You have no brain you idiot": True,
        "I don't think you are an idiot.": False,
        "I said you are an idiot.": True,
        'The note read "You are wrong. You are an idiot."': False,
        'An open "quote. You are an idiot.\nA 5" nail': True,
        f"{prose(1, 50_000)} You worthless fool": True,
    }
    docs_df = make_documents_df(spark, enumerate(expected_by_text))
    scores_df = toxicity.score_toxicity(docs_df, toxicity.ToxicityModel())
    assert_rows(
        scores_df.selectExpr("doc_id", "score >= 0.5"),
        enumerate(expected_by_text.values()),
    )


def test_learns_insult_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(6)

    def make_toxic_text(seed):
        return replace_words(prose(seed), rng.sample(range(80), 3), "grux")

    duplicate_text = make_toxic_text("copied") + " quite unusual words"
    toxic_texts = [
        *map(make_toxic_text, range(10)),
        *(f"{duplicate_text} {n}" for n in range(20)),
    ]
    texts = [*toxic_texts, *map(prose, range(100, 300))]
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = toxicity.fit_toxicity(make_documents_df(spark, enumerate(texts)), labels_df)
    assert list(model.insults) == ["grux*"]
    unseen_df = make_documents_df(
        spark, [(1, make_toxic_text("new")), (2, f"{prose('new')} quite unusual words")]
    )
    scores_df = toxicity.score_toxicity(unseen_df, model)
    assert_rows(scores_df.selectExpr("doc_id", "score >= 0.5"), [(1, True), (2, False)])
