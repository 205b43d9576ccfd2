"""Tests that cleaning, token counts and n-grams match the Python reference on noisy text."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from labelflow.functions import ngrams, text
from labelflow.settings import ANALYZERS
from tests import plain
from tests.samples import generate_noisy_texts
from tests.support import assert_rows, make_texts_df

TEXTS = generate_noisy_texts(4000)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.clean_strict, plain.clean_strict),
        (text.clean_light, plain.clean_light),
        (text.token_count, lambda value: len((value or "").split())),
        (text.strip_space, lambda value: value and value.strip()),
    ],
)
def test_text_function_matches_reference(spark, function, expected):
    result_df = make_texts_df(spark, TEXTS).select("row_id", function(col("text")))
    assert_rows(result_df, enumerate(map(expected, TEXTS)))


@pytest.mark.parametrize("cleaner", text.CLEANERS.values())
def test_cleaning_is_idempotent(spark, cleaner):
    cleaned = cleaner(col("text"))
    assert make_texts_df(spark, TEXTS).filter(cleaner(cleaned) != cleaned).isEmpty()


def test_empty_and_null_like_texts_are_placeholders(spark):
    cases = {
        "": True,
        "NaN": True,
        " None": True,
        "NULL": True,
        "@user": True,
        "nan x": False,
    }
    is_placeholder = text.is_placeholder_text(text.clean_strict(col("text")))
    assert_rows(
        make_texts_df(spark, cases).select("text", is_placeholder), cases.items()
    )


def count_expected_ngrams(texts, *ngram_args):
    counts = [Counter() for _ in texts]
    for extracted in ngrams.extract_ngrams(
        pa.array(["skipped", *texts], pa.string())[1:], *ngram_args
    ):
        for row_index, code, count in zip(*extracted.per_text()):
            counts[row_index][extracted.terms[code].as_py()] = count
    return counts


@pytest.mark.parametrize("analyzer", ANALYZERS)
@pytest.mark.parametrize("lengths", [(1, 1), (1, 2), (2, 5), (4, 6)])
def test_ngrams_match_reference_on_noisy_texts(analyzer, lengths):
    expected = [plain.terms(value, analyzer, *lengths) for value in TEXTS[:500]]
    assert count_expected_ngrams(TEXTS[:500], analyzer, *lengths) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text(), min_size=1),
    st.sampled_from(ANALYZERS),
    st.integers(1, 4),
)
def test_ngrams_match_reference_on_arbitrary_texts(texts, analyzer, max_n):
    expected = [plain.terms(value, analyzer, 1, max_n) for value in texts]
    assert count_expected_ngrams(texts, analyzer, 1, max_n) == expected


def test_batch_slices_limit_character_ngram_count():
    texts = pa.array(["some words of a text " * 50] * 2000)
    ngram_args = ("char_wb", 2, 5)
    chunks = [
        texts[batch_slice]
        for batch_slice in ngrams.iter_batch_slices(texts, ngram_args)
    ]
    counts = [
        sum(
            len(extracted.codes)
            for extracted in ngrams.extract_ngrams(chunk, *ngram_args)
        )
        for chunk in chunks
    ]
    assert sum(map(len, chunks)) == len(texts) and max(counts) < 2_000_000 < sum(counts)


def test_ascii_texts_are_tokenized_without_decoding(monkeypatch):
    monkeypatch.delattr(ngrams, "_code_points")
    texts = [f"ab{chr(code_point)}cd e" for code_point in range(128)]
    (extracted,) = ngrams.extract_ngrams(pa.array(texts), "word", 1, 1)
    expected = [word for text in texts for word in plain.terms(text, "word", 1, 1)]
    assert extracted.terms.take(extracted.codes).to_pylist() == expected


def test_batch_slices_cover_all_rows_without_splitting_texts():
    texts = ["a" * 3_000_000, None, "b" * 9_000_000, "c", "d" * 3_000_000]
    chunks = [
        texts[batch_slice] for batch_slice in ngrams.iter_batch_slices(pa.array(texts))
    ]
    assert len(chunks) > 1
    assert sum(chunks, []) == texts


def test_ngrams_can_be_restricted_to_allowed_bigrams():
    bigrams = pa.array(["aa bb", "bb cc", "dd ee", "ee aa"])
    counts = count_expected_ngrams(
        ["aa bb cc dd ee", "aa bb"], "word", 2, 4, ngrams.TermIndex(bigrams)
    )
    assert counts == [
        Counter(["aa bb", "bb cc", "dd ee", "aa bb cc"]),
        Counter(["aa bb"]),
    ]


def test_whitespace_split_ignores_buffer_bytes_after_last_text():
    texts = pa.array([b"so good ", b"\xff"]).view(pa.string())[:1]
    assert ngrams.split_on_whitespace(texts).terms.to_pylist() == ["so", "good"]
