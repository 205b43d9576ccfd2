"""Test that approximate queries stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from labelflow.operators.split import assign_stable_splits
from labelflow.queries import estimates, preparation_sql
from labelflow.settings import SplitSettings
from tests import plain
from tests.support import frame, read_rows, run_sql


@pytest.fixture(scope="module")
def statements(data_dir):
    return [
        (row["statement"], row["status"]) for row in read_rows(data_dir, "statements")
    ]


@pytest.fixture(scope="module")
def prepared(data_dir):
    return run_sql(data_dir, preparation_sql.PREPARED_ROWS)[0]


def count_terms(prepared, ngram_min, ngram_max):
    term_counts = Counter()
    for _, text, _, _ in prepared:
        term_counts.update(plain.terms(text, "word", ngram_min, ngram_max))
    return term_counts


def test_length_quartiles(spark, data_dir, statements):
    lengths = defaultdict(list)
    for text, label in statements:
        lengths[label].append(len((text or "").split()))
    rows = estimates.approx_length_quartiles(spark, data_dir).collect()
    assert {row.label: row.row_count for row in rows} == {
        k: len(v) for k, v in lengths.items()
    }
    for label, n, *quartiles in rows:
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in lengths[label]
            assert (
                sum(length < value for length in lengths[label])
                <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(length <= value for length in lengths[label])
                >= (quantile - 0.01) * n - 1
            )


def test_duplicate_counts(spark, data_dir, statements):
    deduplicated, _ = run_sql(data_dir, preparation_sql.DEDUPLICATED_ROWS)
    (row,) = estimates.approx_duplicate_counts(spark, data_dir).collect()
    assert row[:2] == (len(statements), sum(copies for *_, copies in deduplicated))
    exact_counts = (
        len({text for text, _ in statements}),
        len(set(statements)),
        len(deduplicated),
    )
    assert row[2:] == pytest.approx(exact_counts, rel=0.05)


def test_term_cardinality(spark, data_dir, prepared):
    rows = sorted(estimates.approx_term_cardinality(spark, data_dir).collect())
    assert [row.n_words for row in rows] == [1, 2, 3, 4]
    for n, total, distinct in rows:
        exact_counts = count_terms(prepared, n, n)
        assert (total, distinct) == (
            exact_counts.total(),
            pytest.approx(len(exact_counts), rel=0.05),
        )


def test_frequent_terms(spark, data_dir, prepared):
    exact_counts = count_terms(prepared, 1, 2)
    rows = estimates.approx_frequent_terms(spark, data_dir).collect()
    error_bound = exact_counts.total() / 20_000
    assert {row.all_occurrences for row in rows} == {exact_counts.total()}
    assert {row.term for row in rows} >= {
        term for term, n in exact_counts.items() if n >= 2 * error_bound
    }
    for term, estimate, _ in rows:
        assert (
            exact_counts[term] >= error_bound
            and 0 <= exact_counts[term] - estimate <= error_bound
        )


def test_stable_split_proportions_are_within_tolerance(spark, data_dir, prepared):
    rows = estimates.approx_stratified_split(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (row[0], row[2]) for row in prepared
    )
    label_counts = Counter(row.label for row in rows)
    split_counts = Counter(row[1:] for row in rows)
    for label, n in label_counts.items():
        for split, p in {"train": 0.72, "val": 0.08, "test": 0.2}.items():
            assert (
                abs(split_counts[label, split] - n * p)
                <= 5 * (n * p * (1 - p)) ** 0.5 + 2
            )


def test_split_assignment_is_stable_as_data_grows(spark):
    def get_assignments(row_count, seed):
        hashes_df = frame(
            spark, [(str(n),) for n in range(row_count)], "text_hash string"
        )
        return set(assign_stable_splits(hashes_df, SplitSettings(seed=seed)).collect())

    assert (
        get_assignments(100, 42) < get_assignments(300, 42) != get_assignments(300, 1)
    )
