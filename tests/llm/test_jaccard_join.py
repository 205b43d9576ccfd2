import random
from fractions import Fraction

import numpy as np
import pytest

from labelflow.cluster.sizing import stage
from labelflow.llm import jaccard_join as module
from labelflow.llm import queries, queries_sql, signature_tree
from labelflow.llm.components import connected_components
from labelflow.llm.jaccard_join import Similarity, drop_near_duplicates, jaccard_join
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXT_ROWS,
    make_documents_df,
    replace_words,
    prose,
)
from tests.support import assert_matches_sql, assert_rows, frame


def make_near_duplicate_groups():
    """Generate (id, text) rows containing groups of near-duplicates.

    Includes a large group near the similarity threshold, small groups, a chain of overlapping
    texts and texts that are mostly boilerplate.
    """
    rng = random.Random(1)
    texts = [
        replace_words(
            prose("crowd", 150), rng.sample(range(150), rng.randint(0, 4)), f"e{n % 40}"
        )
        for n in range(120)
    ]
    for seed in range(15):
        texts += [
            replace_words(prose(seed, 90), rng.sample(range(90), n))
            for n in (0, 1, 1, 2, 6)
        ]
    texts += [
        " ".join(f"w{i}" for i in range(start, start + 60))
        for start in range(0, 120, 3)
    ]
    texts += [
        f"{prose('footer', 50)} {prose(seed, seed % 9)}" for seed in range(100, 130)
    ]
    return list(zip(rng.sample(range(1000, 9000), len(texts)), texts))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(num_shingles):
        return " ".join(f"w{i}" for i in range(num_shingles + 3))

    rows = [
        (1, make_text(20)),
        (2, make_text(17).upper()),
        (3, make_text(14)),
        (4, "Ä b"),
        (5, "ä B"),
        (6, "ä\tb "),
    ]
    result_df = jaccard_join(make_documents_df(spark, rows), Similarity(4, 0.85)).drop(
        "row_hash"
    )
    expected = [(1, 20, 1, 1, True), (2, 17, 1, 1, False), (3, 14, 3, 0, True)]
    assert_rows(
        result_df,
        [*expected, (4, 1, 4, 0, True), (5, 1, 5, 1, True), (6, 1, 5, 1, False)],
    )


@pytest.mark.parametrize(("tree_sets", "width", "percent"), [(512, 4, 85), (8, 5, 80)])
def test_matches_brute_force_for_any_tree_size(
    spark, monkeypatch, tree_sets, width, percent
):
    monkeypatch.setattr(module, "TREE_SETS", tree_sets)
    rows = [*make_near_duplicate_groups(), *EDGE_CASE_TEXT_ROWS, *EDGE_CASE_ID_ROWS]
    result_df = jaccard_join(
        make_documents_df(spark, rows), Similarity(width, percent / 100)
    )
    assert_rows(
        result_df.drop("is_first", "row_hash"),
        plain.find_jaccard_components(rows, width, percent),
    )


def test_components_are_unchanged_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr(module, "TREE_SETS", 8)
    result_df = jaccard_join(
        make_documents_df(spark, make_near_duplicate_groups()),
        Similarity(4, 0.85),
        count_links=False,
    )
    expected = [
        row[:3]
        for row in plain.find_jaccard_components(make_near_duplicate_groups(), 4, 85)
    ]
    assert_rows(result_df.drop("is_first", "row_hash"), expected)


def test_dropping_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    pair_counts = []
    original_forests = module._forests

    def forests_spy(trees, pairs_df, threshold):
        pair_counts.append(pairs_df.count())
        return original_forests(trees, pairs_df, threshold)

    monkeypatch.setattr(module, "TREE_SETS", 10)
    monkeypatch.setattr(module, "_forests", forests_spy)
    rows = [
        (n, replace_words(prose("crowd", 200), [n % 200], f"e{n}")) for n in range(400)
    ]
    assert [
        row.doc_id
        for row in drop_near_duplicates(make_documents_df(spark, rows)).collect()
    ] == [0]
    assert sum(pair_counts) < 4 * len(rows) / 10


def test_traversal_prunes_internal_nodes(monkeypatch):
    pair_counts = []
    original_filter = signature_tree._promising

    def filter_spy(left, right, left_nodes, right_nodes, threshold):
        pair_counts.append(len(left_nodes))
        return original_filter(left, right, left_nodes, right_nodes, threshold)

    monkeypatch.setattr(signature_tree, "_promising", filter_spy)
    set_ids = np.repeat(np.arange(256), 10)
    sizes = np.full(256, 10)
    bitmaps = signature_tree.build_bitmaps(
        set_ids, set_ids // 2 * 10 + np.tile(np.arange(10), 256), 256
    )
    leaves = signature_tree.TreeLevel(bitmaps, sizes, sizes)
    pairs = signature_tree.find_similar_leaf_pairs(leaves, leaves, Fraction(4, 5))
    assert sorted(zip(*pairs)) == [(n, n + 1) for n in range(0, 256, 2)]
    assert sum(pair_counts) < 1000


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(300), 300)
    pairs = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    edges_df = frame(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    expected = [
        *((n, 0) for n in range(1, 300)),
        *((n, 500) for n in [*range(501, 600), 999]),
    ]
    assert_rows(connected_components(stage(edges_df, "edges")), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.jaccard_components(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.JACCARD_COMPONENTS)
