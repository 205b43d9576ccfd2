import random
from itertools import combinations

from labelflow.llm import decontamination, queries
from labelflow.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXT_ROWS,
    make_documents_df,
    replace_words,
    prose,
)
from tests.support import assert_rows, frame, read_rows

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(13))


def make_benchmark_df(spark, items):
    return frame(spark, items, "item_id bigint, text string")


def test_flags_up_to_two_substitutions_but_not_three(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (n, f"{prose(n, 9)} {replace_words(BENCHMARK_ITEM, positions)} end")
        for n, positions in enumerate(cases)
    ]
    flags_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    expected = [(n, len(positions) < 3) for n, positions in enumerate(cases)]
    assert_rows(flags_df.select("doc_id", "contaminated"), expected)


def test_find_overlaps_ignores_case_and_punctuation(spark):
    item = " ".join(f"é{n}" for n in range(40))
    excerpt = (
        replace_words(" ".join(item.split()[5:30]), [12]).upper().replace(" ", ",\n“")
    )
    rows = [(1, f"one two three {excerpt} four")]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(7, item)])
    )
    assert_rows(overlaps_df.drop("row_hash"), [(1, 7, 3, 28, 5)])


def test_matches_brute_force(spark, any_size):
    rng = random.Random(3)
    items = [(n, prose(f"item {n}", n)) for n in (1, 7, 8, 12, 13, 30)]
    items += [
        (40, None),
        (41, ""),
        (42, "Two words!"),
        (43, "spam " * 15),
        (None, prose("twice")),
    ]
    texts = [text for _, text in items]
    for _, text in items[:6] * 12:
        num_words = len(text.split())
        edited_words = replace_words(
            text, rng.sample(range(num_words), rng.randint(0, min(num_words, 5)))
        ).split()
        texts.append(
            " ".join(
                [prose(rng.random(), 12), *edited_words[rng.randint(0, 1) :], "end"]
            )
        )
    rows = [
        *enumerate(texts, 1000),
        *EDGE_CASE_ID_ROWS,
        *(r for r in EDGE_CASE_TEXT_ROWS if len(r[1] or "") < 20_000),
    ]
    expected = []
    for doc_id, text in rows:
        matched_ids = [
            item_id
            for item_id, item in items
            if plain.overlaps_benchmark_item(text, item)
        ]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                [item_id for item_id in matched_ids if item_id is not None],
            )
        )
    flags_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(flags_df.drop("overlap_words"), expected)
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    expected_clean = [
        row for row, (_, contaminated, _) in zip(rows, expected) if not contaminated
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected_clean)


def test_duplicate_benchmark_items_do_not_increase_candidate_count(spark, monkeypatch):
    candidate_counts = []

    def verify_spy(candidates_df, original_verify=decontamination._verified):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    docs_df = make_documents_df(spark, [(1, BENCHMARK_ITEM), (2, prose(2))])
    for num_copies in (1, 300):
        clean_df = drop_contaminated(
            docs_df,
            make_benchmark_df(spark, [(n, BENCHMARK_ITEM) for n in range(num_copies)]),
        )
        assert_rows(clean_df.select("doc_id"), [(2,)])
    assert candidate_counts[0] == candidate_counts[1] > 0


def test_handles_overlap_at_end_of_long_text_and_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, f"{prose(1, 200_000)} {BENCHMARK_ITEM}")])
    items = [(1, BENCHMARK_ITEM)]
    assert_rows(
        flag_contamination(docs_df, make_benchmark_df(spark, items)),
        [(1, True, [1], 13)],
    )
    assert_rows(
        flag_contamination(docs_df, make_benchmark_df(spark, [])), [(1, False, [], 0)]
    )
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_query_flags_all_documents_containing_benchmark_items(spark, data_dir):
    items = [" ".join(row["text"].split()) for row in read_rows(data_dir, "benchmark")]
    texts = {
        r["doc_id"]: " ".join(r["text"].split())
        for r in read_rows(data_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = queries.benchmark_contamination(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(texts)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(verbatim_ids)
    )
