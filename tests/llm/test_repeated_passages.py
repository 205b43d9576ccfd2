import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelflow.errors import SettingsError
from labelflow.llm import queries, repeated_passages, shards
from labelflow.llm.deep_shallow import compute_suffix_ranks
from labelflow.llm.repeated_passages import remove_repeated_passages
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXT_ROWS,
    make_documents_df,
    replace_words,
    prose,
)
from tests.support import assert_rows, read_rows

BYTE_FRAGMENTS = [
    b"a",
    b"ab",
    b"\x00",
    b"\xff",
    b"a" * 20,
    b"abcdefghijklmnopqrstuvwxyz",
]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=60),
    st.integers(8, 70),
    st.integers(8, 70),
)
def test_deep_shallow_ranks_match_naive_sort(fragments, first_length, second_length):
    data = b"".join(fragments) + bytes(150)
    starts, expected = np.arange(len(data) - 75), []
    for length in (first_length, second_length):
        suffixes = [data[start : start + length] for start in starts]
        sorted_suffixes, rank_offset = sorted(suffixes), len(expected)
        expected += [rank_offset + sorted_suffixes.index(suffix) for suffix in suffixes]
    sizes = np.array([len(starts)] * 2)
    lengths = np.repeat([first_length, second_length], sizes)
    ranks = compute_suffix_ranks(
        np.frombuffer(data, np.uint8), np.tile(starts, 2), lengths, sizes
    )
    assert ranks.tolist() == expected


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = "".join(chr(33 + i * 7 % 90) for i in range(90)) + "0123456789"
    rows = [
        (1, passage),
        (2, f" {passage[:99]}"),
        (3, f"{passage[99:]}  {passage}  "),
        (4, passage * 2),
    ]
    expected = [
        (1, 100, [], passage.encode()),
        (2, 100, [], rows[1][1].encode()),
        (3, 105, [{"start": 2, "end": 103}], b"9   "),
        (4, 200, [{"start": 0, "end": 200}], b""),
    ]
    assert_rows(remove_repeated_passages(make_documents_df(spark, rows)), expected)


@pytest.mark.parametrize(
    ("length", "hot_count", "senders"),
    [(100, 4096, 99), (100, 3, 99), (8, 20, 99), (67, 6, 4)],
)
def test_matches_brute_force_with_hot_anchors_and_relays(
    spark, monkeypatch, length, hot_count, senders
):
    monkeypatch.setattr(shards, "MAX_SENDERS", senders)
    monkeypatch.setattr(repeated_passages, "HOT_ANCHOR_COUNT", hot_count)
    monkeypatch.setattr(shards, "SHARD_BYTES", 30_000)
    rng = random.Random(length)
    passages = [prose(seed, rng.randint(3, 40)) for seed in range(12)]
    texts = ["".join(rng.choices(passages, k=rng.randint(1, 8))) for _ in range(150)]
    texts += [
        replace_words(prose("family", 200), rng.sample(range(200), 3))
        for _ in range(30)
    ]
    texts += ["".join(rng.choices("aé", [30, 1], k=600)) for _ in range(20)]
    rows = [*enumerate(texts, 1000), *EDGE_CASE_TEXT_ROWS, *EDGE_CASE_ID_ROWS]
    result = remove_repeated_passages(make_documents_df(spark, rows), length)
    assert_rows(result, plain.without_repeats(rows, length))


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
    with pytest.raises(SettingsError):
        remove_repeated_passages(make_documents_df(spark, []), min_bytes=7)


def test_query_scans_input_once_and_matches_brute_force(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in plain.without_repeats(rows, 100)
    ]
    result = queries.repeated_passages(spark, small_data_dir)
    assert_rows(result, expected)
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert result.count() == len(rows)
