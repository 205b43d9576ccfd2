import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from labelflow.llm import exact_dedup, queries, queries_sql
from labelflow.llm.exact_dedup import (
    ExactDedup,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm import plain
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_ID_ROWS, EDGE_CASE_TEXT_ROWS
from tests.support import append_parquet_file, assert_matches_sql, assert_rows

DUPLICATE_ROWS = [
    (1000 + n, "hot" + " \t\n"[n % 3] * (1 + n % 4) + "text") for n in range(60)
]
NORMALIZATION_EDGE_CASES = [
    (2000, " hot text"),
    (2001, "hot text "),
    (2002, "Hot text"),
    (2003, "hot\xa0text"),
]
ROWS = [
    *EDGE_CASE_TEXT_ROWS,
    *EDGE_CASE_ID_ROWS,
    *DUPLICATE_ROWS,
    *NORMALIZATION_EDGE_CASES,
]


def drop_internal_columns(df):
    return df.drop("digest", "locator")


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, tmp_path, monkeypatch, any_size
):
    monkeypatch.setattr(exact_dedup, "HITS_PER_SALT", 7)
    input_dir = tmp_path / "with space %41"
    for file_rows in (ROWS[1::2], ROWS[0::2]):
        append_parquet_file(input_dir, "documents", file_rows, DOCUMENTS_SCHEMA)
    job = ExactDedup(
        spark,
        str(tmp_path / "job"),
        str(input_dir / "documents.parquet"),
        digest=lambda text: (length(text) % 3).cast("string"),
    )
    assert_rows(
        drop_internal_columns(job.catch_up(job.stream(files_per_batch=1))),
        plain.exact_groups(ROWS),
    )


def test_state_survives_crash_and_late_lower_id_becomes_canonical(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "documents.parquet")
    job_dir = tmp_path / "job"
    append_parquet_file(
        tmp_path, "documents", [(5, "a b"), (6, "a  b"), (7, "c")], DOCUMENTS_SCHEMA
    )
    initial_df = group_exact_duplicates(spark, table_path, str(job_dir))
    assert_rows(
        drop_internal_columns(initial_df),
        [(5, 5, 2, True), (6, 5, 2, False), (7, 7, 1, True)],
    )

    def store_then_fail(self, batch_df, part, original_store=ExactDedup.store):
        original_store(self, batch_df, part)
        raise RuntimeError("stopped")

    append_parquet_file(
        tmp_path, "documents", [(1, "a\nb"), (8, "c"), (9, None)], DOCUMENTS_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ExactDedup, "store", store_then_fail)
        group_exact_duplicates(spark, table_path, str(job_dir))
    expected = [(1, 1, 3, True), (5, 1, 3, False), (6, 1, 3, False)]
    expected += [(7, 7, 2, True), (8, 7, 2, False), (9, 9, 1, True)]
    assert_rows(
        drop_internal_columns(group_exact_duplicates(spark, table_path, str(job_dir))),
        expected,
    )

    state_df = spark.read.format("statestore").load(str(job_dir / "checkpoint"))
    assert_rows(
        state_df.select("value.min.document.doc_id", "value.count"),
        [(5, 3), (7, 2), (9, 1)],
    )
    conf = json.loads((job_dir / "checkpoint/offsets/0").read_text().splitlines()[1])[
        "conf"
    ]
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]


def test_full_scan_reuses_source_files_and_subset_is_deduplicated_independently(
    spark, tmp_path
):
    append_parquet_file(
        tmp_path, "documents", [(1, "a"), (2, "a"), (3, "a")], DOCUMENTS_SCHEMA
    )
    source_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    deduplicated_df = drop_exact_duplicates(source_df)
    assert_rows(deduplicated_df, [(1, "a")])
    assert set(source_df.inputFiles()) <= set(deduplicated_df.inputFiles())
    assert_rows(drop_exact_duplicates(source_df.filter("doc_id > 1")), [(2, "a")])


def test_falls_back_to_scan_when_duplicates_span_too_many_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "MAX_NAMED_FILES", 1)
    for offset in range(3):
        append_parquet_file(tmp_path, "documents", ROWS[offset::3], DOCUMENTS_SCHEMA)
    result_df = group_exact_duplicates(spark, str(tmp_path / "documents.parquet"))
    assert_rows(drop_internal_columns(result_df), plain.exact_groups(ROWS))


def test_empty_input_returns_no_rows(spark, tmp_path):
    append_parquet_file(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    assert queries.exact_copies(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.exact_copies(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.EXACT_COPY_GROUPS)
