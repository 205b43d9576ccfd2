import hashlib

import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXT_ROWS,
    make_documents_df,
    replace_words,
    prose,
)
from tests.support import append_parquet_file, assert_rows

BENCHMARK_ITEM = prose("item", 30)
CLEAN_ROWS = [(n, prose(n, 100 + n % 50)) for n in range(1000, 1060)]
LOW_QUALITY_ROWS = [
    (n, prose(n).upper().replace(" ", "!! ")) for n in range(2000, 2020)
]
DUPLICATE_ROWS = [
    (3000, CLEAN_ROWS[0][1]),
    (3001, CLEAN_ROWS[1][1].replace(". ", ".\n")),
]
NEAR_DUPLICATE_ROWS = [
    (4000, replace_words(CLEAN_ROWS[2][1], [50])),
    (4001, replace_words(CLEAN_ROWS[2][1], [20])),
]
CONTAMINATED_ROWS = [(5000, f"{prose('leak')} {replace_words(BENCHMARK_ITEM, [9])}")]


@pytest.fixture
def tables(tmp_path):
    labels = [
        (doc_id, int(doc_id < 2000))
        for doc_id, _ in CLEAN_ROWS[10:] + LOW_QUALITY_ROWS[5:]
    ]
    append_parquet_file(
        tmp_path,
        "documents",
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + NEAR_DUPLICATE_ROWS
        + CONTAMINATED_ROWS,
        DOCUMENTS_SCHEMA,
    )
    append_parquet_file(tmp_path, "labels", labels, "doc_id bigint, quality int")
    append_parquet_file(
        tmp_path, "benchmark", [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    return str(tmp_path)


def test_encodes_only_clean_documents_and_resumes_on_rerun(spark, tables, monkeypatch):
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in CLEAN_ROWS
    ]
    result = corpus_pipeline.run(spark, tables, f"{tables}/out")
    assert_rows(result.select("doc_id", "decoded_sha256"), expected)
    stage_dfs = (
        spark.read.parquet(f"{tables}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    assert [df.count() for df in stage_dfs] == [65, 63, 61, 60, 60]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, tables, f"{tables}/out").count() == 60


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        (
            "exact_dedup",
            [
                EDGE_CASE_TEXT_ROWS[1],
                EDGE_CASE_TEXT_ROWS[6],
                EDGE_CASE_TEXT_ROWS[13],
                EDGE_CASE_ID_ROWS[0],
                EDGE_CASE_ID_ROWS[4],
            ],
        ),
        (
            "near_dedup",
            [
                EDGE_CASE_TEXT_ROWS[4],
                EDGE_CASE_TEXT_ROWS[6],
                EDGE_CASE_TEXT_ROWS[13],
                EDGE_CASE_ID_ROWS[0],
                EDGE_CASE_ID_ROWS[4],
            ],
        ),
        ("decontamination", [(501, BENCHMARK_ITEM)]),
    ],
)
def test_filters_drop_only_expected_rows_and_preserve_schema(
    spark, tables, name, dropped, any_size
):
    rows = [*EDGE_CASE_TEXT_ROWS, *EDGE_CASE_ID_ROWS, (501, BENCHMARK_ITEM)]
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents_df(spark, rows), tables
    )
    assert filtered_df.dtypes == make_documents_df(spark, rows).dtypes
    for row in dropped:
        rows.remove(row)
    assert_rows(filtered_df.select("doc_id", "text"), rows)


def test_quality_filter_classifies_edge_case_rows_by_text(spark, tables):
    docs_df = make_documents_df(
        spark,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *EDGE_CASE_TEXT_ROWS,
            *EDGE_CASE_ID_ROWS,
            (501, LOW_QUALITY_ROWS[0][1]),
        ],
    )
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs_df, tables)
    assert filtered_df.dtypes == docs_df.dtypes
    subset_df = filtered_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN -10 AND 100")
    assert_rows(subset_df.select("doc_id", "text"), CLEAN_ROWS + EDGE_CASE_ID_ROWS)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_every_stage_handles_empty_input(spark, tables, name, apply):
    assert apply(spark, make_documents_df(spark, []), tables).count() == 0
