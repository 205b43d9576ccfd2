import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labelflow.llm import byte_bpe, queries, word_encoder
from labelflow.llm.token_files import read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_ID_ROWS,
    EDGE_CASE_TEXT_ROWS,
    make_documents_df,
    id_order,
)
from tests.support import assert_rows, read_rows

# Use long-established Unicode characters so that all libraries agree on their categories.
CHARACTER_STRATEGY = st.characters(
    max_codepoint=0x3100, exclude_categories=["Cn", "Cs"]
)
FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "  ", "\n", "'s", "\x01", "\x1c", "́", "<|endoftext|>", "aaaa"]
)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY | st.text(CHARACTER_STRATEGY, max_size=6)).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.ByteBpe.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_RANKS)
    )


@pytest.fixture(scope="module")
def tiktoken_ids(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder():
    return word_encoder.WordEncoder.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_byte_bpe_matches_tiktoken_and_round_trips(vocabulary, tiktoken_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(tiktoken_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_byte_bpe_matches_tiktoken_within_and_beyond_length_buckets(
    vocabulary, tiktoken_ids
):
    rng = random.Random(4)
    sizes = [*range(1, 70), 127, 129, 256, 511, 512, 513, 5000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", " ", "ethé", "字=")
        for n in sizes
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


@pytest.mark.parametrize("unknown", [-1, 10**6])
def test_decode_rejects_unknown_token_ids(vocabulary, unknown):
    with pytest.raises(ValueError, match="vocabulary"):
        vocabulary.decode(pa.array([[5, unknown]]))


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_TEXT_ROWS, *EDGE_CASE_ID_ROWS], []], ids=["odd", "empty"]
)
def test_byte_bpe_round_trips_dataframe(spark, vocabulary, tiktoken_ids, rows):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert_rows(
        decoded_df,
        [
            (doc_id, tiktoken_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_byte_bpe_query_matches_tiktoken(spark, small_data_dir, tiktoken_ids):
    def build_expected_row(doc_id, text, **_):
        ids = tiktoken_ids(text)
        digests = (
            hashlib.sha256(v.encode()).hexdigest()
            for v in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = [build_expected_row(**row) for row in read_rows(small_data_dir, "documents")]
    assert_rows(queries.byte_bpe_round_trip(spark, small_data_dir), rows)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.drops_white_space
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def tokenize_in_file_order(rows, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    start = 0
    rows = sorted(
        rows, key=lambda row: (id_order(row[0]), zlib.crc32((row[1] or "").encode()))
    )
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


@pytest.mark.parametrize(
    ("name", "end_id", "token_type"),
    [(queries.WORD_TOKENIZER, 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_files_store_corpus_in_order(spark, tmp_path, name, end_id, token_type):
    rows = [*EDGE_CASE_TEXT_ROWS, *EDGE_CASE_ID_ROWS]
    output_dir = tmp_path / "my tokens"
    write_token_files(
        make_documents_df(spark, rows),
        queries.resolve_tokenizer_path(name),
        str(output_dir),
        end_id,
    )
    expected = list(tokenize_in_file_order(rows, name, end_id))
    assert_rows(read_token_files(spark, str(output_dir)), expected)

    shards = pq.read_table(output_dir / "manifest.parquet").sort_by("shard").to_pylist()
    stems = [f"{output_dir}/shard-{shard['shard']:06d}" for shard in shards]
    tokens = np.concatenate(
        [np.memmap(f"{stem}.tokens", token_type, "r") for stem in stems]
    )
    starts = [
        np.memmap(f"{stem}.offsets", "<u8", "r")[:-1] + shard["base"]
        for stem, shard in zip(stems, shards)
    ]
    assert len(shards) > 1
    assert tokens.tolist() == [token for *_, ids in expected for token in ids]
    assert np.concatenate(starts).tolist() == [start for _, start, *_ in expected]


def test_token_files_from_empty_input_are_not_overwritten(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        str(tmp_path),
    )
    write_token_files(*args, end_id=1)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args, end_id=1)


def test_token_files_query_matches_reference(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_data_dir, "documents")
    ]
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in tokenize_in_file_order(rows, queries.WORD_TOKENIZER, 1)
    ]
    assert_rows(queries.token_files(spark, small_data_dir), expected)
