"""Read and write a tokenised corpus as flat files that a training loop can memory-map.

Documents are range-partitioned by ``doc_id``. Each range is a shard of three little-endian files:

========================  ==========================================================
``shard-N.tokens``        token ids: uint16 if the vocabulary fits, else uint32
``shard-N.offsets``       uint64 start offset of each document, then the end offset
``shard-N.doc_ids``       int64; documents with a null id come last and have no entry
========================  ==========================================================

``manifest.parquet`` lists the shards. Its ``base`` column is the prefix sum of their token counts,
which converts a shard-relative offset to a global position. The manifest is written last, so its
presence marks the folder as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, spark_partition_id

from labelflow.cluster import files, task_files
from labelflow.cluster.ordering import with_running_totals
from labelflow.cluster.sizing import stage
from labelflow.llm import corpus, ragged, tasks
from labelflow.llm.word_encoder import WordEncoder

SHARD_TEXT_BYTES = 256 * 2**20

_ENCODE_BYTES = 4 * 2**20
_TOKENS_PER_READ = 2**20
_SHARD_EXTENSIONS = ("tokens", "offsets", "doc_ids")
_MANIFEST_SCHEMA = "shard int, token_type string, n_docs long, n_tokens long"


def _get_shard_paths(folder: str, shard: int) -> list[str]:
    return [
        f"{folder}/shard-{shard:06d}.{extension}" for extension in _SHARD_EXTENSIONS
    ]


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: WordEncoder, end_id: int
) -> list[dict]:
    """Write a partition as one shard and return its manifest entry, or no entry if it is empty."""
    first_batch = next(batches, None)
    if first_batch is None:
        return []
    shard = first_batch["shard"][0].as_py()
    n_docs = 0
    n_tokens = 0
    token_type = "<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4"
    with ExitStack() as stack:
        handles = map(task_files.create_file, _get_shard_paths(folder, shard))
        tokens_file, offsets_file, doc_ids_file = map(stack.enter_context, handles)
        offsets_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            for chunk in tasks.iter_slices(batch, "text", _ENCODE_BYTES):
                ids, offsets = encoder.encode(chunk["text"])
                ends = offsets[1:] + np.arange(1, len(offsets))
                tokens_file.write(
                    np.insert(ids.astype(token_type), offsets[1:], end_id)
                )
                offsets_file.write((n_tokens + ends).astype("<u8"))
                doc_ids_file.write(chunk["doc_id"].drop_null().to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + len(chunk), n_tokens + int(ends[-1])
    return [
        {
            "shard": shard,
            "token_type": token_type,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
    ]


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenise all documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    ``tokenizer_path`` is a local file in the ``tokenizers`` library format. ``folder`` must be new
    and accessible from all executors, as a mounted path or a store that Arrow can open. Null and
    empty texts produce only ``end_id``. Null ids sort last, and duplicate ids are ordered by the
    CRC-32 of their text so that they can span shards. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest.parquet"):
        raise FileExistsError(f"{folder} already holds token files")
    output_path = files.qualify_path(spark, folder)
    encoder = tasks.broadcast_value(spark, WordEncoder.from_file(tokenizer_path))
    schema = tasks.arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_shard(batches, output_path, encoder.value, end_id)
        yield pa.RecordBatch.from_pylist(entries, schema)

    min_shards = math.ceil(corpus.total_text_bytes(docs) / shard_text_bytes)
    sort_keys = col("doc_id").asc_nulls_last(), crc32("text")
    partitioned_df = (
        corpus.select_doc_texts(docs)
        .repartitionByRange(
            max(min_shards, corpus.shuffle_partitions(spark)), *sort_keys
        )
        .sortWithinPartitions(*sort_keys, "text")
        .withColumn("shard", spark_partition_id())
    )
    with files.scratch_scope():
        shards = stage(
            partitioned_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), "shards"
        )
        running_totals = with_running_totals(
            shards, ["shard"], {"base": col("n_tokens")}
        )
        manifest = running_totals.withColumn("base", col("base") - col("n_tokens"))
        files.publish_atomically(
            spark, f"{folder}/manifest.parquet", manifest.write.parquet
        )
    encoder.destroy()


def _read_shard(entry: dict, folder: str, packed: bool) -> Iterator[tasks.Columns]:
    token_type = np.dtype(entry["token_type"])
    with ExitStack() as stack:
        handles = map(task_files.open_file, _get_shard_paths(folder, entry["shard"]))
        tokens_file, offsets_file, doc_ids_file = map(stack.enter_context, handles)
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(doc_ids_file.read_buffer(), "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(entry["n_docs"] - len(non_null_ids), pa.int64())]
        )
        lengths = np.diff(offsets)
        for row_slice in ragged.slice_by_size(lengths, _TOKENS_PER_READ):
            slice_offsets = ragged.lengths_to_offsets(lengths[row_slice])
            ids = np.frombuffer(
                tokens_file.read_buffer(slice_offsets[-1] * token_type.itemsize),
                token_type,
            )
            ids = ids.astype("<u4")
            ids = (
                ragged.to_binary_array(ids, slice_offsets)
                if packed
                else ragged.to_list_array(ids.view("<i4"), slice_offsets)
            )
            yield doc_ids[row_slice], entry["base"] + offsets[row_slice], lengths[
                row_slice
            ], ids


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian uint32 values if ``packed`` is set.
    Files on mounted paths are memory-mapped; files in other stores are streamed.
    """
    ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    schema = tasks.arrow_schema(ddl)
    input_path = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for columns in _read_shard(entry, input_path, packed):
                yield from tasks.build_table(columns, schema).to_batches()

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        f"{folder}/manifest.parquet"
    )
    n_partitions = min(max(manifest.count(), 1), corpus.MAX_PARTITIONS)
    return manifest.repartitionById(n_partitions, "shard").mapInArrow(
        read_partition, ddl
    )
