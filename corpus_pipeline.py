"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns, regardless of their names. Null text is treated as empty, null ids sort last, identical
rows are reduced to one, and empty input produces empty output. See the operators' docstrings for
details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from labelflow.cluster import files
from labelflow.llm import byte_bpe
from labelflow.llm.decontamination import drop_contaminated
from labelflow.llm.exact_dedup import drop_exact_duplicates
from labelflow.llm.jaccard_join import Similarity, drop_near_duplicates
from labelflow.llm.quality import drop_low_quality, fit_quality
from labelflow.llm.queries import BYTE_RANKS, table, resolve_tokenizer_path
from labelflow.llm.supervision import get_training_labels


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fit on labelled ``documents`` in ``sf_dir``."""
    labels = get_training_labels(table(spark, sf_dir, "labels"), "quality")
    return drop_low_quality(docs, fit_quality(table(spark, sf_dir), labels))


def keep_first_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and decoded-text SHA-256, which matches the input's."""
    tokenizer = byte_bpe.ByteBpe.from_file(resolve_tokenizer_path(BYTE_RANKS))
    return byte_bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_first_copy),
    ("near_dedup", keep_first_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, checkpointing each stage to Parquet.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    output_root = out_dir or files.app_scoped_path(spark, "pipeline")
    docs = table(spark, sf_dir)
    for name, stage_fn in STAGES:
        path = f"{output_root}/{name}.parquet"
        if not files.exists(spark, path):
            with files.scratch_scope():
                files.publish_atomically(
                    spark, path, stage_fn(spark, docs, sf_dir).write.parquet
                )
        docs = spark.read.parquet(path)
    return docs
