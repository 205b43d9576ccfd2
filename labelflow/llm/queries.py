"""Queries that run each corpus operator on a directory of tables, with production settings.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``. Large outputs such as
token ids and cleaned text are summarised as counts and digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from labelflow.cluster.files import app_scoped_path
from labelflow.errors import SettingsError
from labelflow.llm import byte_bpe, quality, toxicity
from labelflow.llm.decontamination import flag_contamination
from labelflow.llm.exact_dedup import group_exact_duplicates
from labelflow.llm.jaccard_join import Similarity, jaccard_join
from labelflow.llm.main_text import extract_main_text
from labelflow.llm.personal_data import find_personal_data
from labelflow.llm.repeated_passages import remove_repeated_passages
from labelflow.llm.supervision import get_training_labels, with_prediction
from labelflow.llm.token_files import read_token_files, write_token_files
from labelflow.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1

_BASE_KINDS = ("email", "ip", "card", "phone")


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and summarise each document."""
    tokens_dir = out_dir or app_scoped_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        table(spark, data_dir), tokenizer_path, tokens_dir, END_OF_DOCUMENT
    )
    tokens = read_token_files(spark, tokens_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 4-word shingle Jaccard >= 0.85."""
    joined = jaccard_join(
        table(spark, data_dir), Similarity(shingle_words=4, threshold=0.85)
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity grammar on an 80% training split and score every document."""
    docs = table(spark, data_dir)
    labels = table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, get_training_labels(labels, "toxic"))
    return with_prediction(
        toxicity.score_toxicity(docs, model), toxicity.TOXICITY_THRESHOLD
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on an 80% training split and score every document."""
    docs = table(spark, data_dir)
    labels = table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, get_training_labels(labels, "quality"))
    return with_prediction(
        quality.score_quality(docs, model), quality.MIN_QUALITY_SCORE
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them back to text."""
    vocabulary = byte_bpe.ByteBpe.from_file(
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    return byte_bpe.round_trip(table(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phones, and list all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_personal_data(table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more and report how much is removed per document."""
    lengths = transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeated_passages(table(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching items."""
    return flag_contamination(
        table(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def exact_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. Reusing ``out_dir`` reads only new files."""
    groups = group_exact_duplicates(spark, table_path(data_dir, "documents"), out_dir)
    return groups.withColumnRenamed("digest", "text_sha256").drop("locator")
