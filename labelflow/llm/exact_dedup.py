"""Exact deduplication as a stateful streaming job, using only built-in Spark expressions.

The keyed state is stored in RocksDB and never expires. For each digest it retains the id and the
locator (file and row) of the first document seen, but no text. A later document with that digest is
a *hit*: both texts are fetched by their locators and compared in full. Digests therefore only
identify candidates, and a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    least,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from labelflow.cluster import files
from labelflow.cluster.joins import join_groups
from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.llm import corpus
from labelflow.sources.stored import AppendTable
from labelflow.sources.tables import read_parquet_stream
from labelflow.streaming.job import StatefulJob

HITS_PER_SALT = 1000
# Prune the scan by file path when fetching texts from up to this many files; otherwise scan all.
MAX_NAMED_FILES = 1000

_LOCATOR_TYPE = "struct<file: string, row: long>"
_MEMBER_SCHEMA = (
    f"doc_id long, locator {_LOCATOR_TYPE}, digest string, "
    f"first_id long, first_locator {_LOCATOR_TYPE}, variant string"
)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces need no replacement."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest used as a text's lookup key."""
    return sha2(text, 256)


def _row_locator(scan_df: DataFrame) -> Column:
    metadata = scan_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _dedup_sort_key(id_col: str, locator_col: str) -> Column:
    fields = col(id_col).isNull(), col(id_col), col(locator_col)
    return struct(*map(Column.alias, fields, ("is_last", "doc_id", "locator")))


class ExactDedup(StatefulJob):
    """Groups exact duplicate texts in an append-only Parquet table of documents.

    Texts are compared after :func:`normalise_whitespace`, with null treated as empty. Each group
    keeps the row with the smallest id, even if it arrives late. Null ids sort last, and ties are
    broken by file path and row index. Existing files in the table must not change.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_path: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(spark, folder)
        self.table = table_path
        self.digest = digest
        self.schema: StructType = (
            spark.read.parquet(table_path).select("doc_id", "text").schema
        )
        self.members = AppendTable(spark, f"{folder}/members", _MEMBER_SCHEMA)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream."""
        return read_parquet_stream(self.spark, self.table, self.schema, files_per_batch)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union each micro-batch's documents with the updated state of their digests."""
        incoming_df = stream.select(
            self.digest(normalise_whitespace(corpus.text())).alias("digest"),
            corpus.doc_id(),
            _row_locator(stream).alias("locator"),
        )
        # Order by batch time first, so the document recorded for a digest never changes.
        sort_key = struct(
            "batch_time", _dedup_sort_key("doc_id", "locator").alias("document")
        )
        state_df = (
            incoming_df.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(
                F.min(sort_key)["document"].alias("first"), count(lit(1)).alias("seen")
            )
        )
        return incoming_df.unionByName(state_df, allowMissingColumns=True)

    def store(self, batch: DataFrame, part_id: int) -> None:
        with files.scratch_scope():
            staged = stage(corpus.coalesce_by_row_count(batch, batch.count()), "batch")
            is_state_row = col("seen").isNotNull()
            repeated_digests_df = staged.frame.filter(col("seen") > 1).select(
                "digest", "first", "seen"
            )
            incoming_df = staged.frame.filter(~is_state_row).select(
                "doc_id", "locator", "digest"
            )
            first_doc = coalesce("first", _dedup_sort_key("doc_id", "locator"))
            joined_df = join_groups(
                incoming_df, repeated_digests_df, ["digest"], "seen"
            ).select(
                *incoming_df.columns,
                first_doc["doc_id"].alias("first_id"),
                first_doc["locator"].alias("first_locator"),
                "seen",
            )
            joined_df = stage(
                corpus.coalesce_by_row_count(joined_df, staged.rows), "arrivals"
            ).frame
            is_hit = col("locator") != col("first_locator")
            members_df = joined_df.filter(~is_hit).unionByName(
                self._compared(joined_df.filter(is_hit)), allowMissingColumns=True
            )
            self.members.write(part_id, members_df)

    def _compared(self, hits: DataFrame) -> DataFrame:
        """Add ``variant``: null if the normalised text matches the first document's, else the text."""
        locators_df = hits.select(
            explode(array("locator", "first_locator")).alias("locator")
        )
        texts_df = self._fetch(stage(locators_df.distinct(), "locators"))
        salt = pmod(F.hash("locator"), ceil(col("seen") / HITS_PER_SALT))
        salted_df = hits.withColumn("salt", salt)
        first_docs_df = salted_df.select("first_locator", "salt").distinct()
        first_docs_df = first_docs_df.join(
            texts_df.toDF("first_locator", "first_text"), "first_locator"
        )
        return (
            salted_df.join(texts_df, "locator")
            .join(first_docs_df, ["first_locator", "salt"])
            .withColumn("variant", when(col("text") != col("first_text"), col("text")))
            .select(*hits.columns, "variant")
        )

    def _fetch(self, locators: SizedFrame) -> DataFrame:
        """Read the normalised text at each locator."""
        scan_df = locators.frame.sparkSession.read.schema(self.schema).parquet(
            self.table
        )
        source_files = (
            locators.frame.select("locator.file").distinct().take(MAX_NAMED_FILES + 1)
        )
        if len(source_files) <= MAX_NAMED_FILES:
            file_path = scan_df.metadataColumn("_metadata")["file_path"]
            scan_df = scan_df.filter(file_path.isin([row.file for row in source_files]))
        docs_df = scan_df.select(_row_locator(scan_df).alias("locator"), corpus.text())
        matched_df = docs_df.join(
            corpus.broadcast_if_small(locators), "locator", "left_semi"
        )
        texts = stage(
            matched_df.withColumn("text", normalise_whitespace(col("text"))), "texts"
        )
        if texts.rows != locators.rows:
            raise FileNotFoundError(
                f"files of {self.table} have changed since they were read"
            )
        return texts.frame

    def result(self) -> DataFrame:
        """Return each document's duplicate group assignment.

        Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        members_df = self.members.read()
        group_keys = ["first_locator", "variant"]
        row_key = _dedup_sort_key("doc_id", "locator")
        first_key = when(
            col("variant").isNull(), _dedup_sort_key("first_id", "first_locator")
        )
        groups_df = (
            members_df.filter(col("locator") != col("first_locator"))
            .groupBy(*group_keys)
            .agg(
                F.min(least(row_key, first_key)).alias("keeper"),
                count(lit(1)).alias("size"),
            )
            .withColumn("size", col("size") + col("variant").isNull().cast("long"))
        )
        canonical_doc = coalesce("keeper", row_key)
        return join_groups(members_df, groups_df, group_keys, "size").select(
            "doc_id",
            canonical_doc["doc_id"].alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (canonical_doc["locator"] == col("locator")).alias("kept"),
            "digest",
            "locator",
        )


def group_exact_duplicates(
    spark: SparkSession, table_path: str, folder: str | None = None
) -> DataFrame:
    """Run :class:`ExactDedup` on the files added since the last call with the same ``folder``."""
    job = ExactDedup(
        spark, folder or files.app_scoped_path(spark, "exact-dedup"), table_path
    )
    return job.catch_up(job.stream())


def _get_scan_path(docs: DataFrame) -> str | None:
    """Return the table path if ``docs`` is a plain scan of a whole Parquet table, else None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    path = plan.relation().location().rootPaths().head().toString()
    full_table_df = docs.sparkSession.read.parquet(path)
    return path if set(full_table_df.inputFiles()) == set(docs.inputFiles()) else None


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents with :class:`ExactDedup`, keeping all columns.

    The streaming source requires files, so any DataFrame other than a plain Parquet table scan is
    materialised first.
    """
    spark = docs.sparkSession
    if not (table_path := _get_scan_path(docs)):
        table_path = files.scratch_path(spark, "documents")
        docs.write.parquet(table_path)
    source_df = spark.read.schema(docs.schema).parquet(table_path)
    duplicates = stage(
        group_exact_duplicates(spark, table_path).filter("NOT kept").select("locator"),
        "copies",
    )
    duplicates = corpus.broadcast_if_small(duplicates)
    return source_df.join(
        duplicates, _row_locator(source_df) == duplicates["locator"], "left_anti"
    )
