"""Deduplication of redelivered rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with equal keys are identical.

    Streaming state holds only the keys and never expires, because a redelivery can arrive
    arbitrarily late. Unlike a batch query, a stream would shuffle all duplicates to one task, so
    each Arrow batch is deduplicated first.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    prefiltered_df = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return prefiltered_df.dropDuplicates(keys)
