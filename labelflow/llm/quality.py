"""A quality classifier: kernel ridge regression on document statistics, isotonically calibrated.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces
to a fixed-size linear system. Each partition of the labelled documents computes partial normal
equations, Spark sums them, and only the aggregated system is solved on the driver. The calibration
is fitted on leave-one-out scores, which approximate the scores of unseen documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, floor, lit, stddev_pop

from labelflow.cluster import files
from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.llm import corpus, ragged, tasks
from labelflow.llm.words import Words, hash_windows

MIN_QUALITY_SCORE = 0.3

_CHARACTER_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@\\^_`{|}~[]",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in char_class for char_class in _CHARACTER_CLASSES] for byte in range(256)],
    int,
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_ROWS_PER_CHUNK = 2048
_SCORE_BINS = 200


def _count_repeated_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes within each text, excluding first occurrences."""
    keys = np.sort(ragged.parent_indices(counts).astype(np.uint64) << 40 | hashes >> 24)
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> 40).view(np.int64), None, len(counts)
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with character class ratios, repetition ratios and length features."""
    words = Words.between_spaces(texts)
    data, offsets = ragged.flatten_bytes(texts)
    byte_histograms = (
        np.bincount(text_bytes, minlength=256)
        for text_bytes in np.split(data, offsets[1:-1])
    )
    char_class_counts = np.array(
        [histogram @ _BYTE_CLASS_MATRIX for histogram in byte_histograms]
    )

    hashes = ragged.mix64(words.hashes())
    counts = np.diff(words.offsets)
    is_consecutive_repeat = np.ones(len(hashes), bool)
    is_consecutive_repeat[
        ragged.run_offsets(hashes, ragged.parent_indices(counts))[:-1]
    ] = False
    trigram_counts = np.maximum(counts - 2, 0)
    trigrams = hash_windows(hashes, "111")[
        ragged.concat_ranges(words.offsets[:-1], trigram_counts)
    ]
    word_counts = [
        _count_repeated_hashes(hashes, counts),
        _count_repeated_hashes(trigrams, trigram_counts),
        ragged.segment_sums(is_consecutive_repeat, words.offsets),
        ragged.segment_sums(words.lengths == 1, words.offsets),
        ragged.segment_sums((words.lengths > 1) & (words.lengths <= 3), words.offsets),
    ]
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(counts, 1)
    ratios = np.hstack(
        [char_class_counts / n_bytes[:, None], np.transpose(word_counts / n_words)]
    )
    return np.column_stack(
        [np.sqrt(ratios), np.log(n_words), np.log(n_bytes / n_words)]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        """Sample random features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), n_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform rows of statistics into Fourier features."""
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is of good quality. It must not be null."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                self.features.of(compute_text_statistics(chunk["text"])) @ self.weights
                for batch in tasks.iter_slices(pa.record_batch({"text": texts}), "text")
                for chunk in _split_batch(batch)
            ]
            return pa.array(
                np.interp(
                    np.hstack([[], *chunk_scores]), self.raw_scores, self.probabilities
                )
            )

        return quality_score(text)


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        batch.slice(offset, _ROWS_PER_CHUNK)
        for offset in range(0, len(batch), _ROWS_PER_CHUNK)
    ]


def _labelled_statistics(docs: DataFrame, labels: SizedFrame) -> DataFrame:
    """Join text statistics to labels. Broadcast small label sets; else shuffle statistics, not text."""

    def compute_statistics(texts: pa.Array) -> tasks.Columns:
        return [
            ragged.to_list_array(
                compute_text_statistics(texts).ravel(),
                _NUM_STATISTICS * np.arange(len(texts) + 1),
            )
        ]

    texts = corpus.select_doc_texts(docs)
    schema = "statistics array<double>"
    if corpus.can_broadcast_ids(labels):
        return tasks.derive_columns(
            texts.join(broadcast(labels.frame), "doc_id"),
            "text",
            compute_statistics,
            schema,
        )
    return tasks.derive_columns(texts, "text", compute_statistics, schema).join(
        labels.frame, "doc_id"
    )


def _iter_examples(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple]:
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
        statistics = (
            chunk["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
        )
        yield features.of(statistics), chunk["label"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""
    shape = len(features.phases) + 1, len(features.phases) + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for feature_matrix, labels in _iter_examples(batches, features):
            partial_sum += feature_matrix.T @ np.column_stack([feature_matrix, labels])
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": indices, "value": partial_sum.flat[indices]})

    cells = examples.mapInArrow(aggregate_partition, "cell long, value double").groupBy(
        "cell"
    )
    cells = cells.agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(shape)
    equations.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return equations


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the count, score sum and label sum per leave-one-out score bin, in ascending order."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in _iter_examples(batches, features):
            leverage = ((feature_matrix @ gram_inverse) * feature_matrix).sum(axis=1)
            loo_scores = labels - (labels - feature_matrix @ weights) / (1 - leverage)
            yield pa.record_batch(
                {"raw": np.clip(loo_scores, -0.5, 1.5), "label": labels}
            )

    bins = (
        examples.mapInArrow(score_partition, "raw double, label int")
        .groupBy(floor(col("raw") * _SCORE_BINS / 2))
        .agg(F.count(lit(1)), F.sum("raw"), F.sum("label"))
    )
    return np.array(sorted(bins.collect()), float).reshape(-1, 4)[:, 1:]


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to (count, score sum, label sum) bins by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    count, score_sum, label_sum = np.transpose(pools or [(1, 0, 0.5)])
    return score_sum / count, label_sum / count


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    kernel_width: float = 5.0,
    ridge: float = 0.05,
    seed: int = 42,
) -> QualityModel:
    """Fit the model on all documents with a ``label`` in ``labels``: 1 for good, 0 for bad.

    ``labels`` must have one row per ``doc_id``. ``kernel_width`` is in standard deviations of the
    statistics. With no labelled documents, every text scores 0.5. With only one class, every text
    scores that class's label.
    """
    with files.scratch_scope():
        stddev_exprs = {
            f"spread_{i}": stddev_pop(col("statistics")[i])
            for i in range(_NUM_STATISTICS)
        }
        labelled = _labelled_statistics(docs, stage(labels, "labels")).select(
            "statistics", "label"
        )
        staged = stage(labelled, "examples", **stddev_exprs)
        examples = corpus.coalesce_by_row_count(staged.frame, staged.rows)

        # Set a minimum scale so a near-constant statistic doesn't turn unseen texts into outliers.
        scales = np.array(
            [max(staged.figures[name] or 0, 0.05) for name in stddev_exprs]
        )
        features = FourierFeatures.draw(kernel_width * scales, n_features, seed)
        equations = _build_normal_equations(examples, features)
        # Use eigh, as multithreaded LU can deadlock in a process that has forked Spark's JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
        gram_inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        weights = gram_inverse @ equations[:, -1]
        curve = fit_isotonic_curve(
            _bin_leave_one_out_scores(examples, features, gram_inverse, weights)
        )
    return QualityModel(features, weights, *curve)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` between 0 and 1, based only on its text.

    Null text is scored as an empty string, whose statistics are all 0. Null and duplicate ids pass
    through.
    """
    return docs.select(corpus.doc_id(), model.score(corpus.text()).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep documents that score at least ``min_score``, with all their columns and no shuffle."""
    return docs.filter(model.score(corpus.text()) >= min_score)
