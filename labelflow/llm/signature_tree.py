"""Signature trees and dual-tree traversal for similarity joins over token sets.

Each leaf stores one set as a bitmap. An internal node stores the OR of its descendants' bitmaps and
the range of their set sizes. The number of bits two nodes share is an upper bound on the overlap of
any two sets below them, so node pairs that cannot meet the threshold are pruned.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 4

_WORDS_PER_STEP = 2**18


class TreeLevel(NamedTuple):
    """The nodes of a tree at one depth."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level by merging each group of up to ``FAN_OUT`` nodes."""
        group_starts = np.arange(0, len(self.smallest), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum)
        return TreeLevel(
            *(
                ufunc.reduceat(values, group_starts)
                for ufunc, values in zip(reducers, self)
            )
        )


def meets_jaccard_threshold(overlap, left_size, right_size, threshold: Fraction):
    """Return whether Jaccard similarity is at least ``threshold``. Accepts arrays or Spark columns."""
    union = left_size + right_size - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def build_bitmaps(set_ids: np.ndarray, bits: np.ndarray, n_sets: int) -> np.ndarray:
    """Build one row of 64-bit words per set from each token's set id and bit position."""
    width = int(bits.max(initial=0)) // 64 + 1
    words = np.zeros(n_sets * width, np.uint64)
    np.add.at(
        words,
        set_ids * width + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return words.reshape(n_sets, width)


def _promising(
    left: TreeLevel,
    right: TreeLevel,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    max_overlap = np.minimum(left.largest[left_idx], right.largest[right_idx])
    batch_size = max(_WORDS_PER_STEP // left.bitmaps.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = np.bitwise_count(
            left.bitmaps[left_idx[batch]] & right.bitmaps[right_idx[batch]]
        )
        max_overlap[batch] = np.minimum(
            max_overlap[batch], shared_bits.sum(axis=1, dtype=np.int64)
        )
    sizes = np.maximum(left.smallest[left_idx], max_overlap), np.maximum(
        right.smallest[right_idx], max_overlap
    )
    return meets_jaccard_threshold(max_overlap, *sizes, threshold)


def find_similar_leaf_pairs(
    left: TreeLevel, right: TreeLevel, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf index pairs that meet the threshold. A self-join returns each pair once.

    Every token present on both sides has a dedicated bit, so the bound is exact at the leaves.
    """
    levels = [(left, right)]
    while max(len(side.smallest) for side in levels[-1]) > 1:
        levels.append(tuple(side.parents() for side in levels[-1]))
    left_idx = right_idx = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for left_level, right_level in reversed(levels):
        left_idx = (FAN_OUT * left_idx[:, None] + left_offsets).ravel()
        right_idx = (FAN_OUT * right_idx[:, None] + right_offsets).ravel()
        is_valid = (left_idx < len(left_level.smallest)) & (
            right_idx < len(right_level.smallest)
        )
        if left is right:
            is_valid &= (
                left_idx < right_idx if left_level is left else left_idx <= right_idx
            )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = _promising(
            left_level, right_level, left_idx, right_idx, threshold
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return left_idx, right_idx
