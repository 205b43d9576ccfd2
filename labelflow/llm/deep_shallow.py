"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders the suffixes of each bucket down to a shallow depth. Groups that are still
tied at that depth have long common prefixes and are sorted with blind tries, which compare each
suffix in full only once. Groups too large for a trie stay in quicksort until they are small enough.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from labelflow.llm import ragged

SHALLOW_DEPTH = 16
TRIE_SIZE = 32

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bucket_sizes: np.ndarray
) -> np.ndarray:
    """Return each suffix's zero-based rank (the inverse suffix array). Equal suffixes share a rank.

    Suffixes must be grouped by bucket. All suffixes in a bucket are compared over the same length,
    at least eight bytes, and ``data`` must extend more than the maximum length past every start.
    """
    ranks, deep_idx, group_sizes = _quicksort(data, starts, lengths, bucket_sizes)
    if len(deep_idx):
        ranks[deep_idx] += _BlindTries(
            data, starts[deep_idx], lengths[deep_idx], group_sizes
        ).ranks()
    return ranks


def _quicksort(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run multikey quicksort until every group is sorted or ready for a blind trie.

    Each iteration partitions every group three ways, using the next eight bytes of a random member
    as the pivot. The partition equal to the pivot advances eight bytes deeper.

    Returns the base rank of each suffix's group, and the members and sizes of the unsorted groups.
    """
    uint64_view = ragged.sliding_uint64_view(data)
    rng = np.random.default_rng(0)
    ranks = np.empty(len(starts), np.int64)
    members = np.arange(len(starts))
    offsets = ragged.lengths_to_offsets(sizes)[:-1]
    base_rank, depth, limit = offsets, np.zeros(len(sizes), np.int64), lengths[offsets]
    deep_members = [members[:0]]
    deep_sizes = [sizes[:0]]
    while len(members):
        is_sorted = (sizes <= 1) | (depth >= limit)
        is_deep = ~is_sorted & (depth >= SHALLOW_DEPTH) & (sizes <= TRIE_SIZE)
        ranks[members] = np.repeat(base_rank, sizes)
        deep_members.append(members[np.repeat(is_deep, sizes)])
        deep_sizes.append(sizes[is_deep])
        is_active = ~(is_sorted | is_deep)
        members = members[np.repeat(is_active, sizes)]
        sizes, base_rank, depth, limit = (
            v[is_active] for v in (sizes, base_rank, depth, limit)
        )

        keys = uint64_view[
            starts[members] + np.repeat(np.minimum(depth, limit - 8), sizes)
        ].byteswap()
        offsets = ragged.lengths_to_offsets(sizes)[:-1]
        pivots = np.repeat(
            keys[offsets + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        partition_ids = (
            3 * ragged.parent_indices(sizes) + (keys >= pivots) + (keys > pivots)
        )
        order = np.argsort(partition_ids, kind="stable")
        members = members[order]
        partition_ids = partition_ids[order]
        run_offsets = ragged.run_offsets(partition_ids)
        group, side = np.divmod(partition_ids[run_offsets[:-1]], 3)
        sizes, base_rank = (
            np.diff(run_offsets),
            (base_rank - offsets)[group] + run_offsets[:-1],
        )
        depth, limit = depth[group] + 8 * (side == 1), limit[group]
    return ranks, np.concatenate(deep_members), np.concatenate(deep_sizes)


class _BlindTries:
    """One binary blind trie per group. Each node stores only the bit position it branches on.

    Inserting suffix ``i`` creates node ``i``. ``links`` holds both child pointers of every node,
    followed by the roots. The leaf for suffix ``i`` is encoded as the bitwise complement ``~i``.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ):
        self.data, self.starts = data, starts
        self.tails = sliding_window_view(
            data[SHALLOW_DEPTH:], lengths.max() - SHALLOW_DEPTH + 1
        )
        group_offsets = ragged.lengths_to_offsets(sizes)[:-1]
        self.roots = 2 * len(starts) + ragged.parent_indices(sizes)
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_offsets]
        )
        self.branch_bit = np.zeros(len(starts), np.int64)
        for i in range(1, sizes.max()):
            group_offsets = group_offsets[sizes > i]
            sizes = sizes[sizes > i]
            self._insert(group_offsets + i, 8 * lengths[group_offsets])

    def ranks(self) -> np.ndarray:
        """Rank suffixes within each group by summing left subtree sizes at each right branch."""
        ranks = np.zeros(len(self.starts), np.int64)
        suffixes = np.arange(len(self.starts))
        nodes = self.links[self.roots]
        while len(suffixes := suffixes[nodes >= 0]):
            nodes = nodes[nodes >= 0]
            side = self._bit(suffixes, self.branch_bit[nodes])
            ranks[suffixes] += (
                side * np.bincount(nodes[side == 0], minlength=len(ranks))[nodes]
            )
            nodes = self.links[2 * nodes + side]
        return ranks

    def _insert(self, suffixes: np.ndarray, bit_lengths: np.ndarray) -> None:
        """Insert at most one suffix per trie. A suffix equal to an existing leaf adds no node."""
        nearest_leaves = ~self.links[self._descend(suffixes, bit_lengths)]
        diff_bits = self._first_difference(suffixes, nearest_leaves)
        suffixes = suffixes[diff_bits < bit_lengths]
        diff_bits = diff_bits[diff_bits < bit_lengths]
        slots = self._descend(suffixes, diff_bits)
        side = self._bit(suffixes, diff_bits)
        self.branch_bit[suffixes] = diff_bits
        self.links[2 * suffixes + side] = ~suffixes
        self.links[2 * suffixes + 1 - side] = self.links[slots]
        self.links[slots] = suffixes

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the link slot where each suffix reaches a leaf or a node at or past its limit."""
        slots = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                suffixes[active], self.branch_bit[nodes]
            )
        return slots

    def _bit(self, suffixes: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (bit_positions >> 3)]
            >> (7 - (bit_positions & 7))
            & 1
        )

    def _first_difference(
        self, suffixes: np.ndarray, other_suffixes: np.ndarray
    ) -> np.ndarray:
        diff = (
            self.tails[self.starts[suffixes]] ^ self.tails[self.starts[other_suffixes]]
        )
        diff[:, -1] = 1
        byte_idx = (diff != 0).argmax(axis=1)
        return (
            8 * (SHALLOW_DEPTH + byte_idx)
            + _LEADING_ZEROS[diff[np.arange(len(byte_idx)), byte_idx]]
        )
