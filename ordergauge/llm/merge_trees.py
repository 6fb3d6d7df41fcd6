"""Byte-pair merges driven by a segment tree over the byte positions of each word.

Leaf ``p`` holds the rank of the pair starting at position ``p``, and each internal node holds the
minimum of its children, so the root identifies the leftmost pair of lowest rank. A merge updates
three leaves and their ancestors, so a word of n bytes costs O(n log n). Words of similar length
have trees of the same shape and are processed together in vectorized batches.
"""

from collections.abc import Callable

import numpy as np

from ordergauge.llm.arrays import (
    iter_batch_slices,
    lengths_to_offsets,
    positions_within_rows,
)

NO_TOKEN = 2**30

PairRanks = Callable[[np.ndarray, np.ndarray], np.ndarray]

_LEAF_BATCH_SIZE = 2**17


def merge_pairs(
    tokens: np.ndarray, offsets: np.ndarray, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's tokens until no ranked pair remains, and return the new tokens and offsets.

    ``pair_ranks`` returns the rank of two adjacent tokens, which is also their merged token id, or
    ``NO_TOKEN`` if they cannot be merged.
    """
    lengths = np.diff(offsets)
    merged = np.empty(len(tokens), np.int64)
    heights = np.ceil(np.log2(lengths + 2)).astype(int)
    for height in np.unique(heights).tolist():
        word_ids = np.flatnonzero(heights == height)
        for batch in iter_batch_slices(
            np.full(len(word_ids), 2**height), _LEAF_BATCH_SIZE
        ):
            sizes = lengths[word_ids[batch]]
            rows = np.repeat(np.arange(len(sizes)), sizes)
            positions = positions_within_rows(sizes)
            source_indices = offsets[word_ids[batch]][rows] + positions
            # Pad both ends of each word to avoid boundary checks.
            padded = np.full((len(sizes), 2**height), NO_TOKEN, np.int64)
            padded[rows, positions + 1] = tokens[source_indices]
            _merge_in_place(padded.reshape(-1), height, pair_ranks)
            merged[source_indices] = padded[rows, positions + 1]
    is_token = merged != NO_TOKEN
    return merged[is_token], lengths_to_offsets(is_token)[offsets]


class _MinSegmentForest:
    """Min segment trees with ``2 ** height`` leaves each. A node packs a rank and its position."""

    def __init__(self, ranks: np.ndarray, height: int):
        self._height, self._width = height, 2**height
        nodes = np.empty((len(ranks) // self._width, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks.reshape(-1, self._width) << height | np.arange(
            self._width
        )
        for size in (2**level for level in reversed(range(height))):
            children = nodes[:, 2 * size : 4 * size]
            nodes[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        self._nodes = nodes.reshape(-1)

    def lowest(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and rank of the next merge for each tree that still has one."""
        roots = self._nodes[tree_ids * 2 * self._width + 1]
        ranks = roots >> self._height
        has_merge = ranks != NO_TOKEN
        return (tree_ids * self._width + (roots & self._width - 1))[has_merge], ranks[
            has_merge
        ]

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        leaf = positions & self._width - 1
        base = 2 * (positions - leaf)
        node = leaf + self._width
        self._nodes[base + node] = ranks << self._height | leaf
        for _ in range(self._height):
            child = base + node
            node >>= 1
            self._nodes[base + node] = np.minimum(
                self._nodes[child], self._nodes[child ^ 1]
            )


def _merge_in_place(tokens: np.ndarray, height: int, pair_ranks: PairRanks) -> None:
    prev_pos = np.arange(len(tokens)) - 1
    next_pos = np.arange(len(tokens)) + 1
    forest = _MinSegmentForest(pair_ranks(tokens, np.roll(tokens, -1)), height)
    left, ranks = forest.lowest(np.arange(len(tokens) >> height))
    while len(left):
        right = next_pos[left]
        tokens[left], tokens[right] = ranks, NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        changed = np.concatenate([prev_pos[left], left])
        ranks = pair_ranks(tokens[changed], tokens[next_pos[changed]])
        forest.update(
            np.append(changed, right), np.append(ranks, np.full(len(left), NO_TOKEN))
        )
        left, ranks = forest.lowest(left >> height)
