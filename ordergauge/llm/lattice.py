"""A lattice of all segmentations of a set of words into vocabulary pieces, built on a word trie.

A forward score depends only on the prefix it covers. With one node per distinct prefix, words with
a common prefix share those scores, so each score is computed only once.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ordergauge.llm.arrays import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    positions_within_rows,
    stable_argsort,
)

DEFAULT_PIECES = "piece_bpe_32k.model"
WORD_START = b" "


class Vocabulary:
    """Subword pieces in rank order, plus any missing single bytes so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        # Build a trie of the reversed pieces. Transition n leads to state n + 1.
        transitions, final_states = {}, []
        for piece in self.pieces:
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            final_states.append(state)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[final_states] = np.arange(len(self.pieces))

    def __len__(self) -> int:
        return len(self.pieces)

    def step_back(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a byte to each match; return its state (0 on mismatch) and piece (-1 if none)."""
        states = self._steps.get_indexer(states * 256 + data) + 1
        return states, self._piece_at[states]


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary of a serialized SentencePiece model, excluding special pieces."""
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        n
        for n in range(len(processor))
        if not any(check(n) for check in special_checks)
    ]
    pieces = (processor.id_to_piece(n).encode() for n in ids)
    return Vocabulary([piece.replace("▁".encode(), WORD_START) for piece in pieces])


class Lattice:
    """A trie of ``words``, each prefixed with ``WORD_START``, with one edge per matching piece.

    Node 0 is the root and the rest are numbered breadth-first. Each edge connects the prefix
    before a piece to the prefix that ends with it. ``terminals`` holds each word's final node.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        order = pc.sort_indices(words).to_numpy()
        data, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(WORD_START, words.take(order), b"")
        )
        nodes, end_positions, self._levels = _build_trie(data, offsets)
        self.size = len(end_positions) + 1
        self.terminals = np.empty(len(words), np.int32)
        self.terminals[order] = nodes[offsets[1:] - 1]

        parents = np.roll(nodes, 1)
        parents[offsets[:-1]] = 0
        targets, sources, pieces = _find_matching_edges(
            vocabulary, data, parents, end_positions
        )
        target_order = np.argsort(targets, kind="stable")
        self._sources = sources[target_order]
        self._pieces = pieces[target_order]
        self._first_edge = lengths_to_offsets(np.bincount(targets, minlength=self.size))

    def forward(self, weights: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Score each node by reducing the summed piece weights of its prefix's segmentations."""
        scores = np.zeros((self.size, *weights.shape[1:]), weights.dtype)
        for nodes, edges in self._by_depth():
            edge_scores = scores.take(self._sources[edges], axis=0)
            edge_scores += weights.take(self._pieces[edges], axis=0)
            scores[nodes] = reducer.reduceat(
                edge_scores, self._first_edge[nodes] - edges.start
            )
        return scores

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        scores = self.forward(log_probabilities, np.logaddexp)
        node_counts = np.bincount(self.terminals, word_counts, self.size)
        piece_counts = np.zeros(len(log_probabilities))
        for nodes, edges in reversed(list(self._by_depth())):
            sources = self._sources[edges]
            pieces = self._pieces[edges]
            in_degree = np.diff(self._first_edge[nodes.start : nodes.stop + 1])
            edge_log_probs = (
                scores[sources]
                + log_probabilities[pieces]
                - np.repeat(scores[nodes], in_degree)
            )
            edge_counts = np.repeat(node_counts[nodes], in_degree) * np.exp(
                edge_log_probs
            )
            np.add.at(node_counts, sources, edge_counts)
            np.add.at(piece_counts, pieces, edge_counts)
        return piece_counts

    def _by_depth(self) -> Iterator[tuple[slice, slice]]:
        for start, end in pairwise(self._levels.tolist()):
            yield slice(start, end), slice(
                self._first_edge[start], self._first_edge[end]
            )


def _build_trie(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build a trie from sorted words, branching where each word differs from the previous one.

    Returns the node for each byte, a byte position for each node, and the first node at each depth.
    """
    lengths = np.diff(offsets)
    position = np.arange(len(data))
    depth = positions_within_rows(lengths)
    prev_length = np.repeat(np.append(0, lengths)[:-1], lengths)
    is_mismatch = (depth >= prev_length) | (data != data[position - prev_length])
    has_branched = (
        np.maximum.accumulate(np.where(is_mismatch, position, -1)) >= position - depth
    )

    depth_order = stable_argsort(depth)
    is_new_node = has_branched[depth_order]
    nodes = np.empty(len(data), np.int32)
    nodes[depth_order] = np.cumsum(is_new_node, dtype=np.int32)
    return (
        nodes,
        depth_order[is_new_node],
        1 + lengths_to_offsets(np.bincount(depth[has_branched])),
    )


def _find_matching_edges(
    vocabulary: Vocabulary, data: np.ndarray, parents: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Walk from each node toward the root and return the target, source and piece of every edge."""
    targets = np.arange(1, len(positions) + 1, dtype=np.int32)
    states = np.zeros(len(positions), np.int64)
    edges = [(targets[:0],) * 3]
    while len(positions):
        states, pieces = vocabulary.step_back(states, data[positions])
        sources = parents[positions]
        matched = np.flatnonzero(pieces >= 0)
        edges.append((targets[matched], sources[matched], pieces[matched]))
        active = np.flatnonzero((states > 0) & (sources > 0))
        targets = targets[active]
        states = states[active]
        positions = positions[active] - 1
    return [np.concatenate(column) for column in zip(*edges, strict=True)]
