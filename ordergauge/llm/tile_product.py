"""Compute one tile of the incidence matrix times its transpose, reduced to similarity links."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ordergauge.llm.arrays import (
    iter_batch_slices,
    lengths_to_offsets,
    to_bytes_and_offsets,
    positions_within_rows,
)

LINKS_SCHEMA = "doc_id long, root long, links long"

# Dense multiplication is cheaper for columns shared by more than this fraction of a tile's pairs.
_DENSITY_THRESHOLD = 1 / 256
_CELL_BATCH_SIZE = 2**20


class _TileSide:
    """The documents along one axis of a tile, in compressed sparse column layout."""

    def __init__(
        self, table: pa.Table, rows: np.ndarray, columns: np.ndarray, width: int
    ):
        self.doc_ids = table["doc_id"].to_numpy()
        self.copies = table["copies"].to_numpy()
        self.sizes = np.bincount(rows, minlength=len(table))
        self.counts = np.bincount(columns, minlength=width)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = rows[np.argsort(columns)]

    def __len__(self) -> int:
        return len(self.doc_ids)

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        counts = self.counts[columns]
        return self._rows[
            np.repeat(self._starts[columns], counts) + positions_within_rows(counts)
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self), len(columns)), np.float32)
        matrix[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return matrix


def compute_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Compare the rows whose ``home`` is the tile's ``low`` block with those in its ``high`` block.

    Each linked row is returned once, with the number of documents it links to in this tile and the
    ``root`` of its connected component within the tile.
    """
    is_diagonal = tile["low"][0] == tile["high"][0]
    left, right = _build_sides(tile)
    overlaps = _count_overlaps(left, right)
    adjacency = np.empty(overlaps.shape, bool)
    for batch in iter_batch_slices(np.full(len(left), len(right)), _CELL_BATCH_SIZE):
        # Jaccard threshold: 100 * overlap >= percent * union, with union = sum of sizes - overlap.
        min_overlap = -(
            -percent * (left.sizes[batch, None] + right.sizes) // (100 + percent)
        )
        adjacency[batch] = overlaps[batch] >= min_overlap

    left_roots, right_roots = _find_component_roots(adjacency)
    links = np.einsum("ij,j", adjacency, right.copies)
    if is_diagonal:
        doc_ids = left.doc_ids
        roots = left_roots
        links = links - left.copies
    else:
        doc_ids = np.append(left.doc_ids, right.doc_ids)
        roots = np.append(left_roots, right_roots)
        links = np.append(links, np.einsum("ij,i", adjacency, left.copies))
    linked = links > 0
    return pa.table(
        {
            "doc_id": doc_ids[linked],
            "root": left.doc_ids[roots[linked]],
            "links": links[linked],
        }
    )


def _build_sides(tile: pa.Table) -> list[_TileSide]:
    data, offsets = to_bytes_and_offsets(tile["entries"].combine_chunks())
    columns, distinct = pd.factorize(data.view(np.int64))
    sizes, sides = np.diff(offsets) // 8, {}
    blocks = [tile[side][0].as_py() for side in ("low", "high")]
    for block in set(blocks):
        in_block = pc.equal(tile["home"], block).to_numpy()
        rows = np.repeat(np.arange(in_block.sum()), sizes[in_block])
        metadata = tile.select(["doc_id", "copies"]).filter(in_block)
        sides[block] = _TileSide(
            metadata, rows, columns[np.repeat(in_block, sizes)], len(distinct)
        )
    return [sides[block] for block in blocks]


def _count_overlaps(left: _TileSide, right: _TileSide) -> np.ndarray:
    """Count the n-grams shared by each pair of rows by summing the columns' outer products."""
    overlaps = np.zeros((len(left), len(right)), np.int32)
    pair_counts = left.counts * right.counts
    is_dense = pair_counts > overlaps.size * _DENSITY_THRESHOLD

    dense = np.flatnonzero(is_dense)
    for batch in iter_batch_slices(
        np.full(len(dense), max(overlaps.shape)), _CELL_BATCH_SIZE
    ):
        overlaps += (left.dense(dense[batch]) @ right.dense(dense[batch]).T).astype(
            np.int32
        )

    sparse = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for batch in iter_batch_slices(pair_counts[sparse], _CELL_BATCH_SIZE):
        left_columns = np.repeat(sparse[batch], left.counts[sparse[batch]])
        left_rows = np.repeat(left.rows_in(sparse[batch]), right.counts[left_columns])
        flat_indices = left_rows * len(right) + right.rows_in(left_columns)
        np.add.at(overlaps.reshape(-1), flat_indices, np.int32(1))
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with its connected component's first row, or -1 if isolated."""
    left = np.full(adjacency.shape[0], -1)
    right = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if left[root] < 0 else []
        while len(frontier):
            left[frontier] = root
            neighbors = np.flatnonzero(adjacency[frontier].any(axis=0) & (right < 0))
            right[neighbors] = root
            frontier = np.flatnonzero(adjacency[:, neighbors].any(axis=1) & (left < 0))
    return left, right
