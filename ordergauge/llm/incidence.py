"""Build the sparse incidence matrix of documents by word n-grams and apply prefix filtering.

A row of n entries shares at least ceil(n * p / 100) of them with any row that is p percent similar.
With columns sorted by ascending frequency, two similar rows must therefore overlap within their
first n - ceil(n * p / 100) + 1 entries (Bayardo et al., "Scaling Up All Pairs Similarity Search",
2007). For most rows this prefix contains only columns unique to that row, so the row can be pruned.

The matrix has about one entry per word in the corpus, so it is shuffled as packed cells: first to
column blocks, where column frequencies are counted, and then to row blocks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ordergauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_rows,
    iter_key_runs,
    splitmix64,
    stable_argsort,
)
from ordergauge.llm.tasks import map_column, slice_batches

# Each column or row block holds the entries for roughly this much input text.
TEXT_BYTES_PER_BLOCK = 8 * 1024**2

_SAMPLED_SHARE = 1 / 256
_HOT_SAMPLE_THRESHOLD = 8
_MAX_HOT_COLUMNS = 1_000_000
_LEVELS_PER_DOUBLING = 4
_HOT = -1
_CELL_SCHEMA = "block long, origin long, docs binary, levels binary, keys binary"


def hash_shingles(text: bytes, ngram: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's n-grams. Fewer than n words form one n-gram."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - ngram, 0) + 1
    hashes = word_hashes[:n_shingles]
    for shift in range(1, min(ngram, len(word_hashes))):
        hashes = splitmix64(hashes) + word_hashes[shift : shift + n_shingles]
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def build_matrix_rows(docs: DataFrame, ngram: int) -> DataFrame:
    """Replace ``text`` with ``entries``, the output of ``hash_shingles`` packed as bytes."""

    def pack_entries(texts: pa.Array) -> list[pa.Array]:
        return [to_binary_array(*_compute_entries(texts, ngram))]

    return map_column(docs, "text", pack_entries, "entries binary")


def build_row_summaries(docs: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``size``, ``leads`` and ``anchor`` for each non-blank document.

    ``leads`` lists the prefix columns that also occur in other rows. Similar rows share at least
    one, so a row with none has no matches. ``anchor`` is a MinHash that near duplicates tend to
    share. Columns are identified by a truncated hash here; a collision can only add candidates.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = text_bytes // TEXT_BYTES_PER_BLOCK + 1
    hot = _broadcast_hot_columns(docs, ngram)

    def to_column_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield from _partition_by_column(
                batch, ngram, n_blocks, hot.value
            ).to_batches()

    def to_row_blocks(cells: pa.Table) -> pa.Table:
        return _count_columns(cells, n_blocks, hot.value)

    def summarize_block(cells: pa.Table) -> pa.Table:
        return _summarize_rows(cells, percent)

    counted_cells = (
        docs.mapInArrow(to_column_blocks, _CELL_SCHEMA)
        .groupBy("block")
        .applyInArrow(to_row_blocks, _CELL_SCHEMA)
    )
    schema = "doc_id long, size long, leads array<long>, anchor long"
    return counted_cells.groupBy("block").applyInArrow(summarize_block, schema)


def _compute_entries(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    rows = [hash_shingles(text, ngram) for text in texts.cast(pa.binary()).to_pylist()]
    return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    """Quantize document frequencies on a log scale. Only a frequency of 1 maps to level 0."""
    return np.ceil(_LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)


def _broadcast_hot_columns(docs: DataFrame, ngram: int) -> Broadcast:
    """Broadcast estimated levels of hot columns, which are spread over all blocks, not counted.

    Any column order yields the same matches, so sampling affects only performance.
    """

    def to_hash_lists(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = _compute_entries(texts, ngram)
        return [pa.ListArray.from_arrays(offsets, hashes)]

    sample = map_column(
        docs.sample(_SAMPLED_SHARE, seed=0), "text", to_hash_lists, "hashes array<long>"
    )
    counts = sample.select(F.explode("hashes").alias("hash")).groupBy("hash").count()
    frequent_hashes = counts.where(F.col("count") >= _HOT_SAMPLE_THRESHOLD).orderBy(
        F.desc("count"), "hash"
    )
    hot_counts = np.array(
        frequent_hashes.limit(_MAX_HOT_COLUMNS).collect(), np.int64
    ).reshape(-1, 2)
    levels = pd.Series(
        _frequency_level(hot_counts[:, 1] / _SAMPLED_SHARE), index=hot_counts[:, 0]
    )
    return docs.sparkSession.sparkContext.broadcast(levels)


def _partition_by_column(
    batch: pa.RecordBatch, ngram: int, n_blocks: int, hot: pd.Series
) -> pa.Table:
    """Map each column to a block and a 32-bit key. Hot columns go to negative blocks, by row."""
    hashes, offsets = _compute_entries(batch["text"], ngram)
    docs = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    target_blocks = (hashes >> 32) % n_blocks
    keys = hashes.astype(np.uint32)
    hot_indices = hot.index.get_indexer(hashes)
    is_hot = hot_indices >= 0
    target_blocks[is_hot], keys[is_hot] = (
        _HOT - _row_block(docs[is_hot], n_blocks),
        hot_indices[is_hot],
    )
    return _cells(target_blocks, 0, docs, np.ones(len(docs), np.uint8), keys)


def _count_columns(cells: pa.Table, n_blocks: int, hot: pd.Series) -> pa.Table:
    docs, _, keys = _unpack_cells(cells)
    block = max(cells["block"][0].as_py(), _HOT)
    if block == _HOT:
        levels = hot.to_numpy()[keys]
    else:
        columns, _ = pd.factorize(keys)
        levels = _frequency_level(np.bincount(columns))[columns]
    return _cells(_row_block(docs, n_blocks), block, docs, levels, keys)


def _summarize_rows(cells: pa.Table, percent: int) -> pa.Table:
    docs, levels, keys = _unpack_cells(cells)
    shared_per_cell = [
        len(packed) // keys.itemsize for packed in cells["keys"].to_pylist()
    ]
    columns = np.repeat(cells["origin"].to_numpy(), shared_per_cell) << 32 | keys
    rows, doc_ids = pd.factorize(docs)
    sizes = np.bincount(rows)
    rows, levels = rows[levels > 0], levels[levels > 0]
    n_shared = np.bincount(rows, minlength=len(sizes))
    prefix_lengths = np.maximum(n_shared + (-sizes * percent // 100) + 1, 0)

    is_candidate = prefix_lengths > 0
    rows, levels, columns = (
        values[is_candidate[rows]] for values in (rows, levels, columns)
    )
    order = np.lexsort((columns, levels, rows))
    rows, levels, columns = rows[order], levels[order].astype(int), columns[order]
    prefix_columns = columns[
        positions_within_rows(n_shared[is_candidate]) < prefix_lengths[rows]
    ]

    # The anchor is a MinHash of the columns whose frequency is close to the row's median. This
    # excludes both document-specific edits and common phrases shared with unrelated texts.
    starts = lengths_to_offsets(n_shared[is_candidate])[:-1]
    anchors = np.zeros(len(sizes), np.uint64)
    median_levels = np.repeat(
        levels[starts + n_shared[is_candidate] // 2], n_shared[is_candidate]
    )
    is_near_median = np.abs(levels - median_levels) <= _LEVELS_PER_DOUBLING
    anchors[is_candidate] = np.minimum.reduceat(
        np.where(is_near_median, splitmix64(columns), 2**64 - 1), starts
    )
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_lengths), prefix_columns
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "leads": prefixes,
            "anchor": anchors.view(np.int64),
        }
    )


def _row_block(docs: np.ndarray, n_blocks: int) -> np.ndarray:
    return (splitmix64(docs) % n_blocks).astype(np.int64)


def _cells(
    target_blocks: np.ndarray,
    origin: int,
    docs: np.ndarray,
    levels: np.ndarray,
    keys: np.ndarray,
) -> pa.Table:
    """Pack entries by target block. Keys are stored only for entries above level 0."""
    order = stable_argsort(target_blocks - target_blocks.min(initial=0))
    target_blocks, docs, levels, keys = (
        target_blocks[order],
        docs[order],
        levels[order],
        keys[order],
    )
    runs = list(iter_key_runs(target_blocks))
    payloads = {
        "docs": [_pack_ids(docs[run]) for run in runs],
        "levels": [levels[run].tobytes() for run in runs],
        "keys": [keys[run][levels[run] > 0].tobytes() for run in runs],
    }
    headers = {
        "block": target_blocks[[run.start for run in runs]],
        "origin": np.full(len(runs), origin),
    }
    return pa.table(
        headers
        | {name: pa.array(values, pa.binary()) for name, values in payloads.items()}
    )


def _unpack_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs = np.concatenate([_unpack_ids(packed) for packed in cells["docs"].to_pylist()])
    levels, keys = (b"".join(cells[name].to_pylist()) for name in ("levels", "keys"))
    return docs, np.frombuffer(levels, np.uint8), np.frombuffer(keys, np.uint32)


def _pack_ids(ids: np.ndarray) -> bytes:
    """Delta-encode IDs into byte planes, which are mostly zeros and compress well in a shuffle."""
    return np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_ids(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).cumsum()
    )
