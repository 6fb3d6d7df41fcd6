"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the unassigned pieces together with the gaps (remaining capacity) of the
open sequences, largest first. Assignment then reduces to bracket matching, with gaps as opening
brackets and pieces as closing ones: each piece matches the smallest gap that fits it and is not
taken by a higher-ranked piece. A running sum gives the nesting depth, and matching rows are
adjacent within their depth, so the sweep can be range-partitioned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    positions_within_rows,
)
from ordergauge.llm.corpus import select_id_and_text
from ordergauge.llm.tasks import map_column, broadcast_vocabulary
from ordergauge.llm.tokenizing import TOKEN_ID_DTYPE, encode_documents
from ordergauge.operators.frames import union_all
from ordergauge.operators.ordered import OrderedRows
from ordergauge.sources.scratch import Materializer, materialize, workspace

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
# The final supersteps have so few rows that range partitioning costs more than the sweep itself.
ROWS_IN_ONE_RANGE = 10_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split only those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows and rows with a null id are processed normally. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    tokenizer = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        data, offsets = to_bytes_and_offsets(
            encode_documents(texts, tokenizer.value, end_id)
        )
        counts = -(-np.diff(offsets) // piece_bytes)
        starts = (
            np.repeat(offsets[:-1], counts)
            + positions_within_rows(counts) * piece_bytes
        )
        pieces = to_binary_array(data, np.append(starts, len(data)))
        return [pa.ListArray.from_arrays(lengths_to_offsets(counts), pieces)]

    tokenized = map_column(
        select_id_and_text(docs), "text", tokenize_batch, "pieces array<binary>"
    )
    return tokenized.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Every row is assigned exactly once,
    including duplicates, and ties in length are broken by ``doc_id`` and ``piece``. A row whose
    length is null or below 1 gets nulls; one longer than ``capacity`` raises ``ValueError``. Other
    columns are preserved.
    """
    spark = pieces.sparkSession
    item = F.struct("doc_id", "piece", F.monotonically_increasing_id().alias("serial"))
    input_df = pieces.drop("sequence_id", "offset")
    keyed = materialize(
        input_df.select(F.struct("*").alias("row"), item.alias("item"), "length")
    )
    null_long = F.lit(None).cast("long")
    state = keyed.where(F.col("length") > 0).select(
        "item", "length", null_long.alias("sequence_id"), null_long.alias("room")
    )

    with workspace(spark) as keep:
        states, num_sequences = [state], 0
        while (census := _Census.of(state, capacity)).waiting.any():
            num_required = num_sequences + census.sequences_lacking()
            new_ids, num_sequences = (
                spark.range(num_sequences, num_required),
                num_required,
            )
            empty = new_ids.select(
                F.col("id").alias("sequence_id"), F.lit(capacity).alias("room")
            )
            state = keep(_superstep(union_all([state, empty]), census, keep))
            states.append(state)
        assigned = union_all(states).dropna(subset=["length", "sequence_id"])
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("length"), "item"
        )
        offset = F.sum("length").over(sequence_window) - F.col("length")
        assignments = materialize(
            assigned.select("item", "sequence_id", offset.alias("offset"))
        )
    return keyed.join(assignments, "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the piece ``offsets`` for each ``sequence_id``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(ordered.alias("all"))
    )
    ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("all.offset").alias("offsets")
    )


@dataclass(frozen=True)
class _Census:
    """Histograms of unassigned piece lengths and gap sizes, indexed from 0 to the capacity."""

    waiting: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> "_Census":
        pending_len = F.when(
            F.col("sequence_id").isNull(), F.least("length", F.lit(capacity + 1))
        )
        pending, gaps = np.zeros((2, capacity + 2), np.int64)
        for length, gap_size, count in (
            state.groupBy(pending_len, "room").count().collect()
        ):
            if length:
                pending[length] = count
            elif gap_size:
                gaps[gap_size] = count
        if pending[-1]:
            raise ValueError(f"{pending[-1]} pieces are longer than {capacity} tokens")
        return cls(pending[:-1], gaps[:-1])

    def sequences_lacking(self) -> int:
        """Return a lower bound on the additional sequences needed, to avoid over-allocating.

        Pieces of at least a given length need more sequences if their total size exceeds that of
        the gaps at least that large, or if their count exceeds the number of times that length fits
        into the gaps. Pieces under half the maximum length are deferred: their sequences' gaps
        would consume the short pieces that could fill other sequences exactly.
        """
        sizes = np.arange(len(self.gaps))
        capacity = len(self.gaps) - 1
        pending = self.waiting * (sizes >= np.flatnonzero(self.waiting)[-1] // 2)
        excess_tokens, piece_counts, gap_counts = (
            np.cumsum(counts[::-1])[::-1]
            for counts in ((pending - self.gaps) * sizes, pending, self.gaps)
        )
        count_bounds = (
            -(
                (gap_counts[length::length].sum() - piece_counts[length])
                // (capacity // length)
            )
            for length in np.flatnonzero(pending)
        )
        return int(max(0, -(-excess_tokens.max() // capacity), *count_bounds))


def _superstep(state: DataFrame, census: _Census, keep: Materializer) -> DataFrame:
    """Run one round of matching pieces to gaps.

    In ``state``, a row with an ``item`` is a piece, which is unassigned while its ``sequence_id``
    is null. One row of each open sequence stores the remaining capacity in ``room``.
    """
    min_len, max_len = np.flatnonzero(census.waiting)[[0, -1]].tolist()
    # A gap that fits the longest piece several times gets several slots, capped to limit unused
    # ones. This keeps the superstep count low even if thousands of pieces share a sequence.
    pieces_per_gap = -(
        -int(census.waiting.sum()) // max(int(census.gaps[max_len:].sum()), 1)
    )
    max_slots = 8 * pieces_per_gap
    num_slots = F.greatest(
        F.lit(1), F.least(F.floor(F.col("room") / max_len), F.lit(max_slots))
    )
    gaps = state.where(F.col("room") >= min_len).select(
        "sequence_id", "room", F.explode(F.sequence(F.lit(1), num_slots)).alias("seat")
    )
    pending = state.where(F.col("sequence_id").isNull()).select("item", "length")

    is_piece = F.col("sequence_id").isNull()
    sort_keys = [
        F.coalesce("room", "length").desc(),
        is_piece,
        "sequence_id",
        "seat",
        "item",
    ]
    sizes = np.arange(min_len, len(census.gaps))
    num_rows = census.waiting.sum() + census.gaps[sizes] @ np.clip(
        sizes // max_len, 1, max_slots
    )
    sweep = _with_open_slot_count(union_all([gaps, pending]), num_rows, sort_keys, keep)
    # The sweep crosses each depth at most twice per size, which bounds the window partition size.
    depth_window = Window.partitionBy("depth").orderBy(*sort_keys)
    matched = sweep.withColumn(
        "depth", F.col("open_gaps") + is_piece.cast("int")
    ).select(
        "sequence_id",
        "room",
        "seat",
        F.row_number().over(depth_window).alias("turn"),
        *[
            F.when(is_piece, F.col(name))
            .otherwise(F.lead(name).over(depth_window))
            .alias(name)
            for name in ("item", "length")
        ],
    )
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(is_piece, F.col("item.serial"))
    )
    remaining = F.col("room") - F.coalesce(
        F.sum("length").over(sequence_window), F.lit(0)
    )
    return matched.where(~is_piece | (F.col("turn") == 1)).select(
        "item",
        "length",
        "sequence_id",
        F.when(F.col("seat") == 1, remaining).alias("room"),
    )


def _with_open_slot_count(
    df: DataFrame, rows: int, sort_keys: list[Column | str], keep: Materializer
) -> DataFrame:
    """Add the running count of slots minus pieces. The row count ``rows`` only selects the plan."""
    delta = F.when(F.col("sequence_id").isNull(), -1).otherwise(1)
    if rows > ROWS_IN_ONE_RANGE:
        return (
            OrderedRows.of(df, [], sort_keys, keep)
            .with_running_totals(open_gaps=delta)
            .frame
        )
    window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn("open_gaps", F.sum(delta).over(window))
