"""Test sequence packing: validity, efficiency versus sequential best fit, and superstep count."""

import bisect
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordergauge.llm import packing
from ordergauge.llm.packing import (
    pack_best_fit,
    assemble_sequences,
    tokenize_into_pieces,
)
from ordergauge.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    pack_token_ids,
    read_stored_rows,
    vocabulary_path,
)
from tests.support.compare import assert_same_rows


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(packing.DEFAULT_TOKENIZER))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), pack_token_ids(piece_tokens)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_sample_documents_match_reference(spark, sample_dir):
    packed_rows = packed_pieces(spark, sample_dir).collect()
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in reference_pieces(read_stored_rows(sample_dir), 4096)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    baseline_count = best_fit_decreasing([row.length for row in packed_rows], 4096)
    assert count_valid_sequences(packed_rows, 4096) <= baseline_count + 1


def test_assembled_sequences_preserve_edge_case_rows(spark):
    packed_df = pack_best_fit(
        tokenize_into_pieces(documents(spark, EDGE_CASE_ROWS), capacity=500), 500
    )
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], list(reference_pieces(EDGE_CASE_ROWS, 500))
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_valid_sequences(rows, 500) == len(sequences)
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(1).choices(range(1, 1001), k=3000),
        [1] * 20_000 + [999, 600, 300],
        [334] * 600 + [501] * 100,
    ],
    ids=["uniform", "tiny", "wasteful"],
)
def test_sequence_and_superstep_counts_are_bounded(
    spark, settings, monkeypatch, lengths
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(packing, "ROWS_IN_ONE_RANGE", 0)
    calls, superstep = [], packing._superstep
    monkeypatch.setattr(
        packing, "_superstep", lambda *args: calls.append(1) or superstep(*args)
    )
    packed_rows = pack_best_fit(make_pieces_df(spark, lengths), 1000).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(packed_rows, 1000) <= 1.01 * best_fit_decreasing(
        lengths, 1000
    )
    assert len(calls) <= 10


def test_packing_is_independent_of_range_partitioning(spark, settings, monkeypatch):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pieces = make_pieces_df(
        spark, random.Random(2).choices([1, 7, 7, 7, 20, 33, 60, 100], k=400)
    )
    single_range_rows = pack_best_fit(pieces, 100).collect()
    monkeypatch.setattr(packing, "ROWS_IN_ONE_RANGE", 0)
    assert_same_rows(pack_best_fit(pieces, 100), single_range_rows)


def test_selects_best_fit_and_breaks_ties_by_rank(spark):
    packed_df = pack_best_fit(make_pieces_df(spark, [6, 7, 8, 3, 3, 2]), 10)
    docs_by_sequence = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list("doc_id"))
    )
    assert sorted(ids for _, ids in docs_by_sequence.collect()) == [
        [0, 4],
        [1, 3],
        [2, 5],
    ]


def test_handles_null_or_zero_lengths_and_column_name_collisions(spark):
    extra_columns = {
        name: F.lit(name) for name in ("row", "item", "room", "offset", "sequence_id")
    }
    packed_df = pack_best_fit(
        make_pieces_df(spark, [None, 0, 4]).withColumns(extra_columns), 4
    )
    expected = [(0, "room", None, None), (1, "room", None, None), (2, "room", 0, 0)]
    assert_same_rows(
        packed_df.select("doc_id", "room", "sequence_id", "offset"), expected
    )


def test_rejects_oversized_piece_and_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="longer than 4"):
        pack_best_fit(make_pieces_df(spark, [9]), 4)
    assert pack_best_fit(tokenize_into_pieces(documents(spark, []))).isEmpty()
