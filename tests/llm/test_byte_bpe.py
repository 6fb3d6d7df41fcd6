"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException

from ordergauge.llm.byte_bpe import DEFAULT_RANKS, SPLIT_PATTERN, decode, encode
from ordergauge.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_fuzz_rows,
    pack_token_ids,
    read_stored_rows,
    vocabulary_path,
)
from tests.support.compare import assert_same_rows


def encode_with_reference(rows, path=None, pattern=SPLIT_PATTERN):
    lines = Path(path or vocabulary_path(DEFAULT_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    tokenizer = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        (doc_id, pack_token_ids(tokenizer.encode_ordinary(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + generate_fuzz_rows(), [(1, "")], []],
    ids=["odd", "blank", "empty"],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, rows):
    encoded = encode(documents(spark, rows))
    assert_same_rows(encoded, encode_with_reference(rows))
    assert_same_rows(
        decode(encoded), [(doc_id, (text or "").encode()) for doc_id, text in rows]
    )


def test_merges_leftmost_on_ties_and_prefers_whole_word_tokens(spark, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"aa",
        b"ab",
        b"aaa",
        b"abab",
        b"bbbb",
    ]
    path = tmp_path / "toy.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("aab ", k=n))) for n in range(150)] + [
        (-1, "bbbb bbbbb")
    ]
    encoded = encode(documents(spark, rows), str(path), r"\S+|\s")
    assert_same_rows(encoded, encode_with_reference(rows, path, r"\S+|\s"))


def test_round_trip_matches_reference_on_sample_documents(spark, sample_dir):
    rows = read_stored_rows(sample_dir)
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), (_, ids) in zip(
            rows, encode_with_reference(rows), strict=True
        )
    ]
    assert_same_rows(bpe_round_trip(spark, sample_dir), expected)


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(spark):
    df = spark.createDataFrame(
        [(1, None, "x")], "doc_id long, ids binary, decoded string"
    )
    assert_same_rows(decode(df), [(1, b"")])
    with pytest.raises(PythonException):
        decode(
            spark.createDataFrame([(pack_token_ids([99_999]),)], "ids binary")
        ).collect()
