"""Tests for piecewise hashing: parity with a byte-by-byte reference and similarity after edits."""

import string
import zlib
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from ordergauge.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_same_rows

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def mix(value):
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_fingerprint(text):
    data = (text or "").encode()
    window = 0
    hashes = []
    for byte in data:
        window = window >> 8 | byte << 48
        hashes.append(mix(window))

    def find_boundary(start, block_size):
        if len(data) - start <= block_size // 2:
            return len(data)
        candidate_ends = range(
            start + block_size // 2, min(start + 3 * block_size // 2 + 1, len(data))
        )
        min_hash = min(hashes[end - 1] >> 32 for end in candidate_ends)
        tied_ends = [end for end in candidate_ends if hashes[end - 1] >> 32 == min_hash]
        return min(
            tied_ends,
            key=lambda end: sum(hashes[end - block_size // 2 : end]) % 2**64 >> 32,
        )

    def compute_signature(block_size):
        symbols, start, checksums = "", 0, []
        while start < len(data):
            end = find_boundary(start, block_size)
            checksums.append(crc := zlib.crc32(data[start:end]))
            repeat_count = (
                list(pairwise(checksums)).count((crc, crc))
                if checksums[-2:] == [crc, crc]
                else 0
            )
            symbols = symbols + BASE64_ALPHABET[mix(repeat_count << 32 | crc) % 64]
            start = end
        return symbols

    block_size = 2
    while len(data) > 56 * block_size or len(compute_signature(block_size)) > 64:
        block_size *= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def compute_similarities(spark, pairs, transform=fingerprint):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(transform(df.a), transform(df.b))
        ).collect()
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprints_match_reference(spark, rows):
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert_same_rows(fingerprint_documents(documents(spark, rows)), expected)


def test_similarity_reflects_text_overlap(spark):
    texts = [generate_text(seed, 150 * seed) for seed in range(1, 21)]
    other_text = generate_text(99, 4000)
    prepend_scores = compute_similarities(
        spark, [(text, "a new start " + text) for text in texts]
    )
    half_overlap_scores = compute_similarities(
        spark, [(t, t[: len(t) // 2] + other_text[: len(t) // 2]) for t in texts]
    )
    unrelated_scores = compute_similarities(
        spark, [(text, other_text[: len(text)]) for text in texts]
    )
    assert min(prepend_scores) > 0.85
    assert 0.25 < min(half_overlap_scores) and max(half_overlap_scores) < 0.8
    assert max(unrelated_scores) < 0.2


def test_repetitive_texts_remain_similar_after_edits(spark):
    patterns = [
        "a",
        "same ",
        "Retionly ",
        generate_text(1, 8) + "\n",
        generate_text(2, 60) + "\n",
    ]
    texts = [pattern * count for pattern in patterns for count in (64, 200, 1000)]
    other_text = generate_text(99, 40_000)
    fingerprint_rows = fingerprint_documents(
        documents(spark, list(enumerate(texts)))
    ).collect()
    append_scores = compute_similarities(spark, [(text, text + ".") for text in texts])
    insert_scores = compute_similarities(
        spark, [(t, t[:pos] + "#" + t[pos:]) for t in texts for pos in (0, 40)]
    )
    half_overlap_scores = compute_similarities(
        spark, [(t, t[: len(t) // 2] + other_text[: len(t) // 2]) for t in texts]
    )
    assert all(8 < len(row.fingerprint.split(":")[1]) <= 64 for row in fingerprint_rows)
    assert min(append_scores) > 0.9
    assert min(insert_scores) > 0.7
    assert 0.25 < min(half_overlap_scores) and max(half_overlap_scores) < 0.8


def test_extra_repetition_preserves_similarity(spark):
    patterns = [generate_text(length, 40)[:length] for length in range(1, 40)]
    pairs = [
        (pattern * count, pattern * (count + 1))
        for pattern in patterns
        for count in range(54, 68)
    ]
    assert min(compute_similarities(spark, pairs)) > 0.85


def test_texts_repeating_different_words_have_low_similarity(spark):
    texts = [f"word{n:02} " * 100 for n in range(60)]
    assert max(compute_similarities(spark, list(combinations(texts, 2)))) < 0.25


def test_dropping_a_near_duplicate_line_preserves_similarity(spark):
    texts = [
        "\n".join(f"{generate_text(seed, 8)} {n}" for n in range(200))
        for seed in range(40)
    ]
    assert (
        min(
            compute_similarities(
                spark, [(text, text.split("\n", 1)[1]) for text in texts]
            )
        )
        > 0.7
    )


def test_only_compatible_block_sizes_are_compared(spark):
    baseline = "8:ABCDEFGHIJ:KLMNOPQR"
    candidates = [
        baseline,
        "8:ABCDExxxxx:y",
        "16:KLMNOPxx:y",
        "4:y:ABCDEFGHIJ",
        "32:ABCDEFGHIJ:KLMNOPQR",
    ]
    pairs = [(baseline, candidate) for candidate in [*candidates, None]]
    expected = [1.0, 0.5, 0.75, 1.0, 0.0, None]
    assert compute_similarities(spark, pairs, F.lit) == expected
    assert (
        compute_similarities(spark, [pair[::-1] for pair in pairs], F.lit) == expected
    )


def test_empty_text_matches_only_empty_text(spark):
    assert compute_similarities(spark, [(None, ""), ("", "word")]) == [1.0, 0.0]
