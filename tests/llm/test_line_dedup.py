"""Test content-defined line chunking and chunk deduplication."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ordergauge.llm import line_dedup
from ordergauge.llm.line_dedup import extract_line_chunks, remove_repeated_chunks
from ordergauge.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support.compare import assert_same_rows


def lines(first_seed, count):
    return "\n".join(
        generate_text(seed, 8) for seed in range(first_seed, first_seed + count)
    )


PASSAGE = lines(0, 30)
ROWS = EDGE_CASE_ROWS + [
    (1000, f"{lines(100, 3)}\n{PASSAGE}"),
    (1001, f"{lines(200, 8)}\n{PASSAGE}\n{lines(300, 5)}\n{PASSAGE}\n"),
    (1002, f"{lines(100, 3)}\n{PASSAGE}"),
    (1003, lines(400, 40)),
    (1004, lines(1000, 20_000)),
    (1005, lines(1001, 20_000)),
    (1006, " \n" * 200),
    (1007, " \n" * 200),
]


def match_length(doc_lines, start, source_lines, source_start):
    """Count matching lines from two offsets, up to 40. Longer matches resume from the next line."""
    limit = min(
        len(doc_lines) - start,
        (start if source_lines is doc_lines else len(source_lines)) - source_start,
        40,
    )
    return next(
        (
            n
            for n in range(limit)
            if doc_lines[start + n] != source_lines[source_start + n]
        ),
        limit,
    )


def reference_line_dedup(rows, min_bytes=32):
    """Deduplicate by extending every earlier match of each line pair, without chunks or hashes."""
    seen = defaultdict(list)
    for doc_id, text in get_texts_by_id(rows).items():
        doc_lines, passages = text.encode().split(b"\n"), []
        for start, pair in enumerate(pairwise(doc_lines)):
            count = max(
                (
                    match_length(doc_lines, start, *occurrence)
                    for occurrence in seen[pair]
                ),
                default=0,
            )
            if (
                count > 1
                and len(b"\n".join(doc_lines[start : start + count])) >= min_bytes
            ):
                if not passages or start not in passages[-1]:
                    passages.append(set())
                passages[-1].update(range(start, start + count))
            seen[pair].append((doc_lines, start))
        passages = [
            passage
            for passage in passages
            if any(doc_lines[i].strip() for i in passage)
        ]
        removed = set().union(*passages)
        deduped_text = b"\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        ).decode()
        yield doc_id, deduped_text, text.count("\n") + bool(text), len(removed), len(
            passages
        )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_dedup_matches_sequential_reference(spark, rows):
    assert_same_rows(
        remove_repeated_chunks(documents(spark, rows)), list(reference_line_dedup(rows))
    )


def test_sample_documents_match_reference(spark, sample_dir):
    expected = list(reference_line_dedup(read_stored_rows(sample_dir)))
    assert any(row[-1] for row in expected)
    assert_same_rows(deduplicated_lines(spark, sample_dir), expected)


def test_removes_shifted_duplicates_and_keeps_first_occurrence(spark):
    result = {
        row.doc_id: row
        for row in remove_repeated_chunks(documents(spark, ROWS)).collect()
    }
    assert all(
        result[doc_id].text == dict(ROWS)[doc_id] for doc_id in (1000, 1003, 1004)
    )
    assert 40 <= result[1001].lines_removed <= 60
    assert lines(200, 8) in result[1001].text and lines(300, 5) in result[1001].text
    assert result[1002].text == ""
    assert result[1005].lines_removed > 19_980


def test_fully_removes_short_duplicate_passages_at_any_position(spark):
    passages = [lines(10 * count, count) for count in range(2, 7)]
    passages.append("Home\nShop\nAbout us\nContact\nHelp\nLog in")
    passages.append(f"a\nb\n{lines(80, 1)}\nc\nd")
    passages.append(lines(90, 1) + "\n" * 100 + lines(91, 1))
    rows = list(enumerate(passages))
    expected = [(*row, 0) for row in enumerate(passages)]
    for passage in passages:
        for before, after in [(0, 0), (0, 1), (1, 0), (1, 1), (4, 3)]:
            doc_id = len(rows)
            unique_lines = [
                generate_text(100 * doc_id + n, 8) for n in range(before + after)
            ]
            rows.append(
                (
                    doc_id,
                    "\n".join(
                        [*unique_lines[:before], passage, *unique_lines[before:]]
                    ),
                )
            )
            expected.append((doc_id, "\n".join(unique_lines), 1))
    result = remove_repeated_chunks(documents(spark, rows))
    assert_same_rows(result.select("doc_id", "text", "chunks_removed"), expected)


@pytest.mark.parametrize("min_bytes", [0, 10, 32])
def test_handles_short_blank_and_repeated_lines(spark, min_bytes):
    rng = random.Random(3)
    choices = ["", " " * 20, "a", "été", "a menu item", lines(0, 1)]
    rows = [(n, "\n".join(rng.choices(choices, k=n % 20))) for n in range(200)]
    rows += [(1000 + n, "\n".join([lines(n, 1)] * n)) for n in range(2, 8)]
    result = remove_repeated_chunks(documents(spark, rows), min_bytes)
    assert_same_rows(result, list(reference_line_dedup(rows, min_bytes)))


def test_hash_collisions_do_not_remove_extra_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda: F.lit(0))
    assert_same_rows(
        remove_repeated_chunks(documents(spark, ROWS)), list(reference_line_dedup(ROWS))
    )


def test_chunks_cover_entire_text(spark):
    chunks = (
        extract_line_chunks(documents(spark, [(1, PASSAGE)]))
        .orderBy("first_line")
        .collect()
    )
    pairs = ["\n".join(pair) for pair in pairwise(PASSAGE.split("\n"))]
    assert [(row.first_line, row.chunk) for row in chunks] == list(enumerate(pairs, 1))
    assert len(chunks) > 5 and min(row.n_lines for row in chunks) > 1
