"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from ordergauge.llm import incidence, jaccard_join
from ordergauge.llm.jaccard_join import drop_near_duplicates, cluster_by_similarity
from ordergauge.llm.queries import NEAR_DUPLICATES_SQL, near_copies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    get_texts_by_id,
    documents,
    generate_text,
)
from tests.support.compare import assert_same_rows, fetch_sql_rows


def brute_force_jaccard_join(rows, ngram, percent):
    shingles = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - ngram + 1, 1)) if words else []
        shingles[doc_id] = {tuple(words[start : start + ngram]) for start in starts}
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus():
    """Build near-duplicate chains and clusters of varying similarity, plus texts sharing a passage."""
    rng, texts = random.Random(4), []
    for seed, length in enumerate([1, 2, 4, 12, 30, 60, 120]):
        base = chain_tail = generate_text(seed, length).split()
        for step in range(40):
            words = list(chain_tail if step % 2 else base)
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 1)] = rng.choice(
                    [[], ["new"], ["Other"]]
                )
            chain_tail = words if step % 2 else chain_tail
            texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [
        f"{generate_text(50, 80)} {generate_text(100 + n, n % 20)}" for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_documents_match_sql_definition(spark, sample_dir):
    assert_same_rows(
        near_copies(spark, sample_dir), fetch_sql_rows(sample_dir, NEAR_DUPLICATES_SQL)
    )


@pytest.mark.parametrize(("ngram", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_matches_brute_force_with_small_matrix_blocks(
    spark, monkeypatch, ngram, percent
):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 25)
    monkeypatch.setattr(incidence, "TEXT_BYTES_PER_BLOCK", 20_000)
    monkeypatch.setattr(incidence, "_SAMPLED_SHARE", 0.25)
    rows = make_near_duplicate_corpus()
    actual = cluster_by_similarity(documents(spark, rows), ngram, percent)
    assert_same_rows(actual, brute_force_jaccard_join(rows, ngram, percent))


def test_edge_cases_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(12)]
    rows = EDGE_CASE_ROWS + [
        (2000 + n, (text or "").upper()) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(3000 + n, " ".join(words[: 12 - n])) for n in range(3)] + [
        (4000, generate_text(1, 39_000))
    ]
    expected = brute_force_jaccard_join(rows, 3, 90)
    assert {(3001, 9, 3000, 1), (3002, 8, 3002, 0)} <= set(expected)
    assert_same_rows(cluster_by_similarity(documents(spark, rows), 3, 90), expected)


def test_keeps_one_document_per_cluster(spark):
    expected = [
        (1, generate_text(1, 99)),
        (1, generate_text(1, 99)),
        (2, generate_text(2, 99)),
        (None, generate_text(1, 99)),
    ]
    expected += [(7, None), (8, "")]
    docs = documents(
        spark, [*expected, (3, generate_text(1, 95)), (4, generate_text(2, 99).upper())]
    )
    assert_same_rows(drop_near_duplicates(docs), documents(spark, expected))


@pytest.mark.parametrize("rows", [[], [(1, " ")]], ids=["empty", "no words"])
def test_handles_empty_or_blank_input(spark, rows):
    assert_same_rows(
        cluster_by_similarity(documents(spark, rows)),
        brute_force_jaccard_join(rows, 5, 80),
    )
