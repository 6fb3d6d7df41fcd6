"""Test token counts against a dynamic programming reference, and test the underlying trie."""

import math
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordergauge.llm.lattice import DEFAULT_PIECES, Lattice, Vocabulary, load_vocabulary
from ordergauge.llm.queries import token_counts
from ordergauge.llm.token_counts import count_tokens, compute_piece_costs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    vocabulary_path,
)
from tests.support.compare import assert_same_rows

TOY_VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b"aab", b" abab", b"bb"])
TOY_WEIGHTS = np.log(np.random.default_rng(0).dirichlet(np.ones(len(TOY_VOCABULARY))))
TOY_WORDS = st.sets(
    st.text("abc", min_size=1, max_size=7).map(str.encode), max_size=12
).map(list)


def reference_token_counts(rows):
    vocabulary = load_vocabulary(Path(vocabulary_path(DEFAULT_PIECES)).read_bytes())
    costs = dict(zip(vocabulary.pieces, compute_piece_costs(vocabulary), strict=True))
    max_piece_length = max(map(len, costs))

    @cache
    def count_word_tokens(word):
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(0, end - max_piece_length), end)
                if word[start:end] in costs
            ]
            best.append(
                min(
                    (best[start][0] + costs[word[start:end]], best[start][1] + 1)
                    for start in starts
                )
            )
        return best[-1][1]

    doc_words = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    return [
        (doc_id, len(words), sum(count_word_tokens(b" " + w) for w in words))
        for doc_id, words in doc_words
    ]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TOY_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "no words", "empty"]
)
def test_counts_match_per_word_reference(spark, rows):
    assert_same_rows(count_tokens(documents(spark, rows)), reference_token_counts(rows))


def test_sample_documents_match_reference(spark, sample_dir):
    assert_same_rows(
        token_counts(spark, sample_dir),
        reference_token_counts(read_stored_rows(sample_dir)),
    )


def test_missing_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        count_tokens(documents(spark, []))


@settings(deadline=None, database=None)
@given(TOY_WORDS)
def test_trie_has_one_node_per_prefix(words):
    prefixes = {
        (b" " + word)[:end] for word in words for end in range(1, len(word) + 2)
    }
    assert (
        Lattice(pa.array(words, pa.binary()), TOY_VOCABULARY).size == len(prefixes) + 1
    )


@settings(deadline=None, database=None, max_examples=40)
@given(TOY_WORDS)
def test_forward_scores_and_expected_counts_match_brute_force(words):
    lattice = Lattice(pa.array(words, pa.binary()), TOY_VOCABULARY)
    scores = lattice.forward(TOY_WEIGHTS, np.logaddexp)[lattice.terminals]
    word_counts = np.arange(1, len(words) + 1)
    expected_counts = np.zeros(len(TOY_VOCABULARY))
    for word, score, count in zip(words, scores, word_counts, strict=True):
        paths = [
            (path, math.exp(TOY_WEIGHTS[path].sum()))
            for path in enumerate_segmentations(b" " + word)
        ]
        total = sum(probability for _, probability in paths)
        assert score == pytest.approx(math.log(total))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / total)
    assert lattice.expected_uses(TOY_WEIGHTS, word_counts) == pytest.approx(
        expected_counts
    )
