"""Count tokens under a unigram model without materializing them.

Each task builds a trie of the distinct words in its texts and computes the most probable
segmentation of every prefix once. Each word's terminal node then holds its token count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordergauge.llm.corpus import select_id_and_text
from ordergauge.llm.lattice import DEFAULT_PIECES, Lattice, Vocabulary, load_vocabulary
from ordergauge.llm.splitting import words
from ordergauge.llm.tasks import map_column, broadcast_vocabulary


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``n_tokens`` per row, using a SentencePiece vocabulary.

    Words are separated by ASCII whitespace, which is not counted. Bytes not covered by any piece
    fall back to one token each. Ties between segmentations are broken by fewest tokens. Null, empty
    and blank texts have no tokens. Duplicate rows and rows with a null id are counted normally.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    model = broadcast_vocabulary(docs.sparkSession, vocabulary_path, DEFAULT_PIECES)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        parts = words(texts)
        tokens_per_word = _count_tokens_per_word(
            parts.distinct, load_vocabulary(model.value)
        )
        return [np.diff(parts.bounds), parts.totals(tokens_per_word)]

    return map_column(
        select_id_and_text(docs), "text", count_batch, "n_words long, n_tokens long"
    )


def compute_piece_costs(vocabulary: Vocabulary) -> np.ndarray:
    """Return Zipfian negative log-probabilities, scaled by 1000 and rounded so sums are exact."""
    ranks = np.arange(1, len(vocabulary) + 1)
    return np.rint(1000 * np.log(ranks * np.sum(1 / ranks)))


def _count_tokens_per_word(
    distinct_words: pa.Array, vocabulary: Vocabulary
) -> np.ndarray:
    lattice = Lattice(distinct_words, vocabulary)
    # Encode (cost, token count) as complex numbers, which add and compare like such pairs.
    best_costs = lattice.forward(compute_piece_costs(vocabulary) + 1j, np.minimum)
    return best_costs.imag[lattice.terminals].astype(np.int64)
