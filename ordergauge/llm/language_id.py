"""Identify languages with one unigram model per language over a fixed subword vocabulary.

A word's probability is marginalized over all its segmentations, so a language is not restricted to
the single segmentation a tokenizer would produce. Piece probabilities are fitted by expectation
maximization (EM) using the same marginalization.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergauge.llm.corpus import select_id_and_text, text_or_empty
from ordergauge.llm.lattice import DEFAULT_PIECES, Lattice, load_vocabulary
from ordergauge.llm.splitting import LETTER_OR_NON_ASCII, Parts, words
from ordergauge.llm.tasks import (
    map_column,
    prepare_workers,
    slice_batches,
    broadcast_vocabulary,
)
from ordergauge.sources.scratch import workspace

UNDETERMINED = "und"

_SMOOTHING = 0.01
_LANGUAGE_BATCH_SIZE = 8
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``weights`` holds each vocabulary piece's log-probabilities."""

    languages: list[str]
    weights: Broadcast
    vocabulary: Broadcast

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its text.

        Predicts the most likely language, breaking ties alphabetically. The score is the mean
        posterior probability of that language across words, weighted by word length. A uniform
        background model is included in the posterior, so a text that mixes two languages scores
        about 0.5, and a text in an unknown language about 0.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Duplicate rows and rows with a null ID are handled like any other row.
        Texts are never truncated, other columns are ignored, and empty input produces empty output.
        """
        return map_column(
            select_id_and_text(docs), "text", self._classify, _PREDICTION_SCHEMA
        )

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all trained languages. All columns and duplicate rows are
        preserved. Texts that ``predict`` labels ``und`` are dropped.
        """
        allowed_languages = list(self.languages if languages is None else languages)
        rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
        predictions = map_column(rows, "text", self._classify, _PREDICTION_SCHEMA)
        is_accepted = F.col("lang_pred").isin(allowed_languages) & (
            F.col("score") >= min_score
        )
        return predictions.where(is_accepted).select("row.*")

    def _classify(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        parts = _split_lowercase_words(texts)
        word_log_probs = self._log_probabilities(parts.distinct)
        best_indices = _apply_in_column_batches(
            parts.totals, word_log_probs[:, :-1]
        ).argmax(axis=1)

        posteriors = np.exp(
            word_log_probs - np.logaddexp.reduce(word_log_probs, axis=1, keepdims=True)
        )
        lengths = pc.binary_length(parts.distinct).to_numpy()
        weighted_totals = _apply_in_column_batches(
            parts.totals, posteriors * lengths[:, None]
        )
        scores = weighted_totals[np.arange(len(texts)), best_indices] / np.maximum(
            weighted_totals.sum(axis=1), 1
        )

        has_letters = pc.match_substring_regex(texts, r"\p{L}")
        labels = pc.if_else(
            has_letters, pa.array(self.languages).take(best_indices), UNDETERMINED
        )
        return [labels, pc.if_else(has_letters, scores, 0.0)]

    def _log_probabilities(self, distinct_words: pa.Array) -> np.ndarray:
        """Return word log-probabilities: one column per language, then the uniform model's."""
        vocabulary = load_vocabulary(self.vocabulary.value)
        lattice = Lattice(distinct_words, vocabulary)

        def sum_over_segmentations(weights: np.ndarray) -> np.ndarray:
            return lattice.forward(weights, np.logaddexp)[lattice.terminals]

        model_weights = np.column_stack(
            [self.weights.value, _to_log_probabilities(np.ones(len(vocabulary)))]
        )
        return _apply_in_column_batches(sum_over_segmentations, model_weights)


def fit_languages(
    labeled_docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    bytes_per_language: int = 4_000_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null or empty.

    A language with more than ``bytes_per_language`` of text is downsampled to about that size by
    selecting whole texts by hash. Duplicate texts are counted once.
    """
    spark = labeled_docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, vocabulary_path, DEFAULT_PIECES)
    examples = labeled_docs.select("lang", "text").where(
        (F.col("lang") != "") & (F.col("text") != "")
    )
    byte_counts = dict(
        examples.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()
    )
    languages = sorted(byte_counts)
    piece_counts = np.zeros((len(load_vocabulary(vocabulary.value)), len(languages)))

    def build_model() -> LanguageModel:
        weights = spark.sparkContext.broadcast(
            _to_log_probabilities(piece_counts + _SMOOTHING)
        )
        return LanguageModel(languages, weights, vocabulary)

    if languages:
        language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
        sample_fraction = F.get(
            F.lit([bytes_per_language / byte_counts[lang] for lang in languages]),
            language_index,
        )
        sampled_examples = examples.where(
            F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40 < sample_fraction
        )
        with workspace(spark) as checkpoint:
            sample = checkpoint(
                sampled_examples.select(
                    language_index.alias("language"), "text"
                ).distinct()
            )
            for _ in range(iterations):
                piece_counts = _compute_expected_counts(sample, build_model())
    return build_model()


def _compute_expected_counts(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one E-step. The result collected to the driver is no larger than the model."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model.vocabulary.value)
        counts = np.zeros_like(model.weights.value)
        for batch in slice_batches(batches, "text"):
            for language in batch["language"].unique().to_pylist():
                parts = _split_lowercase_words(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                counts[:, language] += Lattice(
                    parts.distinct, vocabulary
                ).expected_uses(
                    model.weights.value[:, language].copy(), np.bincount(parts.codes)
                )
        nonzero_indices = np.nonzero(counts)
        yield pa.record_batch(
            [*nonzero_indices, counts[nonzero_indices]],
            names=["piece", "language", "uses"],
        )

    prepare_workers(sample.sparkSession)
    partial_counts = sample.mapInArrow(
        compute_partition_counts, "piece long, language long, uses double"
    )
    total_counts = np.zeros_like(model.weights.value)
    for piece, language, count in (
        partial_counts.groupBy("piece", "language").sum("uses").collect()
    ):
        total_counts[piece, language] = count
    return total_counts


def _apply_in_column_batches(
    func: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to batches of columns to bound its memory use for any number of languages."""
    batches = np.array_split(
        matrix, -(-matrix.shape[1] // _LANGUAGE_BATCH_SIZE), axis=1
    )
    return np.hstack([func(np.ascontiguousarray(batch)) for batch in batches])


def _split_lowercase_words(texts: pa.Array) -> Parts:
    return words(pc.utf8_lower(texts), LETTER_OR_NON_ASCII)


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))
