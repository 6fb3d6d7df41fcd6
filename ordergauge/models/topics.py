"""Latent Dirichlet allocation by variational Bayes, for many short documents.

Based on Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet Allocation" (2010). MLlib
runs inference one document at a time, so overhead dominates on short documents. Here inference is
vectorised over each batch and Spark sums the counts. The driver holds only the models: matrices
with a row per topic and a column per hashed word, independent of the number of documents.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ordergauge.session import add_library_to_worker_path

_PASSES = 15
# Full-batch passes have no sampling noise to average out, so the learning rate stays close to 1.
_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.01
# Total prior mass, split across the hashed words. It must not outweigh a few hundred documents.
_TOPIC_PRIOR = 32
_DOCUMENT_PRIOR = 0.5
_SETTLED = 1e-3

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def fit_topics(documents: DataFrame, num_topics: int, starts: int) -> np.ndarray:
    """Fit an LDA model to the sparse word counts in ``features``. Documents must be non-empty.

    Fits converge to local optima, so this trains from ``starts`` initialisations and returns the
    model with the highest likelihood. All models share each full pass over the documents.
    """
    add_library_to_worker_path(documents.sparkSession)
    features_df = documents.select(F.unwrap_udt("features").alias("features"))
    initial = (
        LDA(k=num_topics, seed=seed, maxIter=0).fit(documents) for seed in range(starts)
    )
    models = np.stack([lda_model.topicsMatrix().toArray().T for lda_model in initial])
    for step in range(1, _PASSES + 1):
        rate = (_LEARNING_OFFSET + step) ** -_LEARNING_DECAY
        counts = _expected_word_counts(
            features_df, np.exp(_dirichlet_expectation(models))
        )
        models = (1 - rate) * models + rate * (counts + _TOPIC_PRIOR / models.shape[-1])
    return max(models, key=lambda model: _log_likelihood(features_df, model))


def with_topic_mix(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``features`` with ``mix``, the document's topic distribution."""
    weights = np.exp(_dirichlet_expectation(model))
    base_schema = documents.drop("features").schema
    schema = StructType([*base_schema, StructField("mix", ArrayType(DoubleType()))])

    def append_topic_mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gamma = _BagOfWordsBatch(batch).infer(weights, fully=True)
            proportions = pa.array(list(gamma / gamma.sum(axis=1, keepdims=True)))
            yield batch.select(base_schema.names).append_column("mix", proportions)

    add_library_to_worker_path(documents.sparkSession)
    return documents.withColumn("features", F.unwrap_udt("features")).mapInArrow(
        append_topic_mix, schema
    )


def _expected_word_counts(features_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute the expected topic-word counts for each model (the E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(weights.shape)
        for batch in map(_BagOfWordsBatch, batches):
            for model_weights, total in zip(weights, sums, strict=True):
                np.add.at(
                    total.T,
                    batch.words,
                    batch.credits(model_weights, batch.infer(model_weights)),
                )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": sums.flat[nonzero_indices]}
        )

    grouped = features_df.mapInArrow(count_partition, "cell long, uses double").groupBy(
        "cell"
    )
    totals = grouped.agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(weights.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _log_likelihood(features_df: DataFrame, model: np.ndarray) -> float:
    """Compute the variational lower bound (ELBO) on the corpus log-likelihood."""
    weights = np.exp(_dirichlet_expectation(model))

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_BagOfWordsBatch, batches):
            gamma = batch.infer(weights)
            word_bound = batch.counts @ np.log(
                _word_normalisers(batch.joint(weights, gamma))
            )
            yield pa.record_batch(
                {"bound": [word_bound - _kl_divergence(gamma, _DOCUMENT_PRIOR)]}
            )

    corpus_bound = (
        features_df.mapInArrow(compute_bounds, "bound double")
        .agg(F.sum("bound"))
        .first()[0]
    )
    return corpus_bound - _kl_divergence(model, _TOPIC_PRIOR / model.shape[-1])


class _BagOfWordsBatch:
    """A document batch as flat ``words`` and ``counts`` arrays, with per-document ``sizes``."""

    def __init__(self, batch: pa.RecordBatch):
        words, counts = (
            batch["features"].field(name) for name in ("indices", "values")
        )
        self.sizes = words.value_lengths().to_numpy()
        self.words = words.flatten().to_numpy()
        self.counts = counts.flatten().to_numpy()

    def infer(self, weights: np.ndarray, *, fully: bool = False) -> np.ndarray:
        """Iterate each document's Dirichlet topic parameters (gamma) to convergence.

        One update within tolerance is enough during training, but slowly shrinking updates
        accumulate. With ``fully``, the sum of the remaining updates, estimated as a geometric
        series, must also be within tolerance.
        """
        gamma = np.ones((len(self.sizes), len(weights)))
        active = np.arange(len(self.sizes))
        sizes = self.sizes
        counts = self.counts
        word_weights = weights.T[self.words]
        prev_delta = np.full(len(sizes), np.inf)
        while len(active):
            topic_counts = _weighted_responsibilities(
                _joint_weights(word_weights, gamma[active], sizes), counts
            )
            new_gamma = (
                np.add.reduceat(topic_counts, np.cumsum(sizes) - sizes)
                + _DOCUMENT_PRIOR
            )
            delta = np.abs(new_gamma - gamma[active]).mean(axis=1)
            unconverged = delta > _SETTLED * (1 - delta / prev_delta if fully else 1)
            gamma[active], word_mask = new_gamma, np.repeat(unconverged, sizes)
            active = active[unconverged]
            sizes = sizes[unconverged]
            prev_delta = delta[unconverged]
            counts = counts[word_mask]
            word_weights = word_weights.compress(word_mask, axis=0)
        return gamma

    def joint(self, weights: np.ndarray, gamma: np.ndarray) -> np.ndarray:
        """Return the unnormalised topic probabilities for each word in each document."""
        return _joint_weights(weights.T[self.words], gamma, self.sizes)

    def credits(self, weights: np.ndarray, gamma: np.ndarray) -> np.ndarray:
        """Return the expected count per topic for each word in each document."""
        return _weighted_responsibilities(self.joint(weights, gamma), self.counts)


def _joint_weights(
    word_weights: np.ndarray, gamma: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return word_weights * np.repeat(
        np.exp(_dirichlet_expectation(gamma)), sizes, axis=0
    )


def _word_normalisers(joint: np.ndarray) -> np.ndarray:
    return np.einsum("wt->w", joint) + 1e-100


def _weighted_responsibilities(joint: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return joint * (counts / _word_normalisers(joint))[:, None]


def _dirichlet_expectation(rows: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for each row of Dirichlet parameters."""
    return _digamma(rows) - _digamma(rows.sum(axis=-1, keepdims=True))


def _kl_divergence(rows: np.ndarray, prior: float) -> float:
    """Sum the Kullback-Leibler divergence of each Dirichlet row from a symmetric prior."""
    terms = (
        (rows - prior) * _dirichlet_expectation(rows)
        - _log_gamma(rows)
        + math.lgamma(prior)
    )
    return (
        terms.sum()
        + (_log_gamma(rows.sum(axis=1)) - math.lgamma(prior * rows.shape[1])).sum()
    )


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma by its asymptotic series, shifting the argument by 6 for accuracy."""
    shifted = values + 6
    inv_sq = 1 / (shifted * shifted)
    series = inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240)))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (values + i) for i in range(6))
    )
