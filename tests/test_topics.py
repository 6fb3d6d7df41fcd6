"""Tests for the batched topic model on synthetic documents, using MLlib as the reference."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ordergauge.models import complaints, topics
from ordergauge.schemas import ORDER_REVIEWS
from ordergauge.sources.scratch import materialize
from tests.support.tables import review


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    term_counts = [
        {
            4 * (n % 2) + term: rng.randint(1, 3)
            for term in rng.sample(range(5), 2 + n % 3)
        }
        for n in range(200)
    ]
    rows = [(n, Vectors.sparse(64, counts)) for n, counts in enumerate(term_counts)]
    return materialize(spark.createDataFrame(rows, ["n", "features"]).coalesce(1))


def test_topic_distributions_match_mllib(documents):
    lda = LDA(k=2, seed=1, maxIter=3, subsamplingRate=1.0, learningOffset=1.0)
    lda = (
        lda.setDocConcentration([0.5]).setOptimizeDocConcentration(False).fit(documents)
    )
    expected = [
        row.topicDistribution for row in lda.transform(documents).orderBy("n").collect()
    ]
    distributions_df = topics.with_topic_mix(documents, lda.topicsMatrix().toArray().T)
    actual = [row.mix for row in distributions_df.orderBy("n").collect()]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=0.005)


def test_inference_does_not_stop_early_when_convergence_is_slow(spark, monkeypatch):
    df = spark.createDataFrame([(Vectors.sparse(2, {0: 3}),)], ["features"])
    topic_matrix = np.array([[501.0, 499.0], [499.0, 501.0]])
    actual = topics.with_topic_mix(df, topic_matrix).first().mix
    monkeypatch.setattr(topics, "_SETTLED", 1e-12)
    [batch] = (
        df.select(F.unwrap_udt("features").alias("features")).toArrow().to_batches()
    )
    [converged] = topics._BagOfWordsBatch(batch).infer(
        np.exp(topics._dirichlet_expectation(topic_matrix))
    )
    assert actual == pytest.approx(converged / converged.sum(), abs=0.0005)


def test_fit_is_independent_of_partitioning(documents, monkeypatch):
    monkeypatch.setattr(topics, "_PASSES", 3)
    baseline, repartitioned = (
        topics.fit_topics(df, 2, 2) for df in (documents, documents.repartition(3))
    )
    assert baseline == pytest.approx(repartitioned)


def test_many_short_complaints_are_fitted_in_parallel(spark, monkeypatch):
    partition_counts = []

    def fake_fit_topics(documents, themes, starts):
        partition_counts.append(documents.rdd.getNumPartitions())
        return np.ones((themes, documents.first().features.size))

    monkeypatch.setattr(complaints, "fit_topics", fake_fit_topics)
    rows = [review("a", 1, review_comment_message="chegou quebrado")] * 6_000
    themed_df = complaints.assign_complaint_themes(
        spark.createDataFrame(rows, ORDER_REVIEWS)
    )
    assert themed_df.dropna(subset="theme").count() == len(rows)
    assert partition_counts == [min(2, spark.sparkContext.defaultParallelism)]
