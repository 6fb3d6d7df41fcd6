"""Predict customer satisfaction from review text."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import is_satisfied
from ordergauge.functions.times import day_literal, start_of_day
from ordergauge.models.classify import TRAINING_CUTOFF, with_probability
from ordergauge.sources.tables import InputTables

_NUM_HASH_FEATURES = 2**16


def tokenize_review() -> Column:
    """Split a review's title and full message into case-folded words."""
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    return F.regexp_extract_all(
        F.lower(F.upper(text)), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0
    )


def predict_satisfaction(
    reviews: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict satisfaction probability for reviews with a comment, created on or after the cutoff.

    Bigrams are included to capture negation. Term frequencies are binary and vectors are
    L2-normalized, so long reviews do not produce overconfident predictions.
    """
    reviews_with_text = reviews.dropna(
        subset=["review_comment_message", "review_creation_date"]
    )
    df = reviews_with_text.withColumns(
        {"satisfied": is_satisfied().cast("int"), "words": tokenize_review()}
    )
    df = NGram(n=2, inputCol="words", outputCol="pairs").transform(df)
    df = df.withColumn("terms", F.concat("words", "pairs"))
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, binary=True, inputCol="terms", outputCol="used"
    )
    df = Normalizer(inputCol="used", outputCol="features").transform(
        hasher.transform(df)
    )

    is_train = F.col("review_creation_date") < start_of_day(day_literal(cutoff))
    estimator = LogisticRegression(
        labelCol="satisfied", regParam=0.1, maxIter=30, tol=1e-4
    )
    predictions = with_probability(
        estimator, df.where(is_train), df.where(~is_train), "satisfied_probability"
    )
    return predictions.select(
        "review_id", "order_id", "satisfied", "satisfied_probability"
    )


def review_text_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recent review's text-based satisfaction prediction and score-based label."""
    return predict_satisfaction(InputTables(spark, data_dir).reviews)
