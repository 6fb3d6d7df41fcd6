"""Extract complaint themes from the text of low-score reviews.

The source data has no return reasons, so an unsupervised topic model serves as a proxy. Its
vocabulary is the complaint terms: words with high lift in low-score reviews relative to the rest.
"""

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.functions.rates import percent
from ordergauge.models.review_text import tokenize_review
from ordergauge.models.topics import fit_topics, with_topic_mix
from ordergauge.operators.joins import semi_join
from ordergauge.sources.scratch import Materializer, materialize, workspace
from ordergauge.sources.tables import InputTables

LOW_SCORE = 2

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**15
_MIN_REVIEWS_PER_TASK = 3_000
_MIN_LIFT = 2.0
_NUM_TOP_TERMS = 8


def assign_complaint_themes(
    reviews: DataFrame,
    num_themes: int = 4,
    language: str = "portuguese",
    starts: int = 3,
) -> DataFrame:
    """Assign the dominant theme to each low-score review that has at least one non-stop word.

    Adds ``theme``, the theme's ``top_terms`` and its ``weight`` in the review. All three are null
    for a review with no complaint terms. Each training iteration scans all complaints.
    """
    words = F.array_except(
        tokenize_review(), F.lit(StopWordsRemover.loadDefaultStopWords(language))
    )
    is_low_score = F.col("review_score") <= LOW_SCORE
    tokenized_df = reviews.where(is_low_score.isNotNull()).select(
        F.monotonically_increasing_id().alias("serial"),
        is_low_score.alias("low"),
        words.alias("words"),
        F.when(is_low_score, F.struct("*")).alias("review"),
    )
    with workspace(reviews.sparkSession) as materialize_temp:
        tokenized_df = materialize_temp(tokenized_df.where(F.size("words") > 0))
        review_words = tokenized_df.where("low").select(
            "serial", F.explode("words").alias("word")
        )
        terms_by_review = semi_join(
            review_words, _select_complaint_terms(tokenized_df), "word"
        ).groupBy("serial")
        hasher = HashingTF(
            numFeatures=_NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
        )
        documents = materialize_temp(
            hasher.transform(terms_by_review.agg(F.collect_list("word").alias("terms")))
        )
        assignments = materialize_temp(
            _with_themes(
                _repartition_reviews(documents, materialize_temp), num_themes, starts
            )
        )
        # The top terms are safe to broadcast because there is only one row per theme.
        labelled_df = assignments.join(F.broadcast(_top_terms(assignments)), "theme")
        complaints = tokenized_df.where("low").join(labelled_df, "serial", "left")
        return materialize(
            complaints.select("review.*", "theme", "top_terms", "weight")
        )


def summarize_themes(assignments: DataFrame) -> DataFrame:
    """Return each theme's share of complaints, mean score and most representative review."""
    ranking_key = F.when(
        F.col("review_id").isNotNull(), F.struct("weight", "review_id")
    )
    theme_stats = assignments.groupBy("theme", "top_terms").agg(
        F.count("*").alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.max(ranking_key)["review_id"].alias("typical_review_id"),
    )
    # The unpartitioned window is safe because there is only one row per theme.
    share = percent("reviews", F.sum("reviews").over(Window.partitionBy()))
    return theme_stats.withColumn("share_pct", share).orderBy(
        F.desc("reviews"), "theme"
    )


def _select_complaint_terms(tokenized_df: DataFrame) -> DataFrame:
    count_exprs = F.count_if("low").alias("in_low"), F.count_if(~F.col("low")).alias(
        "in_other"
    )
    num_low_reviews, num_other_reviews = tokenized_df.agg(*count_exprs).first()
    word_counts = (
        tokenized_df.select("low", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    meets_min_lift = (
        F.col("in_low") * float(num_other_reviews)
        >= F.col("in_other") * _MIN_LIFT * num_low_reviews
    )
    return word_counts.where((F.col("in_low") > 1) & meets_min_lift)


def _repartition_reviews(documents: DataFrame, keep: Materializer) -> DataFrame:
    """Repartition reviews based on row count.

    Reviews are small but CPU-intensive, so size-based partitioning would leave most cores idle.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(documents.count() // _MIN_REVIEWS_PER_TASK, parallelism)
    return (
        keep(documents.repartition(num_partitions, "serial"))
        if num_partitions > 1
        else documents
    )


def _with_themes(documents: DataFrame, num_themes: int, starts: int) -> DataFrame:
    if documents.isEmpty():
        topic_mix_df = documents.withColumn("mix", F.array(F.lit(1.0)))
    else:
        topic_mix_df = with_topic_mix(
            documents, fit_topics(documents, num_themes, starts)
        )
    theme = (F.array_position("mix", F.array_max("mix")) - 1).cast("int")
    return topic_mix_df.select(
        "serial", "terms", theme.alias("theme"), F.array_max("mix").alias("weight")
    )


def _top_terms(assignments: DataFrame) -> DataFrame:
    """Return the most frequent terms in each theme's reviews."""
    term_counts = (
        assignments.select("theme", F.explode("terms").alias("term"))
        .groupBy("theme", "term")
        .count()
    )
    # Spark applies this limit in each task before the shuffle, so no task sorts a whole theme.
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("count"), "term")
    )
    top_terms = term_counts.withColumn("rank", rank).where(
        F.col("rank") <= _NUM_TOP_TERMS
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return top_terms.groupBy("theme").agg(
        F.array_join(sorted_terms["term"], ", ").alias("top_terms")
    )


def review_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the complaint themes in low-score reviews and the review count for each."""
    return summarize_themes(
        assign_complaint_themes(InputTables(spark, data_dir).reviews)
    )
