"""Reports on how service quality relates to review scores and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.functions.flags import has_delivery_timestamps, is_satisfied
from ordergauge.functions.rates import percent, total
from ordergauge.functions.times import (
    SECONDS_PER_DAY,
    date_of,
    month_of,
    seconds_between,
)
from ordergauge.operators.joins import skew_join
from ordergauge.sources.star import DerivedStar
from ordergauge.sources.tables import InputTables

BUYER_KEY = "customer_unique_id"

_PURCHASE_TIME_COLUMN = "order_purchase_timestamp"


def join_buyers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the stable buyer key by joining on ``customer_id``, which is new for every order.

    An id may map to any number of buyers, so ``df`` should have few rows per id to limit fan-out.
    """
    buyers = customers.select("customer_id", BUYER_KEY).dropna().distinct()
    return skew_join(df, buyers, "customer_id")


def aggregate_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by delivery delay in whole days (negative for early deliveries)."""
    days_late = F.datediff(
        date_of("order_delivered_customer_date"),
        date_of("order_estimated_delivery_date"),
    )
    deliveries = (
        orders.where(has_delivery_timestamps())
        .groupBy("order_id", days_late.alias("days_late"))
        .count()
    )
    scores = (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("scores"),
            F.sum("review_score").alias("points"),
            F.count_if(is_satisfied()).alias("good"),
        )
    )
    review_count, score_sum, satisfied_count = (
        total(F.col("count") * F.col(name)) for name in ("scores", "points", "good")
    )
    return (
        skew_join(deliveries, scores, "order_id")
        .groupBy("days_late")
        .agg(
            review_count.alias("reviews"),
            (score_sum / review_count).alias("mean_score"),
            percent(satisfied_count, review_count).alias("satisfaction_pct"),
        )
    )


def compute_repeat_purchases(
    counts_df: DataFrame, customers: DataFrame, within_days: int = 180
) -> DataFrame:
    """Count total and repeat buyers by the month and perfect-order flag of their first purchase."""
    purchased_at = F.col(_PURCHASE_TIME_COLUMN)
    purchases = counts_df.where(purchased_at.isNotNull()).withColumn(
        "perfect", F.col("perfect_rows") > 0
    )
    buyer_purchases = join_buyers(
        _get_first_two_purchases(purchases, "customer_id"), customers
    )
    gap_seconds = seconds_between(F.min(purchased_at), F.max(purchased_at))
    buyers = (
        _get_first_two_purchases(buyer_purchases, BUYER_KEY)
        .groupBy(BUYER_KEY)
        .agg(
            month_of(F.min(purchased_at)).alias("first_month"),
            F.min_by("perfect", purchased_at).alias("first_perfect"),
            ((gap_seconds > 0) & (gap_seconds <= within_days * SECONDS_PER_DAY)).alias(
                "returned"
            ),
        )
    )
    return buyers.groupBy("first_month", "first_perfect").agg(
        F.count("*").alias("buyers"), F.count_if("returned").alias("returning_buyers")
    )


def _get_first_two_purchases(purchases: DataFrame, key: str) -> DataFrame:
    """Return the two earliest purchase times per key, which suffice to identify a repeat buyer.

    Spark also applies the limit before the shuffle, so no single task receives the full history
    of a skewed key such as a reseller.
    """
    purchase_times = purchases.groupBy(key, _PURCHASE_TIME_COLUMN).agg(
        F.bool_or("perfect").alias("perfect")
    )
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(_PURCHASE_TIME_COLUMN)
    )
    return (
        purchase_times.withColumn("nth", row_number)
        .where(F.col("nth") <= 2)
        .drop("nth")
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean review score and satisfaction rate by days of delivery delay."""
    raw = InputTables(spark, data_dir)
    return aggregate_scores_by_delay(raw.orders, raw.reviews)


def repeat_purchase_by_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 180-day repeat purchases by cohort month and whether the first order was perfect."""
    raw = InputTables(spark, data_dir)
    counts_df = DerivedStar(raw).tallies("customer_id", _PURCHASE_TIME_COLUMN)
    return compute_repeat_purchases(counts_df, raw.customers)
