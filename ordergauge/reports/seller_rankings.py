"""Seller rankings and scorecards based on service KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.functions.flags import is_late_handover
from ordergauge.functions.rates import basis_points, percent, total
from ordergauge.operators.dimensions import PRODUCT, SELLER
from ordergauge.operators.joins import skew_join
from ordergauge.operators.ordered import OrderedRows
from ordergauge.operators.tallies import (
    imperfect_rows,
    perfect_pct,
    roll_up_counts,
    service_pcts,
    sum_count_columns,
    total_orders,
)
from ordergauge.reports.kpi import aggregate_by_attribute
from ordergauge.sources.scratch import materialize
from ordergauge.sources.star import DerivedStar, open_star
from ordergauge.sources.tables import InputTables


def _worst_first_ordering() -> list[Column]:
    """Return sort keys for ascending unrounded perfect-order rate.

    On ties, the higher-volume seller sorts first because it has more impact.
    """
    return [
        F.col("perfect_rows") / F.col("fact_rows"),
        F.desc("fact_rows"),
        F.col("seller_id"),
    ]


def get_worst_sellers(
    counts: DataFrame, sellers: DataFrame, min_rows: int = 20, top_n: int = 20
) -> DataFrame:
    """Return the worst sellers by perfect-order rate, among those with at least ``min_rows`` rows."""
    return (
        aggregate_by_attribute(
            counts, sellers, "seller_id", "seller_id", "seller_state"
        )
        .where(F.col("fact_rows") >= min_rows)
        .orderBy(*_worst_first_ordering(), "seller_state")
        .limit(top_n)
        .select("seller_id", "seller_state", total_orders(), perfect_pct())
    )


def get_worst_sellers_per_category(
    counts: DataFrame, products: DataFrame, min_rows: int = 10, top_n: int = 3
) -> DataFrame:
    """Return each category's worst sellers, with the category's overall perfect-order rate."""
    seller_products = skew_join(
        roll_up_counts(counts, "seller_id", "product_id"), products, "product_id"
    )
    # Wrap the join key in a struct to make the join null-safe.
    category = F.struct("product_category_name").alias("category")
    category_seller_counts = materialize(
        roll_up_counts(seller_products, category, "seller_id")
    )
    category_rates = roll_up_counts(category_seller_counts, "category").select(
        "category", percent("perfect_rows", "fact_rows").alias("category_perfect_pct")
    )
    # Spark also applies the row_number limit before the shuffle, so each task sends only its
    # few worst sellers, even for a very large category.
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(*_worst_first_ordering())
    )
    bottom_sellers = (
        category_seller_counts.where(
            F.col("seller_id").isNotNull() & (F.col("fact_rows") >= min_rows)
        )
        .withColumn("worst_rank", rank)
        .where(F.col("worst_rank") <= top_n)
    )
    return bottom_sellers.join(category_rates, "category").select(
        "category.*",
        "worst_rank",
        "seller_id",
        total_orders(),
        perfect_pct(),
        "category_perfect_pct",
    )


def aggregate_handover_counts(raw: InputTables) -> DataFrame:
    """Return counts for non-null seller ids, with an added ``late_handover_rows`` column."""
    keys = ["seller_id", "order_delivered_carrier_date", "shipping_limit_date"]
    counts = DerivedStar(raw).tallies(*keys).where(F.col("seller_id").isNotNull())
    late_rows = F.when(is_late_handover(), F.col("fact_rows")).otherwise(0)
    return counts.withColumn("late_handover_rows", late_rows)


def build_scorecard(counts: DataFrame) -> DataFrame:
    """Compute each seller's four KPIs and its rank by rounded perfect-order percentage."""
    count_aggs = [
        *sum_count_columns(),
        total("late_handover_rows").alias("late_handover_rows"),
    ]
    per_order = counts.groupBy("seller_id", "order_id").agg(*count_aggs)
    seller_scores = materialize(
        per_order.groupBy("seller_id")
        .agg(*count_aggs, F.count("*").alias("distinct_orders"))
        .withColumn("score", basis_points("perfect_rows", "fact_rows"))
    )
    # Rank and broadcast the distinct scores (at most 10,001) instead of ranking every seller.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("score")))
    ranks = (
        seller_scores.groupBy("score")
        .count()
        .select("score", (cumulative_count - F.col("count") + 1).alias("perfect_rank"))
    )
    return seller_scores.join(F.broadcast(ranks), "score").select(
        "seller_id",
        total_orders(),
        "distinct_orders",
        *service_pcts(),
        percent("late_handover_rows", "fact_rows").alias("late_handover_pct"),
        "perfect_rank",
    )


def compute_failure_pareto(counts: DataFrame) -> DataFrame:
    """Rank sellers by imperfect row count, with the cumulative percentage of those rows."""
    seller_failures = materialize(
        roll_up_counts(counts.where(F.col("seller_id").isNotNull()), "seller_id")
        .select("seller_id", imperfect_rows().alias("imperfect_rows"))
        .where(F.col("imperfect_rows") > 0)
    )
    ranked = OrderedRows.of(
        seller_failures, [], [F.desc("imperfect_rows"), "seller_id"]
    )
    running_totals = ranked.with_running_totals(
        failure_rank=F.lit(1), so_far=F.col("imperfect_rows")
    )
    total_failures = seller_failures.agg(F.sum("imperfect_rows")).scalar()
    return running_totals.frame.select(
        "seller_id",
        "imperfect_rows",
        "failure_rank",
        (100.0 * F.col("so_far") / total_failures).alias("cumulative_pct"),
    )


def worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 sellers with the lowest perfect-order rate, subject to a minimum volume."""
    star = open_star(spark, data_dir)
    return get_worst_sellers(star.tallies("seller_id"), star.dimension(SELLER))


def worst_sellers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three worst sellers per category, with the category rate as a benchmark."""
    star = open_star(spark, data_dir)
    return get_worst_sellers_per_category(
        star.tallies("seller_id", "product_id"), star.dimension(PRODUCT)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's service KPIs, late-handover percentage and rank."""
    return build_scorecard(aggregate_handover_counts(InputTables(spark, data_dir)))


def seller_failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of imperfect rows by seller, largest contributors first."""
    return compute_failure_pareto(open_star(spark, data_dir).tallies("seller_id"))
