"""On-time, satisfaction and perfect-order KPIs, overall and by seller, category and region.

The grain is the fact row. Undelivered and unreviewed rows are included in every denominator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import flag, is_delivered, is_on_time
from ordergauge.functions.rates import percent, total
from ordergauge.functions.times import date_of
from ordergauge.operators.dimensions import CUSTOMER, PRODUCT, SELLER
from ordergauge.operators.frames import explode_rows, alias_columns
from ordergauge.operators.joins import skew_join
from ordergauge.operators.tallies import (
    COUNT_COLUMNS,
    select_order_measures,
    perfect_pct,
    roll_up_counts,
    service_pcts,
    sum_per_order,
    sum_count_columns,
    total_orders,
)
from ordergauge.sources.star import open_star
from ordergauge.sources.tables import InputTables

# Maps each dashboard filter column to the flag that marks its subtotal rows.
CUBE_DIMENSIONS = {
    "seller_state": "all_states",
    "product_category_name": "all_categories",
    "order_month": "all_months",
}

# Inclusive lower bounds of the price bands.
PRICE_BAND_EDGES = (0, 10, 25, 50, 100, 250, 500, 1000)


def aggregate_by_attribute(
    counts: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    """Aggregate counts by dimension attributes, dropping keys missing from the dimension.

    Pre-aggregating by join key avoids skew: even the busiest seller or product joins as one row.
    """
    return roll_up_counts(
        roll_up_counts(counts, join_key).join(dimension, join_key), *attributes
    )


def compute_headline_kpis(counts: DataFrame) -> DataFrame:
    """Return one row with the three service KPIs, which are null if there are no fact rows."""
    return roll_up_counts(counts).select(*service_pcts())


def compute_order_grain_kpis(counts: DataFrame) -> DataFrame:
    """Compute headline KPIs at order grain. An order meets a criterion if any of its rows does."""
    order_flags = alias_columns(
        {column: flag(F.col(column) > 0) for column in COUNT_COLUMNS}
    )
    orders = roll_up_counts(counts, "order_id").select(*order_flags)
    return roll_up_counts(orders).select(total_orders(), *service_pcts())


def get_top_sellers_by_volume(
    counts: DataFrame, sellers: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the sellers with the most fact rows, with their perfect-order percentage."""
    keys = ["seller_id", "seller_state"]
    return (
        aggregate_by_attribute(counts, sellers, "seller_id", *keys)
        .select(*keys, total_orders(), perfect_pct())
        .orderBy(F.desc("total_orders"), *keys)
        .limit(top_n)
    )


def compute_on_time_by_category(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute volume and on-time percentage per category, sorted by descending volume."""
    on_time_pct = percent("on_time_rows", "fact_rows").alias("on_time_pct")
    return (
        aggregate_by_attribute(counts, products, "product_id", "product_category_name")
        .select("product_category_name", total_orders(), on_time_pct)
        .orderBy(F.desc("total_orders"), "product_category_name")
    )


def compute_kpis_by_attribute(
    counts: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Compute volume and service KPIs grouped by one dimension attribute."""
    grouped = aggregate_by_attribute(counts, dimension, join_key, attribute)
    return grouped.select(attribute, total_orders(), *service_pcts())


def compute_kpis_by_lane(
    counts: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute volume and service KPIs for each pair of origin and destination states."""
    lane_keys = ["seller_state", "customer_state"]
    with_customers = skew_join(counts, customers, "customer_id")
    destination_counts = roll_up_counts(with_customers, "seller_id", "customer_state")
    lane_counts = roll_up_counts(
        skew_join(destination_counts, sellers, "seller_id"), *lane_keys
    )
    return lane_counts.select(*lane_keys, total_orders(), *service_pcts())


def compute_kpis_by_price_band(
    counts: DataFrame, edges: Sequence[float] = PRICE_BAND_EDGES
) -> DataFrame:
    """Compute service KPIs per item price band. Null and negative prices go in the null band."""
    band_cases = [
        F.when(F.col("price") >= edge, float(edge))
        for edge in sorted(edges, reverse=True)
    ]
    band_counts = roll_up_counts(counts, F.coalesce(*band_cases).alias("price_from"))
    return band_counts.select("price_from", total_orders(), *service_pcts())


def compute_kpi_cube(
    counts: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute KPIs for every subset of ``CUBE_DIMENSIONS``. Unknown ids are grouped under null."""
    df = roll_up_counts(counts, "seller_id", "product_id", "order_month")
    df = skew_join(df, sellers, "seller_id", "left")
    df = skew_join(df, products, "product_id", "left")
    # The cube expands each input row eightfold, so pre-aggregate to its finest grain first.
    cube = roll_up_counts(df, *CUBE_DIMENSIONS).cube(*CUBE_DIMENSIONS)
    subtotal_flags = alias_columns(
        {name: F.grouping(column) == 1 for column, name in CUBE_DIMENSIONS.items()}
    )
    return cube.agg(*subtotal_flags, *sum_count_columns()).select(
        *CUBE_DIMENSIONS.values(), *CUBE_DIMENSIONS, total_orders(), *service_pcts()
    )


def compute_rule_sensitivity(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    min_scores: Sequence[int] = (3, 4, 5),
) -> DataFrame:
    """Compute headline KPIs per satisfaction threshold and on-time rule (timestamp or date)."""
    delivered_col = "order_delivered_customer_date"
    estimated_col = "order_estimated_delivery_date"
    on_time_rules = {
        "timestamp": is_on_time(),
        "date": is_delivered() & (date_of(delivered_col) <= date_of(estimated_col)),
    }
    thresholds = {f"from_{score}": score for score in min_scores}
    threshold_flags = {
        name: flag(F.col("review_score") >= score) for name, score in thresholds.items()
    }
    per_order = sum_per_order(
        select_order_measures(
            orders,
            copies=F.lit(1),
            **{rule: flag(condition) for rule, condition in on_time_rules.items()},
        ),
        select_order_measures(items, units=F.lit(1)),
        select_order_measures(reviews, reviews=F.lit(1), **threshold_flags),
    ).fillna(1, "reviews")

    def count_fact_rows(order_count_col: str, review_count_col: str) -> Column:
        return total(F.col(order_count_col) * F.col("units") * F.col(review_count_col))

    variants = explode_rows(
        {
            "time_rule": F.lit(rule),
            "min_score": F.lit(score),
            "fact_rows": count_fact_rows("copies", "reviews"),
            "on_time_rows": count_fact_rows(rule, "reviews"),
            "satisfied_rows": count_fact_rows("copies", satisfied_col),
            "perfect_rows": count_fact_rows(rule, satisfied_col),
        }
        for rule in on_time_rules
        for satisfied_col, score in thresholds.items()
    )
    return per_order.agg(variants).select("time_rule", "min_score", *service_pcts())


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the marketplace's on-time, satisfaction and perfect-order percentages."""
    return compute_headline_kpis(open_star(spark, data_dir).tallies())


def kpi_headline_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headline KPIs with orders weighted equally, regardless of item count."""
    return compute_order_grain_kpis(open_star(spark, data_dir).tallies())


def kpi_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the perfect-order percentage of the top 20 sellers by volume."""
    star = open_star(spark, data_dir)
    return get_top_sellers_by_volume(star.tallies("seller_id"), star.dimension(SELLER))


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and on-time percentage by product category."""
    star = open_star(spark, data_dir)
    return compute_on_time_by_category(
        star.tallies("product_id"), star.dimension(PRODUCT)
    )


def kpi_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service KPIs by seller (origin) state."""
    star = open_star(spark, data_dir)
    join_key = SELLER.key
    return compute_kpis_by_attribute(
        star.tallies(join_key), star.dimension(SELLER), join_key, "seller_state"
    )


def kpi_by_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service KPIs by customer (destination) state."""
    star = open_star(spark, data_dir)
    join_key = CUSTOMER.key
    return compute_kpis_by_attribute(
        star.tallies(join_key), star.dimension(CUSTOMER), join_key, "customer_state"
    )


def kpi_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service KPIs by shipping lane (seller state to customer state)."""
    star = open_star(spark, data_dir)
    counts = star.tallies("seller_id", "customer_id")
    return compute_kpis_by_lane(
        counts, star.dimension(SELLER), star.dimension(CUSTOMER)
    )


def kpi_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service KPIs by item price band."""
    return compute_kpis_by_price_band(open_star(spark, data_dir).tallies("price"))


def kpi_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the KPI cube over seller state, category and month, including subtotals."""
    star = open_star(spark, data_dir)
    counts = star.tallies("seller_id", "product_id", "order_month")
    return compute_kpi_cube(counts, star.dimension(SELLER), star.dimension(PRODUCT))


def kpi_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how sensitive the headline KPIs are to the score threshold and the on-time rule."""
    raw = InputTables(spark, data_dir)
    return compute_rule_sensitivity(raw.orders, raw.items, raw.reviews)
