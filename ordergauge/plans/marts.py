"""Data marts derived from the star schema so that consumers do not have to join or scan it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.operators.dimensions import CUSTOMER, PRODUCT, SELLER
from ordergauge.operators.fact import FLAG_COLUMNS
from ordergauge.operators.tallies import roll_up_counts
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.star import Star, open_star
from ordergauge.sources.store import Store, publishing

WIDE_TABLE = "fact_orders_wide"
MART_TABLE = "kpi_mart_daily"
MART_KEYS = ("order_date", "seller_id", "product_id")


def wide_rows(star: Star) -> DataFrame:
    """Denormalize the fact rows with all dimensions. Unmatched keys get null attributes."""
    weekdays = star.dates().select(F.col("date_key").alias("order_date"), "day_of_week")
    # Broadcast the fixed-size calendar. The other dimensions grow, so they get no broadcast hint.
    wide_df = star.wide_fact().join(F.broadcast(weekdays), "order_date", "left")
    return wide_df.select(
        "order_id",
        "order_date",
        "day_of_week",
        *CUSTOMER.columns,
        *SELLER.columns,
        *PRODUCT.columns,
        "price",
        "freight_value",
        "review_score",
        *FLAG_COLUMNS,
    )


def daily_mart(star: Star) -> DataFrame:
    """Aggregate counts by day, seller and product.

    Unlike percentages, counts are additive and can be rolled up to any coarser grain.
    """
    return roll_up_counts(star.tallies(*MART_KEYS), *MART_KEYS)


MARTS = {WIDE_TABLE: wide_rows, MART_TABLE: daily_mart}


def build_mart(
    spark: SparkSession, source_dir: str, target_dir: str, mart: str
) -> Store:
    """Create or replace one of ``MARTS`` from raw tables or from a stored star schema."""
    with publishing(spark, target_dir) as txn:
        txn.replace(
            mart, MARTS[mart](open_star(spark, source_dir)), by_month="order_date"
        )
    return Store(spark, target_dir)


def fact_orders_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact rows denormalized with customer, seller, product and weekday."""
    return build_mart(
        spark, data_dir, new_scratch_path(spark, "marts"), WIDE_TABLE
    ).read(WIDE_TABLE)


def kpi_mart_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the service KPI counts by day, seller and product."""
    return build_mart(
        spark, data_dir, new_scratch_path(spark, "marts"), MART_TABLE
    ).read(MART_TABLE)
