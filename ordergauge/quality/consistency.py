"""Consistency checks that explain discrepancies between the KPIs and the raw data."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import DELIVERED, is_delivered, is_delivered_normalized
from ordergauge.functions.rates import to_money, sum_money, total
from ordergauge.operators.joins import skew_join
from ordergauge.operators.tallies import select_order_measures, sum_per_order
from ordergauge.sources.tables import InputTables

# Order lifecycle timestamps, in their expected chronological order.
LIFECYCLE_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def _violation_conditions() -> dict[str, Column]:
    status = F.col("order_status")
    delivered_at = F.col("order_delivered_customer_date")
    out_of_sequence = [
        F.col(later) < F.col(earlier)
        for earlier, later in combinations(LIFECYCLE_TIMESTAMP_COLUMNS, 2)
    ]
    return {
        "status_spelling": ~is_delivered() & is_delivered_normalized(),
        "delivered_without_time": is_delivered() & delivered_at.isNull(),
        "time_without_delivered": delivered_at.isNotNull()
        & ~status.eqNullSafe(DELIVERED),
        "missing_estimate": F.col("order_estimated_delivery_date").isNull(),
        "out_of_sequence": reduce(or_, out_of_sequence),
    }


def find_rule_violations(orders: DataFrame) -> DataFrame:
    """Count the rows that violate a status or timestamp rule, per order and rule."""
    violations = F.array(
        *[
            F.when(condition, rule)
            for rule, condition in _violation_conditions().items()
        ]
    )
    return (
        orders.select("order_id", F.explode(violations).alias("fault"))
        .where(F.col("fault").isNotNull())
        .groupBy("order_id", "fault")
        .agg(F.count("*").alias("row_count"))
    )


def reconcile_items_to_fact(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Reconcile row counts and sales value between the items and the fact table, per seller.

    Items without an order are dropped; duplicate order rows and multiple reviews add rows.
    """
    per_order = sum_per_order(
        select_order_measures(orders, copies=F.lit(1)),
        select_order_measures(reviews, reviews=F.lit(1)),
    )
    order_count = F.coalesce("copies", F.lit(0))
    fact_count = order_count * F.coalesce("reviews", F.lit(1))
    return (
        skew_join(items, per_order, "order_id", "left")
        .withColumn("value", to_money("price"))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("item_rows"),
            F.count_if(order_count == 0).alias("lost_rows"),
            total(order_count - 1, order_count > 0).alias("order_extra_rows"),
            total(fact_count - order_count).alias("review_extra_rows"),
            total(fact_count).alias("fact_rows"),
            sum_money(F.col("value")).alias("item_value"),
            sum_money(F.col("value") * fact_count).alias("fact_value"),
        )
    )


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose inconsistent status or timestamps make the on-time flag unreliable."""
    return find_rule_violations(InputTables(spark, data_dir).orders)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and value differences between each seller's items and fact rows."""
    raw = InputTables(spark, data_dir)
    return reconcile_items_to_fact(raw.orders, raw.items, raw.reviews)
