"""Seller service performance over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.functions.flags import flag, is_delivered, arrived_by_estimate
from ordergauge.functions.rates import total, wide
from ordergauge.operators.frames import explode_rows
from ordergauge.operators.joins import skew_join
from ordergauge.operators.ordered import OrderedRows
from ordergauge.operators.tallies import (
    COUNT_COLUMNS,
    roll_up_counts,
    service_pcts,
    total_orders,
)
from ordergauge.sources.scratch import materialize
from ordergauge.sources.star import open_star
from ordergauge.sources.tables import InputTables


def compute_rolling_kpis(counts: DataFrame, trailing_days: int = 90) -> DataFrame:
    """Compute each seller's KPIs over the ``trailing_days`` ending on each day with a sale."""
    keys = ["seller_id", "order_date"]
    # Pre-aggregate so that even the largest seller's window partition has only one row per day.
    daily = roll_up_counts(counts.dropna(subset=keys), *keys).withColumn(
        "day", F.unix_date("order_date")
    )
    cumulative_window = Window.partitionBy("seller_id").orderBy("day")
    expired_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -trailing_days
    )
    # Subtract two cumulative sums: Spark recomputes a sliding frame for every row, but evaluates
    # an expanding frame incrementally.
    rolling_counts = daily.withColumns(
        {
            c: F.sum(c).over(cumulative_window)
            - F.coalesce(F.sum(c).over(expired_window), F.lit(0))
            for c in COUNT_COLUMNS
        }
    )
    return rolling_counts.select(*keys, total_orders(), *service_pcts())


def find_underperformance_streaks(counts: DataFrame, min_months: int = 3) -> DataFrame:
    """Find consecutive months in which a seller's perfect-order rate was below the marketplace's."""
    monthly = materialize(
        roll_up_counts(counts.dropna(subset="order_month"), "seller_id", "order_month")
    )
    market_totals = monthly.groupBy("order_month").agg(
        total("fact_rows").alias("market_rows"),
        total("perfect_rows").alias("market_perfect"),
    )
    # Cross-multiply to compare rates exactly. The broadcast totals have only one row per month.
    below_market = wide("perfect_rows") * wide("market_rows") < wide(
        "market_perfect"
    ) * wide("fact_rows")
    underperforming = (
        monthly.dropna(subset="seller_id")
        .join(F.broadcast(market_totals), "order_month")
        .where(below_market)
    )
    # Gaps and islands: month number minus row number is constant within a streak.
    month_number = F.year("order_month") * 12 + F.month("order_month")
    row_number = F.row_number().over(
        Window.partitionBy("seller_id").orderBy("order_month")
    )
    return (
        underperforming.withColumn("streak", month_number - row_number)
        .groupBy("seller_id", "streak")
        .agg(
            F.min("order_month").alias("first_month"),
            F.max("order_month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            total("fact_rows").alias("total_orders"),
            total("perfect_rows").alias("perfect_rows"),
        )
        .where(F.col("months") >= min_months)
        .drop("streak")
    )


def compute_history_as_of_purchase(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each order and seller, count that seller's deliveries strictly before the purchase.

    Running totals over a per-seller timeline of purchase and delivery events avoid a range join
    between purchases and deliveries.
    """
    order_sellers = items.select("order_id", "seller_id").dropna().distinct()
    purchase_event = {
        "at": F.col("order_purchase_timestamp"),
        "delivery": F.lit(0),
        "on_time": F.lit(0),
        "promise": F.lit(None).cast("timestamp_ntz"),
    }
    delivery_event = {
        "at": F.when(is_delivered(), F.col("order_delivered_customer_date")),
        "delivery": F.lit(1),
        "on_time": flag(arrived_by_estimate()),
        "promise": F.col("order_estimated_delivery_date"),
    }
    events = (
        orders.select("order_id", explode_rows([purchase_event, delivery_event]))
        .dropna(subset="at")
        .distinct()
    )
    # Purchases sort first on timestamp ties, so a simultaneous delivery is not counted as prior.
    timeline = OrderedRows.of(
        skew_join(events.drop("promise"), order_sellers, "order_id"),
        keys=["seller_id"],
        order=["at", "delivery", "order_id"],
    )
    running_totals = timeline.with_running_totals(
        prior_deliveries=F.col("delivery"), prior_on_time=F.col("on_time")
    )
    return running_totals.frame.where(F.col("delivery") == 0).select(
        "order_id",
        "seller_id",
        F.col("at").alias("order_purchase_timestamp"),
        "prior_deliveries",
        "prior_on_time",
    )


def seller_rolling_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's rolling 90-day KPIs for every day with a sale."""
    return compute_rolling_kpis(
        open_star(spark, data_dir).tallies("seller_id", "order_date")
    )


def seller_bad_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sellers who underperformed the marketplace for at least three consecutive months."""
    return find_underperformance_streaks(
        open_star(spark, data_dir).tallies("seller_id", "order_month")
    )


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seller's on-time delivery history as of each order's purchase time."""
    raw = InputTables(spark, data_dir)
    return compute_history_as_of_purchase(raw.orders, raw.items)
