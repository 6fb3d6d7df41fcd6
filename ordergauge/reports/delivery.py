"""Fulfilment reports: failure causes, stage durations and the order backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.functions.flags import (
    CANCELED_STATUSES,
    DELIVERED,
    flag,
    is_satisfied,
    arrived_by_estimate,
)
from ordergauge.functions.rates import to_money, sum_money, total
from ordergauge.functions.times import (
    SECONDS_PER_HOUR,
    date_of,
    day_literal,
    month_of,
    seconds_between,
)
from ordergauge.operators.dimensions import CALENDAR, Calendar
from ordergauge.operators.frames import explode_rows, union_all
from ordergauge.operators.joins import skew_join
from ordergauge.operators.quantiles import exact_percentiles
from ordergauge.operators.tallies import select_order_measures, sum_per_order
from ordergauge.sources.tables import InputTables

# Start and end timestamp columns of each order stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def aggregate_failure_causes(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate imperfect fact rows and their sales value by month and first matching cause.

    Delivery failures take precedence over review failures.
    """
    delivery_failure = (
        F.when(~F.col("order_status").eqNullSafe(DELIVERED), "not_delivered")
        .when(arrived_by_estimate().isNull(), "missing_time")
        .when(~arrived_by_estimate(), "late")
    )
    per_order = sum_per_order(
        select_order_measures(items, units=F.lit(1), value=to_money("price")),
        select_order_measures(
            reviews,
            reviews=F.lit(1),
            good=flag(is_satisfied()),
            low=flag(~is_satisfied()),
        ),
    )
    per_order = per_order.where(F.col("units").isNotNull()).fillna(
        {"reviews": 1, "good": 0, "low": 0}
    )
    classified_orders = orders.select(
        "order_id",
        month_of("order_purchase_timestamp").alias("order_month"),
        delivery_failure.alias("fault"),
    )
    review_counts_by_cause = {
        None: F.col("good"),
        "low_score": F.col("low"),
        "no_score": F.col("reviews") - F.col("good") - F.col("low"),
    }
    causes = explode_rows(
        {"cause": F.coalesce("fault", F.lit(cause)), "times": review_count}
        for cause, review_count in review_counts_by_cause.items()
    )
    return (
        skew_join(classified_orders, per_order, "order_id")
        .select("order_month", "units", "value", causes)
        .where(F.col("cause").isNotNull() & (F.col("times") > 0))
        .groupBy("order_month", "cause")
        .agg(
            total(F.col("units") * F.col("times")).alias("fact_rows"),
            sum_money(F.col("value") * F.col("times")).alias("sales_value"),
        )
    )


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute each stage's monthly mean, exact median and exact p90 duration, in hours."""
    durations = orders.select(
        month_of("order_purchase_timestamp").alias("order_month"),
        explode_rows(
            {"stage": F.lit(stage), "seconds": seconds_between(start, end)}
            for stage, (start, end) in STAGES.items()
        ),
    ).where(F.col("seconds") >= 0)
    keys = ["order_month", "stage"]
    summary = exact_percentiles(
        durations, keys, "seconds", {"p50": 50, "p90": 90}, bin_width=600
    )
    hour_columns = [
        (F.col(name).cast("double") / SECONDS_PER_HOUR).alias(f"{name}_hours")
        for name in ("mean", "p50", "p90")
    ]
    return summary.select(*keys, F.col("count").alias("durations"), *hour_columns)


def compute_daily_backlog(
    orders: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count open and overdue order rows at the end of each calendar day.

    Each order contributes +1 when it opens or becomes overdue and -1 on delivery. A running sum
    of these deltas avoids exploding orders into one row per day.
    """
    status = F.col("order_status")
    purchase_date = date_of("order_purchase_timestamp")
    eligible_orders = orders.where(
        purchase_date.isNotNull() & (status.isNull() | ~status.isin(*CANCELED_STATUSES))
    )
    open_date = F.greatest(purchase_date, day_literal(calendar.first))
    estimated_date = date_of("order_estimated_delivery_date")
    overdue_date = F.when(
        estimated_date.isNotNull(), F.greatest(open_date, F.date_add(estimated_date, 1))
    )
    deltas = eligible_orders.select(
        explode_rows([*_steps("open", open_date), *_steps("overdue", overdue_date)])
    )

    days = calendar.rows(orders.sparkSession).select("date_key")
    daily_deltas = (
        union_all([deltas.where(calendar.covers("date_key")), days])
        .groupBy("date_key")
        .agg(
            *[
                total("step", F.col("kind") == kind).alias(kind)
                for kind in ("open", "overdue")
            ]
        )
    )
    # The window is unpartitioned, but its input is only one row per calendar day.
    running_window = Window.orderBy("date_key")
    return daily_deltas.select(
        "date_key",
        F.sum("open").over(running_window).alias("open_orders"),
        F.sum("overdue").over(running_window).alias("overdue_orders"),
    )


def _steps(kind: str, start_date: Column) -> list[dict[str, Column]]:
    """Build backlog deltas: +1 on ``start_date`` and -1 on the delivery date.

    Both dates are null if ``start_date`` is null or the order was delivered on or before it.
    """
    delivery_date = date_of("order_delivered_customer_date")
    enters_backlog = start_date.isNotNull() & (
        delivery_date.isNull() | (delivery_date > start_date)
    )
    return [
        {
            "kind": F.lit(kind),
            "date_key": F.when(enters_backlog, day),
            "step": F.lit(delta),
        }
        for day, delta in ((start_date, 1), (delivery_date, -1))
    ]


def imperfect_order_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imperfect fact rows and the affected revenue by month and failure cause."""
    raw = InputTables(spark, data_dir)
    return aggregate_failure_causes(raw.orders, raw.items, raw.reviews)


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly payment approval, seller handover, carrier transit and total durations."""
    return compute_stage_durations(InputTables(spark, data_dir).orders)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of open and overdue orders for each day."""
    return compute_daily_backlog(InputTables(spark, data_dir).orders)
