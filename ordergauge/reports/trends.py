"""Service KPI trends. Rows with a purchase date outside the calendar dimension are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordergauge.functions.rates import percent
from ordergauge.operators.tallies import (
    COUNT_COLUMNS,
    perfect_pct,
    roll_up_counts,
    service_pcts,
    total_orders,
)
from ordergauge.sources.star import open_star


def _aggregate_by_day(counts: DataFrame) -> DataFrame:
    return roll_up_counts(counts, F.col("order_date").alias("date_key"))


def aggregate_by_calendar(
    counts: DataFrame, dates: DataFrame, *attributes: str
) -> DataFrame:
    """Aggregate counts by the given calendar attributes of the purchase date."""
    # Safe to broadcast: the calendar has a fixed size regardless of data volume.
    return roll_up_counts(
        _aggregate_by_day(counts).join(F.broadcast(dates), "date_key"), *attributes
    )


def compute_kpis_by_calendar(
    counts: DataFrame, dates: DataFrame, *attributes: str
) -> DataFrame:
    """Compute volume and service KPIs grouped by the given calendar attributes."""
    grouped = aggregate_by_calendar(counts, dates, *attributes)
    return grouped.select(*attributes, total_orders(), *service_pcts())


def compute_daily_trend(
    counts: DataFrame, dates: DataFrame, trailing_days: int = 28
) -> DataFrame:
    """Compute the daily and trailing-window perfect-order rates for every calendar day."""
    daily = dates.join(_aggregate_by_day(counts), "date_key", "left").fillna(
        0, list(COUNT_COLUMNS)
    )
    # This window is unpartitioned, but its input has only one row per calendar day.
    trailing_window = Window.orderBy("date_key").rowsBetween(
        1 - trailing_days, Window.currentRow
    )
    trailing_rows = F.sum("fact_rows").over(trailing_window)
    trailing_perfect = F.sum("perfect_rows").over(trailing_window)
    return daily.withColumns(
        {"rows": trailing_rows, "perfect": trailing_perfect}
    ).select(
        "date_key",
        total_orders(),
        perfect_pct(),
        F.col("rows").alias(f"total_orders_{trailing_days}d"),
        percent("perfect", "rows").alias(f"perfect_order_pct_{trailing_days}d"),
    )


def kpi_trend_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly service KPIs in chronological order."""
    star = open_star(spark, data_dir)
    monthly = compute_kpis_by_calendar(
        star.tallies("order_date"), star.dates(), "year", "month"
    )
    return monthly.orderBy("year", "month")


def kpi_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service KPIs by purchase day of week, to compare weekend and weekday orders."""
    star = open_star(spark, data_dir)
    return compute_kpis_by_calendar(
        star.tallies("order_date"), star.dates(), "day_of_week"
    )


def kpi_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and rolling 28-day perfect-order rates, including days with no orders."""
    star = open_star(spark, data_dir)
    return compute_daily_trend(star.tallies("order_date"), star.dates())
