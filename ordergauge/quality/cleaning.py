"""Measure how source data quality issues affect the overall KPIs. No stored table is modified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import (
    flag,
    is_on_time,
    is_satisfied,
    arrived_by_estimate,
    is_delivered_normalized,
)
from ordergauge.functions.rates import total
from ordergauge.operators.fact import get_latest_scores
from ordergauge.operators.frames import explode_rows
from ordergauge.operators.tallies import (
    select_order_measures,
    service_pcts,
    sum_per_order,
)
from ordergauge.sources.tables import InputTables

# Maps each step to its per-order count columns for order rows, on-time order rows, items,
# reviews and satisfied reviews. Steps are cumulative.
CLEANING_STEPS = {
    "as_loaded": ("orders", "on_time", "items", "reviews", "good"),
    "without_copies": (
        "orders_once",
        "on_time_once",
        "items_once",
        "reviews_once",
        "good_once",
    ),
    "status_respelt": (
        "orders_once",
        "respelt_once",
        "items_once",
        "reviews_once",
        "good_once",
    ),
    "latest_review": (
        "orders_once",
        "respelt_once",
        "items_once",
        "latest",
        "latest_good",
    ),
}


def compute_kpis_by_cleaning_step(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the fact row count and the three KPI percentages after each of ``CLEANING_STEPS``."""
    one, satisfied = F.lit(1), flag(is_satisfied())
    normalized_on_time = flag(is_delivered_normalized() & arrived_by_estimate())
    per_order = sum_per_order(
        _get_raw_and_deduplicated_measures(
            orders, orders=one, on_time=flag(is_on_time()), respelt=normalized_on_time
        ),
        _get_raw_and_deduplicated_measures(items, items=one),
        _get_raw_and_deduplicated_measures(reviews, reviews=one, good=satisfied),
        select_order_measures(
            get_latest_scores(reviews), latest=one, latest_good=satisfied
        ),
    )
    step_metrics = []
    for step_no, (step, count_columns) in enumerate(CLEANING_STEPS.items()):
        order_count, on_time_count, item_count, review_count, satisfied_count = map(
            F.col, count_columns
        )
        item_review_pairs = item_count * F.coalesce(review_count, one)
        satisfied_pairs = item_count * satisfied_count
        step_metrics.append(
            {
                "step_no": F.lit(step_no),
                "step": F.lit(step),
                "fact_rows": total(order_count * item_review_pairs),
                "on_time_rows": total(on_time_count * item_review_pairs),
                "satisfied_rows": total(order_count * satisfied_pairs),
                "perfect_rows": total(on_time_count * satisfied_pairs),
            }
        )
    return per_order.agg(explode_rows(step_metrics)).select(
        "step_no", "step", "fact_rows", *service_pcts()
    )


def _get_raw_and_deduplicated_measures(df: DataFrame, **measures: Column) -> DataFrame:
    """Return each measure including duplicate rows (``NAME``) and deduplicated (``NAME_once``)."""
    return select_order_measures(
        df.groupBy(*df.columns).count(),
        **{name: measure * F.col("count") for name, measure in measures.items()},
        **{f"{name}_once": measure for name, measure in measures.items()},
    )


def kpi_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall KPIs as loaded and after each cumulative cleaning step.

    The steps deduplicate rows, normalize statuses and drop superseded reviews.
    """
    raw = InputTables(spark, data_dir)
    return compute_kpis_by_cleaning_step(raw.orders, raw.items, raw.reviews)
