"""Backfill the monthly fact partitions affected by late-arriving items and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.changes.merge import collect_distinct_months, upsert
from ordergauge.functions.rates import total
from ordergauge.functions.times import day_literal
from ordergauge.operators.fact import (
    FACT_TABLE,
    fact_rows,
    filter_by_order_ids,
    select_review_scores,
)
from ordergauge.operators.frames import create_single_row_df, union_all
from ordergauge.operators.joins import get_distinct_keys
from ordergauge.operators.tallies import fact_to_counts
from ordergauge.plans.star import ensure_fact
from ordergauge.sources.scratch import new_scratch_path, workspace
from ordergauge.sources.store import Months, Store, publishing
from ordergauge.sources.tables import InputTables


def backfill_months(
    spark: SparkSession,
    raw_dir: str,
    analytics_dir: str,
    late_items: DataFrame,
    late_reviews: DataFrame,
) -> DataFrame:
    """Rewrite the months affected by late-arriving rows and return their before and after counts.

    Affected orders are rebuilt from the raw tables plus all late rows so far, rather than patched,
    so the backfill is idempotent. Other partitions are neither read nor written.
    """
    raw = InputTables(spark, raw_dir)
    before = ensure_fact(spark, raw_dir, analytics_dir)
    with workspace(spark) as materializer, publishing(spark, analytics_dir) as txn:
        order_ids = materializer(
            get_distinct_keys(union_all([late_items, late_reviews]), "order_id")
        )
        orders = materializer(filter_by_order_ids(order_ids, raw.orders))
        rebuilt_facts = fact_rows(
            orders,
            materializer(filter_by_order_ids(order_ids, raw.items, late_items)),
            materializer(
                select_review_scores(
                    filter_by_order_ids(order_ids, raw.reviews, late_reviews)
                )
            ),
        )
        months = collect_distinct_months(orders, "order_purchase_timestamp")
        upsert(txn, FACT_TABLE, "order_id", order_ids, rebuilt_facts, months)
    return compare_monthly_counts(before, Store(spark, analytics_dir), months)


def compare_monthly_counts(before: Store, after: Store, months: Months) -> DataFrame:
    """Compare fact row and perfect row counts for the given months across two table snapshots."""
    month_array = F.array(*[day_literal(month) for month in months]).cast("array<date>")
    snapshots = {"before": before, "after": after}
    snapshot_counts = [
        fact_to_counts(store.read(FACT_TABLE, months)).withColumn("state", F.lit(state))
        for state, store in snapshots.items()
    ]
    agg_exprs = [
        total(count_col, F.col("state") == state).alias(f"{name}_{state}")
        for name, count_col in (("rows", "fact_rows"), ("perfect", "perfect_rows"))
        for state in snapshots
    ]
    month_spine = create_single_row_df(before.spark, order_month=F.explode(month_array))
    return (
        union_all([month_spine, *snapshot_counts])
        .groupBy("order_month")
        .agg(*agg_exprs)
    )


def fact_backfill_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, backfill late rows and return monthly counts before and after."""
    raw = InputTables(spark, data_dir)
    late_rows = raw.table("late_order_items"), raw.table("late_order_reviews")
    return backfill_months(
        spark, data_dir, new_scratch_path(spark, "analytics"), *late_rows
    )
