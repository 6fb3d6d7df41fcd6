"""Approximate reports that use sketches and sampling to cut cost for a small, known error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import has_delivery_timestamps
from ordergauge.functions.times import days_between
from ordergauge.operators.dimensions import CUSTOMER
from ordergauge.operators.frames import alias_columns, union_all
from ordergauge.operators.joins import skew_join
from ordergauge.operators.tallies import imperfect_rows, aggregate_raw_counts
from ordergauge.reports.buyers import BUYER_KEY, join_buyers
from ordergauge.sources.scratch import materialize
from ordergauge.sources.star import DerivedStar, open_star
from ordergauge.sources.tables import InputTables

# A theta sketch with 2^15 entries is exact up to that many buyers and has a standard error of
# 0.55% above that. Its estimate is unaffected by row order or duplicates.
_LOG_SKETCH_ENTRIES = 15

# A KLL sketch of this size has a normalized rank error below 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192

# The product cutoff is the midpoint between the share that must be reported and half that share.
MIN_FAILURE_SHARE = 0.002
_CUTOFF_RATIO = 0.75

_TASKS_PER_MERGE = 256
_SAMPLE_BUCKETS = 1_000_000


def _build_partial_sketches(
    rows: DataFrame, keys: Sequence[str], **sketches: Column
) -> DataFrame:
    """Build partial sketches per group and batch of tasks, for the caller to merge.

    A single-stage merge could send sketches from a hundred thousand tasks to one reducer.
    """
    batched = rows.withColumn(
        "merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    return batched.groupBy(*keys, "merge").agg(*alias_columns(sketches))


def affected_buyers(counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct buyers, and those with an imperfect row, per month.

    The row with a null month holds the overall estimates.
    """
    by_customer_month = counts.where(F.col("order_month").isNotNull()).groupBy(
        "customer_id", "order_month"
    )
    buyer_months = join_buyers(
        by_customer_month.agg(F.bool_or(imperfect_rows() > 0).alias("affected")),
        customers,
    )
    buyer_hash = F.xxhash64(BUYER_KEY)
    sketch_inputs = {
        "buyers": buyer_hash,
        "affected_buyers": F.when(F.col("affected"), buyer_hash),
    }
    sketches = {
        name: F.theta_sketch_agg(column, _LOG_SKETCH_ENTRIES)
        for name, column in sketch_inputs.items()
    }
    union_aggs = alias_columns(
        {name: F.theta_union_agg(name, _LOG_SKETCH_ENTRIES) for name in sketch_inputs}
    )
    monthly = (
        _build_partial_sketches(buyer_months, ["order_month"], **sketches)
        .groupBy("order_month")
        .agg(*union_aggs)
    )
    # Merge the monthly sketches for the overall row to avoid a second scan of the buyers.
    estimates = alias_columns(
        {name: F.theta_sketch_estimate(name) for name in sketch_inputs}
    )
    return union_all([monthly, monthly.agg(*union_aggs)]).select(
        "order_month", *estimates
    )


def estimate_delay_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of days past the estimated delivery date, per customer state."""
    delay = days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    delays = orders.where(has_delivery_timestamps()).select(
        "customer_id", delay.alias("delay")
    )
    partial_sketches = _build_partial_sketches(
        skew_join(delays, customers, "customer_id"),
        ["customer_state"],
        sketch=F.kll_sketch_agg_double("delay", _QUANTILE_SKETCH_SIZE),
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = {
        f"p{percentile}_days": F.kll_sketch_get_quantile_double(
            merged_sketch, F.lit(percentile / 100)
        )
        for percentile in (50, 90, 99)
    }
    delivery_count = F.kll_sketch_get_n_double(merged_sketch).alias("deliveries")
    return partial_sketches.groupBy("customer_state").agg(
        delivery_count, *alias_columns(quantiles)
    )


def find_failing_products(
    counts: DataFrame, min_share: float = MIN_FAILURE_SHARE
) -> DataFrame:
    """Return all products with at least ``min_share`` of imperfect rows, and none below half that.

    The counts are exact. A sketch would need individual fact rows, which costs more than
    summing the pre-aggregated counts.
    """
    failures = counts.where((imperfect_rows() > 0) & F.col("product_id").isNotNull())
    product_failures = materialize(
        failures.groupBy("product_id").agg(
            F.sum(imperfect_rows()).alias("imperfect_rows")
        )
    )
    total_failures = product_failures.agg(F.sum("imperfect_rows")).scalar()
    return product_failures.where(
        F.col("imperfect_rows") >= _CUTOFF_RATIO * min_share * total_failures
    )


def estimate_headline_kpis(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """Estimate the headline KPIs from a sample of complete orders.

    Sampling on a hash of the order id filters each table at scan time, before any shuffle,
    and makes the sample deterministic across runs.
    """
    in_sample = F.pmod(F.xxhash64("order_id"), _SAMPLE_BUCKETS) < round(
        fraction * _SAMPLE_BUCKETS
    )
    counts = aggregate_raw_counts(
        orders.where(in_sample), items.where(in_sample), reviews.where(in_sample)
    )
    numerators = {
        "on_time_delivery_pct": "on_time_rows",
        "satisfaction_pct": "satisfied_rows",
        "perfect_order_pct": "perfect_rows",
    }
    return counts.agg(
        F.count("*").alias("sampled_orders"),
        *[
            (100.0 * F.sum(column) / F.sum("fact_rows")).alias(name)
            for name, column in numerators.items()
        ],
    )


def approx_affected_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of buyers with an imperfect order, per month and overall."""
    raw = InputTables(spark, data_dir)
    return affected_buyers(
        DerivedStar(raw).tallies("customer_id", "order_month"), raw.customers
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate median and tail delivery delays per customer state."""
    raw = InputTables(spark, data_dir)
    return estimate_delay_quantiles(raw.orders, CUSTOMER.rows(raw.customers))


def approx_failing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heavy-hitter products by share of all imperfect rows."""
    return find_failing_products(open_star(spark, data_dir).tallies("product_id"))


def approx_kpi_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headline KPIs estimated from a 10% sample of orders."""
    raw = InputTables(spark, data_dir)
    return estimate_headline_kpis(raw.orders, raw.items, raw.reviews)
