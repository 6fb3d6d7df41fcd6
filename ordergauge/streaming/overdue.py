"""Track overdue orders from the change feed.

A log keyed by order holds the latest changes, so an out-of-order event cannot overwrite a newer one.
Two more tables hold the open orders, partitioned by estimated delivery month, and the feed's
high-water mark (its latest commit time). An order becomes overdue as soon as the high-water mark
passes its estimated delivery date, without requiring a write for that order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.changes.merge import collect_distinct_months, upsert
from ordergauge.concurrency import run_concurrently
from ordergauge.functions.flags import is_delete, is_in_progress
from ordergauge.functions.times import date_of
from ordergauge.operators.frames import union_all
from ordergauge.schemas import ORDER_CHANGES
from ordergauge.sources.feeds import read_feed_stream
from ordergauge.sources.keyed_log import BucketedLog
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import InputTables, table_path
from ordergauge.streaming.runner import MicroBatch, run_available_now

OPEN_ORDERS_TABLE = "awaited_orders"
FEED_CLOCK_TABLE = "feed_clock"


def _get_latest_open_estimates(promises: DataFrame) -> DataFrame:
    """Return each order's latest delivery estimate, null if closed. Seed rows have no change ID."""
    latest = F.max(F.struct("change_id", "promised_at")).alias("latest")
    valid_rows = promises.dropna(subset="order_id")
    return valid_rows.groupBy("order_id").agg(latest).select("order_id", "latest.*")


_LATEST_CHANGES_LOG = BucketedLog(
    "deciding_changes", condense=_get_latest_open_estimates
)


def follow_open_orders(
    spark: SparkSession,
    changes_feed: str,
    raw_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Update the open orders and the high-water mark, seeding from the raw orders on the first run."""
    open_estimate = F.when(is_in_progress(), F.col("order_estimated_delivery_date"))
    feed = read_feed_stream(spark, changes_feed, ORDER_CHANGES, files_per_batch)
    promised_at = F.when(~is_delete(), open_estimate).alias("promised_at")
    estimates = feed.select(
        "order_id", "change_id", promised_at, F.col("changed_at").alias("now")
    )
    with publishing(spark, target_dir) as txn:
        if OPEN_ORDERS_TABLE not in txn:
            by_order = (
                InputTables(spark, raw_dir)
                .orders.where(is_in_progress())
                .groupBy("order_id")
            )
            open_orders = by_order.agg(
                F.min(open_estimate).alias("promised_at")
            ).dropna()
            open_orders = txn.append(
                OPEN_ORDERS_TABLE, open_orders, by_month="promised_at"
            )
            _LATEST_CHANGES_LOG.add(
                txn, open_orders.withColumn("change_id", F.lit(None).cast("long"))
            )
            txn.declare(FEED_CLOCK_TABLE, estimates.select("now").schema)
    return run_available_now(
        estimates, target_dir, OPEN_ORDERS_TABLE, _update_open_orders
    )


def _update_open_orders(batch: MicroBatch) -> None:
    txn = batch.draft
    incoming = batch.keep(_get_latest_open_estimates(batch.rows))
    existing = batch.keep(
        _get_latest_open_estimates(
            _LATEST_CHANGES_LOG.exchange(txn, incoming, incoming)
        )
    )
    open_orders = (
        _get_latest_open_estimates(existing.unionByName(incoming))
        .select("order_id", "promised_at")
        .dropna()
    )
    months = collect_distinct_months(
        union_all([existing, open_orders]).dropna(subset="promised_at"), "promised_at"
    )
    high_water_mark = (
        txn.read(FEED_CLOCK_TABLE)
        .union(batch.rows.select("now"))
        .agg(F.max("now").alias("now"))
    )
    run_concurrently(
        txn.spark,
        [
            lambda: upsert(
                txn, OPEN_ORDERS_TABLE, "order_id", incoming, open_orders, months
            ),
            lambda: txn.replace(FEED_CLOCK_TABLE, high_water_mark),
        ],
    )


def overdue_orders(live: Store) -> DataFrame:
    """Return open orders whose estimated delivery date is before the feed's latest commit time."""
    high_water_mark = live.read(FEED_CLOCK_TABLE).agg(F.max("now")).scalar()
    days_overdue = F.datediff(date_of(high_water_mark), date_of("promised_at"))
    overdue = live.read(OPEN_ORDERS_TABLE).where(F.col("promised_at") < high_water_mark)
    return overdue.select("order_id", "promised_at", days_overdue.alias("days_overdue"))


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending changes and return the overdue orders with their days overdue."""
    target_dir = new_scratch_path(spark, "live")
    follow_open_orders(
        spark, table_path(data_dir, "order_changes"), data_dir, target_dir
    )
    return overdue_orders(Store(spark, target_dir))
