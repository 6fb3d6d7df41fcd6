"""Streaming aggregates over the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.changes.merge import collect_distinct_months, upsert
from ordergauge.functions.flags import is_delete, is_delivered, arrived_by_estimate
from ordergauge.functions.rates import total
from ordergauge.functions.times import date_of, start_of_day
from ordergauge.operators.dimensions import SELLER
from ordergauge.operators.frames import union_all
from ordergauge.operators.joins import find_new_rows
from ordergauge.operators.tallies import roll_up_counts, aggregate_raw_counts
from ordergauge.reports.kpi import aggregate_by_attribute
from ordergauge.schemas import ORDER_CHANGES
from ordergauge.sources.feeds import read_feed_stream
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.star import DerivedStar
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import InputTables, table_path
from ordergauge.streaming.fact_append import read_items_and_reviews
from ordergauge.streaming.runner import MicroBatch, run_available_now

STATE_COUNTS_TABLE = "seller_state_counts"
DAILY_DELIVERIES_TABLE = "daily_deliveries"
SEEN_DELIVERIES_TABLE = "seen_deliveries"
HOURLY_CHANGES_TABLE = "hourly_changes"

_DELIVERY_TIME_COLUMN = "order_delivered_customer_date"


def extract_delivery_events(changes: DataFrame) -> DataFrame:
    """Return inserts of delivered orders that have a non-null order ID and delivery timestamp."""
    return changes.where(~is_delete() & is_delivered()).dropna(
        subset=["order_id", _DELIVERY_TIME_COLUMN]
    )


def follow_seller_states(
    spark: SparkSession,
    changes_feed: str,
    raw_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Maintain counts per seller state, seeded from the raw orders and updated with signed deltas.

    A delete event contains the deleted row, so it can be subtracted without per-order state.
    The counts are exact as long as an order's items and reviews do not change once counted.
    """
    with publishing(spark, target_dir) as txn:
        if STATE_COUNTS_TABLE not in txn:
            raw = InputTables(spark, raw_dir)
            txn.create(
                STATE_COUNTS_TABLE,
                _aggregate_by_state(DerivedStar(raw).tallies("seller_id"), raw),
            )

    def process_batch(batch: MicroBatch) -> None:
        raw = InputTables(spark, raw_dir)
        sign = F.when(is_delete(), -1).otherwise(1)
        deltas = aggregate_raw_counts(
            batch.rows, *read_items_and_reviews(batch.rows, raw), ["seller_id"], sign
        )
        counts = union_all(
            [batch.draft.read(STATE_COUNTS_TABLE), _aggregate_by_state(deltas, raw)]
        )
        batch.draft.replace(STATE_COUNTS_TABLE, roll_up_counts(counts, "seller_state"))

    feed = read_feed_stream(spark, changes_feed, ORDER_CHANGES, files_per_batch)
    return run_available_now(feed, target_dir, STATE_COUNTS_TABLE, process_batch)


def seller_state_counts(live: Store) -> DataFrame:
    """Return the current counts per seller state, excluding states with a net row count of zero."""
    counts = live.read(STATE_COUNTS_TABLE).where(F.col("fact_rows") != 0)
    return counts.withColumnRenamed("fact_rows", "total_orders")


def _aggregate_by_state(seller_counts: DataFrame, raw: InputTables) -> DataFrame:
    return aggregate_by_attribute(
        seller_counts, SELLER.rows(raw.sellers), "seller_id", "seller_state"
    )


def follow_deliveries(
    spark: SparkSession,
    changes_feed: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Deduplicate delivery events and count them by delivery date.

    Duplicates can arrive arbitrarily late, so a watermark cannot expire seen events. They are stored
    in a month-partitioned table instead of streaming state, and each batch reads only its own months.
    """
    feed = read_feed_stream(spark, changes_feed, ORDER_CHANGES, files_per_batch)
    dedup_keys = "order_id", _DELIVERY_TIME_COLUMN, "order_estimated_delivery_date"
    deliveries = extract_delivery_events(feed).select(*dedup_keys)
    with publishing(spark, target_dir) as txn:
        txn.declare(
            SEEN_DELIVERIES_TABLE, deliveries.schema, by_month=_DELIVERY_TIME_COLUMN
        )
        txn.declare(DAILY_DELIVERIES_TABLE, _aggregate_by_day(deliveries).schema)

    def process_batch(batch: MicroBatch) -> None:
        txn = batch.draft
        seen_rows = txn.read(
            SEEN_DELIVERIES_TABLE,
            collect_distinct_months(batch.rows, _DELIVERY_TIME_COLUMN),
        )
        new_rows = txn.append(
            SEEN_DELIVERIES_TABLE, find_new_rows(batch.rows, seen_rows)
        )
        by_date = union_all(
            [txn.read(DAILY_DELIVERIES_TABLE), _aggregate_by_day(new_rows)]
        ).groupBy("delivery_date")
        sums = [
            total(column).alias(column)
            for column in ("deliveries", "on_time_deliveries")
        ]
        txn.replace(DAILY_DELIVERIES_TABLE, by_date.agg(*sums))

    return run_available_now(
        deliveries, target_dir, DAILY_DELIVERIES_TABLE, process_batch
    )


def _aggregate_by_day(deliveries: DataFrame) -> DataFrame:
    by_date = deliveries.groupBy(date_of(_DELIVERY_TIME_COLUMN).alias("delivery_date"))
    on_time_count = F.count_if(arrived_by_estimate())
    return by_date.agg(
        F.count("*").alias("deliveries"), on_time_count.alias("on_time_deliveries")
    )


def follow_feed_volume(
    spark: SparkSession,
    changes_feed: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Count order inserts, updates and deletes by commit hour, keeping one state row per hour."""
    feed = read_feed_stream(spark, changes_feed, ORDER_CHANGES, files_per_batch)
    commit_hour = start_of_day("changed_at") + F.make_dt_interval(
        hours=F.hour("changed_at")
    )
    is_update = F.col("is_update")
    hourly_counts = feed.groupBy(commit_hour.alias("commit_hour")).agg(
        F.count_if(~is_update & ~is_delete()).alias("inserts"),
        F.count_if(is_update & ~is_delete()).alias("updates"),
        F.count_if(~is_update & is_delete()).alias("deletes"),
        F.max("change_id").alias("last_change_id"),
    )
    with publishing(spark, target_dir) as txn:
        txn.declare(HOURLY_CHANGES_TABLE, hourly_counts.schema)

    def process_batch(batch: MicroBatch) -> None:
        upsert(batch.draft, HOURLY_CHANGES_TABLE, "commit_hour", batch.rows, batch.rows)

    return run_available_now(
        hourly_counts, target_dir, HOURLY_CHANGES_TABLE, process_batch
    )


def stream_kpi_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending changes and return the service KPI counts per seller state."""
    target_dir = new_scratch_path(spark, "live")
    follow_seller_states(
        spark, table_path(data_dir, "order_changes"), data_dir, target_dir
    )
    return seller_state_counts(Store(spark, target_dir))


def stream_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total and on-time delivery counts from the change feed."""
    target_dir = new_scratch_path(spark, "live")
    follow_deliveries(spark, table_path(data_dir, "order_changes"), target_dir)
    return Store(spark, target_dir).read(DAILY_DELIVERIES_TABLE)


def stream_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly change counts. Gaps indicate an outage; delete spikes indicate a bad export."""
    target_dir = new_scratch_path(spark, "live")
    follow_feed_volume(spark, table_path(data_dir, "order_changes"), target_dir)
    return Store(spark, target_dir).read(HOURLY_CHANGES_TABLE)
