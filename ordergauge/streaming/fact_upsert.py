"""Keep the fact table equal to a full rebuild under updates, deletes and late-arriving rows.

Incoming records are appended to log tables alongside the fact table; the raw tables are only read.
The orders affected by a micro-batch are then recomputed from both, so the result is independent of
arrival order and batch boundaries. Their old and new rows determine which monthly partitions to
rewrite, so no other job may modify the fact table or the raw orders between batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordergauge.changes.merge import (
    apply_changes,
    latest_changes,
    collect_distinct_months,
    upsert,
)
from ordergauge.concurrency import run_concurrently
from ordergauge.operators.fact import (
    DATE_VIEW_COLUMNS,
    FACT_TABLE,
    fact_rows,
    filter_by_order_ids,
    select_review_scores,
)
from ordergauge.operators.frames import union_all
from ordergauge.operators.joins import get_distinct_keys
from ordergauge.plans.star import ensure_fact
from ordergauge.schemas import INPUT_SCHEMAS
from ordergauge.sources.feeds import read_feed_stream
from ordergauge.sources.keyed_log import BucketedLog
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.store import Months, Store
from ordergauge.sources.tables import InputTables, table_path
from ordergauge.streaming.runner import MicroBatch, union_feeds, run_available_now

CHANGES, ITEMS, REVIEWS = FEEDS = (
    "order_changes",
    "late_order_items",
    "late_order_reviews",
)

_APPLIED_LOGS = {
    CHANGES: BucketedLog(f"applied_{CHANGES}", condense=latest_changes),
    ITEMS: BucketedLog(f"applied_{ITEMS}"),
    REVIEWS: BucketedLog(f"applied_{REVIEWS}"),
}


def upsert_fact(
    spark: SparkSession,
    changes_feed: str,
    items_feed: str,
    reviews_feed: str,
    raw_dir: str,
    analytics_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Apply new records from the three feeds, building the fact table first if it is missing."""
    ensure_fact(spark, raw_dir, analytics_dir)
    paths = {CHANGES: changes_feed, ITEMS: items_feed, REVIEWS: reviews_feed}
    streams = {
        name: read_feed_stream(spark, path, INPUT_SCHEMAS[name], files_per_batch)
        for name, path in paths.items()
    }
    return run_available_now(
        union_feeds(streams),
        analytics_dir,
        "fact_upsert",
        partial(_upsert_affected_orders, raw_dir),
    )


def _upsert_affected_orders(raw_dir: str, batch: MicroBatch) -> None:
    txn = batch.draft
    materializer = batch.keep
    raw = InputTables(batch.draft.spark, raw_dir)
    affected_ids = materializer(get_distinct_keys(batch.rows, "order_id"))
    incoming = {name: batch.feed(name, INPUT_SCHEMAS[name]) for name in FEEDS}

    def resolve_orders_and_months() -> tuple[DataFrame, Months]:
        # Keep deletes as tombstones so an out-of-order insert cannot restore a deleted order.
        previous_changes = _APPLIED_LOGS[CHANGES].exchange(
            txn, latest_changes(incoming[CHANGES]), affected_ids
        )
        raw_orders = materializer(filter_by_order_ids(affected_ids, raw.orders))
        new_orders = materializer(
            apply_changes(raw_orders, previous_changes.unionByName(incoming[CHANGES]))
        )
        old_orders = apply_changes(raw_orders, previous_changes)
        return new_orders, collect_distinct_months(
            old_orders.unionByName(new_orders), "order_purchase_timestamp"
        )

    def union_late_rows(feed: str, raw_df: DataFrame) -> DataFrame:
        previous_late_rows = _APPLIED_LOGS[feed].exchange(
            txn, incoming[feed], affected_ids
        )
        return union_all(
            [
                filter_by_order_ids(affected_ids, raw_df),
                previous_late_rows,
                incoming[feed],
            ]
        )

    jobs = [
        resolve_orders_and_months,
        lambda: materializer(union_late_rows(ITEMS, raw.items)),
        lambda: materializer(
            select_review_scores(union_late_rows(REVIEWS, raw.reviews))
        ),
    ]
    (orders, months), items, scores = run_concurrently(txn.spark, jobs)
    upsert(
        txn,
        FACT_TABLE,
        "order_id",
        affected_ids,
        fact_rows(orders, items, scores),
        months,
    )


def fact_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, upsert pending changes, items and reviews, and return the result."""
    analytics_dir = new_scratch_path(spark, "analytics")
    upsert_fact(
        spark, *[table_path(data_dir, name) for name in FEEDS], data_dir, analytics_dir
    )
    return Store(spark, analytics_dir).read(FACT_TABLE).select(*DATE_VIEW_COLUMNS)
