"""Tables maintained incrementally from the review feeds.

Reviews can arrive months late and none may be dropped, which rules out a watermark. Spark's
stream-stream outer join requires one, and would also delay the latest unreviewed deliveries.
Events are therefore stored in tables keyed by order, and each micro-batch recomputes the affected
orders, touching only the month partitions that hold their old or new rows.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.changes.merge import collect_distinct_months, upsert
from ordergauge.functions.flags import flag, is_satisfied
from ordergauge.functions.times import date_of, start_of_day
from ordergauge.operators.frames import union_all
from ordergauge.operators.joins import get_distinct_keys, anti_join, skew_join
from ordergauge.schemas import LATE_ORDER_REVIEWS, ORDER_CHANGES, ORDER_REVIEWS
from ordergauge.sources.feeds import read_feed_stream
from ordergauge.sources.keyed_log import BucketedLog
from ordergauge.sources.scratch import Materializer, materialize, new_scratch_path
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import table_path
from ordergauge.streaming.live_counts import extract_delivery_events
from ordergauge.streaming.runner import MicroBatch, union_feeds, run_available_now

DELIVERY_REVIEWS_TABLE = "delivery_reviews"
CURRENT_REVIEWS_TABLE = "current_reviews"

MATCH_WINDOW_DAYS = 7

_SEEN_EVENTS_LOG = BucketedLog("seen_deliveries_and_reviews")
_REVIEW_VERSIONS_LOG = BucketedLog("review_versions", condense=lambda df: df.distinct())
_REVIEW_DATE_COLUMN = "review_creation_date"
_PRECEDENCE_COLUMNS = (_REVIEW_DATE_COLUMN, "loaded_at", "review_score")


def match_reviews(
    deliveries: DataFrame,
    reviews: DataFrame,
    window_days: int = MATCH_WINDOW_DAYS,
    keep: Materializer = materialize,
) -> DataFrame:
    """Left join each delivery to its order's reviews from the delivery date to ``window_days`` later.

    Most reviews are timestamped at midnight, so the window includes the whole delivery date. The
    join key includes a time bucket, so each delivery is compared only with reviews close in time.
    """

    def time_bucket(column: str, lookback_days: int = 0) -> Column:
        return F.floor((F.unix_date(date_of(column)) - lookback_days) / window_days)

    review_buckets = F.sequence(
        time_bucket(_REVIEW_DATE_COLUMN, window_days), time_bucket(_REVIEW_DATE_COLUMN)
    )
    window_end = F.col("delivered_at") + F.expr(f"INTERVAL {window_days * 24} HOURS")
    candidates = skew_join(
        deliveries.withColumn("stretch", time_bucket("delivered_at")),
        reviews.withColumn("stretch", F.explode(review_buckets)),
        ["order_id", "stretch"],
    )
    in_window = F.col(_REVIEW_DATE_COLUMN).between(
        start_of_day("delivered_at"), window_end
    )
    matched = keep(candidates.where(in_window).drop("stretch"))
    unreviewed = anti_join(
        deliveries, get_distinct_keys(matched, "change_id"), "change_id"
    )
    return union_all([unreviewed, matched])


def follow_delivery_reviews(
    spark: SparkSession,
    changes_feed: str,
    reviews_feed: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Maintain delivery-review matches. Unreviewed deliveries appear immediately and are updated later."""
    changes = read_feed_stream(spark, changes_feed, ORDER_CHANGES, files_per_batch)
    deliveries = extract_delivery_events(changes).select(
        "change_id",
        "order_id",
        F.col("order_delivered_customer_date").alias("delivered_at"),
    )
    reviews = (
        read_feed_stream(spark, reviews_feed, ORDER_REVIEWS, files_per_batch)
        .select("order_id", "review_id", "review_score", _REVIEW_DATE_COLUMN)
        .dropna(subset=["order_id", _REVIEW_DATE_COLUMN])
    )
    with publishing(spark, target_dir) as txn:
        txn.declare(
            DELIVERY_REVIEWS_TABLE,
            union_all([deliveries, reviews]).schema,
            by_month="delivered_at",
        )

    def process_batch(batch: MicroBatch) -> None:
        txn = batch.draft
        order_ids = batch.keep(get_distinct_keys(batch.rows, "order_id"))
        _SEEN_EVENTS_LOG.add(txn, batch.rows)
        history = replace(
            batch, rows=batch.keep(_SEEN_EVENTS_LOG.rows_of(txn, order_ids))
        )
        delivered = history.feed("deliveries", deliveries.schema)
        matches = match_reviews(
            delivered, history.feed("reviews", reviews.schema), keep=batch.keep
        )
        upsert(
            txn,
            DELIVERY_REVIEWS_TABLE,
            "order_id",
            order_ids,
            matches,
            collect_distinct_months(delivered, "delivered_at"),
        )

    events = union_feeds({"deliveries": deliveries, "reviews": reviews})
    return run_available_now(events, target_dir, DELIVERY_REVIEWS_TABLE, process_batch)


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per order, breaking ties by latest load time, then highest score."""
    latest = reviews.groupBy("order_id").agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("newest"),
        F.count_distinct("review_id").alias("distinct_reviews"),
    )
    return latest.select("order_id", "newest.*", "distinct_reviews").select(
        "order_id",
        "review_score",
        _REVIEW_DATE_COLUMN,
        flag(is_satisfied()).alias("satisfied_flag"),
        "distinct_reviews",
    )


def follow_current_reviews(
    spark: SparkSession,
    reviews_feed: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Maintain the latest review per order. Duplicates and older late arrivals never overwrite it."""
    versions = (
        read_feed_stream(spark, reviews_feed, LATE_ORDER_REVIEWS, files_per_batch)
        .select("order_id", "review_id", *_PRECEDENCE_COLUMNS)
        .dropna(subset="order_id")
    )
    with publishing(spark, target_dir) as txn:
        txn.declare(
            CURRENT_REVIEWS_TABLE,
            current_reviews(versions).schema,
            by_month=_REVIEW_DATE_COLUMN,
        )

    def process_batch(batch: MicroBatch) -> None:
        txn = batch.draft
        order_ids = get_distinct_keys(batch.rows, "order_id")
        existing = batch.keep(
            _REVIEW_VERSIONS_LOG.exchange(txn, batch.rows.distinct(), order_ids)
        )
        latest = batch.keep(current_reviews(existing.unionByName(batch.rows)))
        months = collect_distinct_months(
            current_reviews(existing).unionByName(latest), _REVIEW_DATE_COLUMN
        )
        upsert(txn, CURRENT_REVIEWS_TABLE, "order_id", latest, latest, months)

    return run_available_now(versions, target_dir, CURRENT_REVIEWS_TABLE, process_batch)


def stream_delivery_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery event with its first week of reviews, or nulls if there are none."""
    target_dir = new_scratch_path(spark, "live")
    feed_paths = table_path(data_dir, "order_changes"), table_path(
        data_dir, "raw_order_reviews"
    )
    follow_delivery_reviews(spark, *feed_paths, target_dir)
    return Store(spark, target_dir).read(DELIVERY_REVIEWS_TABLE)


def stream_current_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order in the feed of late and edited reviews."""
    target_dir = new_scratch_path(spark, "live")
    follow_current_reviews(
        spark, table_path(data_dir, "late_order_reviews"), target_dir
    )
    return Store(spark, target_dir).read(CURRENT_REVIEWS_TABLE)
