"""Build the fact table: one row per order, item and review, with the three service flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergauge.functions.flags import flag, is_on_time, is_satisfied
from ordergauge.functions.times import date_of
from ordergauge.operators.frames import union_all
from ordergauge.operators.hot_keys import CELL, DEALT_SIDE, HotKeys
from ordergauge.operators.joins import semi_join, skew_join

FACT_TABLE = "fact_orders"

_KEY_COLUMNS = ("order_id", "customer_id", "product_id", "seller_id")
_STATUS_COLUMNS = (
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)
_DATE_COLUMNS = ("order_date", "delivered_date", "estimated_delivery_date")
_MEASURE_COLUMNS = ("price", "freight_value", "review_score")
FLAG_COLUMNS = ("on_time_flag", "satisfied_flag", "perfect_order_flag")

# The stored table has every column. Its two views serve operational and date-based reporting.
FACT_COLUMNS = (
    *_KEY_COLUMNS,
    *_STATUS_COLUMNS,
    *_DATE_COLUMNS,
    *_MEASURE_COLUMNS,
    *FLAG_COLUMNS,
)
STATUS_VIEW_COLUMNS = (
    *_KEY_COLUMNS,
    *_STATUS_COLUMNS,
    *_MEASURE_COLUMNS,
    *FLAG_COLUMNS,
)
DATE_VIEW_COLUMNS = (*_KEY_COLUMNS, *_DATE_COLUMNS, *_MEASURE_COLUMNS, *FLAG_COLUMNS)


def fact_rows(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    *extra_cols: str,
    hot: HotKeys | None = None
) -> DataFrame:
    """Build fact rows by inner-joining orders to items and left-joining reviews.

    Nothing is deduplicated: a second review or a duplicate order row doubles the order's fact
    rows. Orders without items and orphaned items are dropped. ``extra_cols`` lists additional
    order or item columns to include.

    Each table is shuffled once, and ``hot`` orders are salted across tasks. If ``hot`` is omitted,
    hot keys are detected by sampling, so the inputs should be materialized.
    """
    tables = orders, items, select_review_scores(reviews)
    hot = hot or HotKeys.sampled("order_id", orders, items, reviews)
    joined = (
        join_plainly(*tables)
        if hot.splits is None
        else _join_salted(*hot.in_cells(*tables))
    )
    return _add_dates_and_flags(joined).select(*FACT_COLUMNS, *extra_cols)


def build_item_grain_fact(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build fact rows using only each order's latest review, so reviews cause no join fan-out."""
    scored_orders = skew_join(orders, get_latest_scores(reviews), "order_id", "left")
    joined = skew_join(items, scored_orders, "order_id")
    return _add_dates_and_flags(joined).select(
        "order_id", "order_item_id", *STATUS_VIEW_COLUMNS[1:]
    )


def join_plainly(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join the tables on ``order_id`` with one shuffle per table and no skew handling."""
    return items.join(orders.join(reviews, "order_id", "left"), "order_id")


def filter_by_order_ids(order_ids: DataFrame, *tables: DataFrame) -> DataFrame:
    """Union the tables and filter to ``order_ids``. A small id set is applied at the scan."""
    return semi_join(union_all(tables), order_ids, "order_id")


def select_item_sales(items: DataFrame) -> DataFrame:
    """Select the item columns that the fact table needs."""
    return items.select("order_id", "product_id", "seller_id", "price", "freight_value")


def select_review_scores(reviews: DataFrame) -> DataFrame:
    """Select the review columns that the fact table needs.

    A refresh materializes the result because it is read twice.
    """
    return reviews.select("order_id", "review_score")


def get_latest_scores(reviews: DataFrame) -> DataFrame:
    """Return each order's latest review score. Ties go to the higher score; nulls sort lowest."""
    latest = F.max(F.struct("review_creation_date", "review_score"))
    return reviews.groupBy("order_id").agg(latest["review_score"].alias("review_score"))


def _join_salted(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    join_keys = ["order_id", CELL]
    flagged = reviews.drop(DEALT_SIDE).withColumn("_found", F.lit(True))
    # If reviews are the salted side, the order has reviews, so drop buckets that received none.
    reviews_salted = F.col(DEALT_SIDE).eqNullSafe(2)
    scored_orders = orders.join(flagged, join_keys, "left").where(
        ~reviews_salted | F.col("_found")
    )
    return items.drop(DEALT_SIDE).join(scored_orders, join_keys)


def _add_dates_and_flags(joined: DataFrame) -> DataFrame:
    return joined.withColumns(
        {
            "order_date": date_of("order_purchase_timestamp"),
            "delivered_date": date_of("order_delivered_customer_date"),
            "estimated_delivery_date": date_of("order_estimated_delivery_date"),
            "on_time_flag": flag(is_on_time()),
            "satisfied_flag": flag(is_satisfied()),
            "perfect_order_flag": flag(is_on_time() & is_satisfied()),
        }
    )
