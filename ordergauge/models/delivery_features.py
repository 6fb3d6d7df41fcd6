"""Build numeric order features from the information available at purchase time.

Sellers, destinations and shipping lanes are target-encoded from orders purchased before a cutoff.
The encodings stay in DataFrames and are joined, because their cardinality grows with the business.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergauge.functions.flags import flag, is_delivered
from ordergauge.functions.times import day_literal, days_between, start_of_day
from ordergauge.operators.joins import skew_join
from ordergauge.sources.scratch import Materializer

FEATURES = (
    "slowest_seller",
    "destination_record",
    "lane_record",
    "same_state",
    "log_sellers",
    "log_weight",
    "unknown_weight",
)

PURCHASE_TIME_COLUMN = "order_purchase_timestamp"

# Columns that are unused downstream, so they are dropped before later joins and writes.
_INTERMEDIATE_COLUMNS = (
    "customer_id",
    "order_approved_at",
    "order_delivered_carrier_date",
    "log_handover",
)


def purchased_before(cutoff: date) -> Column:
    """Return whether the order was purchased in the training period, before ``cutoff``."""
    return F.col(PURCHASE_TIME_COLUMN) < start_of_day(day_literal(cutoff))


def days_from_purchase(timestamp_col: str) -> Column:
    """Return the days from purchase to ``timestamp_col``, or null if negative or undelivered."""
    days = days_between(PURCHASE_TIME_COLUMN, timestamp_col)
    return F.when(is_delivered() & (days >= 0), days)


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    cutoff: date,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return order rows that have a purchase time, with non-null ``FEATURES`` and a label.

    The label ``log_days`` is ``log(1 + days to delivery)``. It is set only for orders purchased
    before the cutoff, so the outcomes of later orders cannot leak into the features.
    """
    is_train = purchased_before(cutoff)
    targets = {
        "log_days": F.when(
            is_train, F.log1p(days_from_purchase("order_delivered_customer_date"))
        ),
        "log_handover": F.when(
            is_train, F.log1p(days_from_purchase("order_delivered_carrier_date"))
        ),
    }
    orders = orders.dropna(subset=PURCHASE_TIME_COLUMN).withColumns(targets)
    mean_log_days, mean_log_handover = (
        orders.agg(*map(F.avg, targets)).fillna(0.0).first()
    )

    basket_features = _build_basket_features(
        orders, items, sellers, products, mean_log_handover, materialize_temp
    )
    customer_states = _deduplicate_by_key(customers, "customer_id", "customer_state")
    df = skew_join(orders, customer_states, "customer_id", "left")
    df = materialize_temp(
        skew_join(df, basket_features, "order_id", "left").drop(*_INTERMEDIATE_COLUMNS)
    )

    centered_log_days = F.col("log_days") - mean_log_days
    df = _with_target_encoding(
        df,
        "destination_record",
        ["customer_state"],
        centered_log_days,
        materialize_temp,
        prior=3,
    )
    residual = centered_log_days - F.col("destination_record")
    lane_keys = ["seller_state", "customer_state"]
    df = _with_target_encoding(
        df, "lane_record", lane_keys, residual, materialize_temp, prior=20
    )
    derived_features = {
        "same_state": flag(F.col("seller_state") == F.col("customer_state")),
        "unknown_weight": flag(F.col("log_weight").isNull()),
    }
    return df.withColumns(derived_features).fillna(0.0, list(FEATURES))


def _build_basket_features(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    mean_log_handover: float,
    materialize_temp: Materializer,
) -> DataFrame:
    """Compute per-order features for seller count, slowest seller, origin and heaviest product."""
    grams = F.col("product_weight_g")
    valid_products = products.where((grams > 0) & (grams < float("inf")))
    weights = _deduplicate_by_key(valid_products, "product_id", "product_weight_g")
    shipments = (
        skew_join(items.dropna(subset="order_id"), weights, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(F.max(grams).alias("grams"), F.min("order_item_id").alias("first_item"))
    )
    handovers = _deduplicate_by_key(orders, "order_id", "log_handover")
    seller_states = _deduplicate_by_key(sellers, "seller_id", "seller_state")
    shipments = skew_join(shipments, handovers, "order_id", "left")
    shipments = materialize_temp(
        skew_join(shipments, seller_states, "seller_id", "left")
    )
    centered_log_handover = F.col("log_handover") - mean_log_handover
    return (
        _with_target_encoding(
            shipments,
            "record",
            ["seller_id"],
            centered_log_handover,
            materialize_temp,
            prior=3,
        )
        .groupBy("order_id")
        .agg(
            F.expm1(F.max("record")).alias("slowest_seller"),
            F.log(F.count("*")).alias("log_sellers"),
            F.log1p(F.max("grams") / 1000).alias("log_weight"),
            F.min(F.struct("first_item", "seller_state"))["seller_state"].alias(
                "seller_state"
            ),
        )
    )


def _deduplicate_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Keep the minimum non-null value per key, so that lookup joins do not fan out."""
    return (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col)
        .agg(F.min(value_col).alias(value_col))
    )


def _with_target_encoding(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    target: Column,
    materialize_temp: Materializer,
    prior: int,
) -> DataFrame:
    """Add the leave-one-out mean of ``target`` within each group, shrunk towards zero.

    Excluding the current row prevents target leakage. ``prior`` is the smoothing strength: the
    number of zero-valued pseudo-observations added to each group.
    """
    keyed_df = df.withColumns({"_group": F.struct(*keys), "_own": target})
    agg_exprs = F.sum("_own").alias("_sum"), F.count("_own").alias("_n")
    # Materializing gives accurate size statistics, so a small result is broadcast to avoid a shuffle.
    group_stats = materialize_temp(keyed_df.groupBy("_group").agg(*agg_exprs))
    leave_one_out_sum = F.col("_sum") - F.coalesce("_own", F.lit(0.0))
    smoothed_count = F.col("_n") - flag(F.col("_own").isNotNull()) + prior
    return (
        skew_join(keyed_df, group_stats, "_group")
        .withColumn(
            output_col, F.coalesce(leave_one_out_sum / smoothed_count, F.lit(0.0))
        )
        .drop("_group", "_own", "_sum", "_n")
    )
