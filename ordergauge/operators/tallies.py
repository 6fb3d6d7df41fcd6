"""Additive fact row counts, from which every percentage is derived.

A count row has grouping keys and the four ``COUNT_COLUMNS``. Counts can come from the raw tables,
the stored fact table or the daily mart; reports aggregate them the same way regardless of source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergauge.functions.flags import flag, is_on_time, is_satisfied
from ordergauge.functions.rates import percent, total
from ordergauge.functions.times import date_of, month_of
from ordergauge.operators.fact import join_plainly
from ordergauge.operators.frames import alias_columns, union_all
from ordergauge.operators.hot_keys import ANY_ORDER, HotKeys
from ordergauge.operators.joins import skew_join

COUNT_COLUMNS = ("fact_rows", "on_time_rows", "satisfied_rows", "perfect_rows")


def select_order_measures(
    table: DataFrame, *details: str, **measures: Column
) -> DataFrame:
    """Select ``order_id``, the ``details`` columns and the named additive measures."""
    return table.select("order_id", *details, *alias_columns(measures))


def sum_per_order(*tables: DataFrame, details: Sequence[str] = ()) -> DataFrame:
    """Sum ``select_order_measures`` outputs per non-null order id; a sum over no rows is null.

    The tables are unioned and aggregated instead of joined. That takes a single shuffle, and
    map-side aggregation reduces even a heavily skewed order before it.
    """
    df = union_all(tables).where(F.col("order_id").isNotNull())
    keys = ["order_id", *details]
    return df.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in df.columns if c not in keys]
    )


def aggregate_raw_counts(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    by: Sequence[str] = (),
    weight: Column | None = None,
    hot: HotKeys = ANY_ORDER,
) -> DataFrame:
    """Compute fact row counts from the raw tables, keeping ``order_id`` and the ``by`` columns.

    For ``hot`` orders, each table is pre-aggregated and the counts are multiplied, so a million
    items, duplicates and reviews take three rows instead of their cross product. Without ``by``,
    this yields one row per hot order.

    ``by`` lists order or item columns, ``order_date`` or ``order_month``.
    ``weight`` is the multiplier for each order row; -1 retracts a row.
    """
    one = F.lit(1)
    purchase_col = "order_purchase_timestamp"
    weight = one if weight is None else weight
    orders = orders.withColumns(
        {"order_date": date_of(purchase_col), "order_month": month_of(purchase_col)}
    )
    order_cols, item_cols = (
        [name for name in by if name in t.columns] for t in (orders, items)
    )

    order_measures = select_order_measures(
        orders, *order_cols, _orders=weight, _on_time=weight * flag(is_on_time())
    )
    item_measures = select_order_measures(items, *item_cols, _items=one)
    review_measures = select_order_measures(
        reviews, _reviews=one, _good=flag(is_satisfied())
    )

    def pre_aggregate(*tables: DataFrame) -> DataFrame:
        if not by:
            return sum_per_order(*tables)
        order_sums, item_sums, review_sums = (
            sum_per_order(table, details=details)
            for table, details in zip(tables, (order_cols, item_cols, ()), strict=True)
        )
        return skew_join(
            item_sums,
            skew_join(order_sums, review_sums, "order_id", "left"),
            "order_id",
        )

    counts_df = hot.apart(
        join_plainly, pre_aggregate, order_measures, item_measures, review_measures
    )
    all_pairs = F.col("_items") * F.coalesce("_reviews", one)
    satisfied_pairs = F.col("_items") * F.coalesce("_good", F.lit(0))
    return counts_df.where(
        F.col("_orders").isNotNull() & F.col("_items").isNotNull()
    ).select(
        "order_id",
        *by,
        (F.col("_orders") * all_pairs).alias("fact_rows"),
        (F.col("_on_time") * all_pairs).alias("on_time_rows"),
        (F.col("_orders") * satisfied_pairs).alias("satisfied_rows"),
        (F.col("_on_time") * satisfied_pairs).alias("perfect_rows"),
    )


def fact_to_counts(fact: DataFrame) -> DataFrame:
    """Add the count columns and ``order_month`` to each fact row, keeping existing columns."""
    return fact.withColumns(
        {
            "order_month": month_of("order_date"),
            "fact_rows": F.lit(1),
            "on_time_rows": F.col("on_time_flag"),
            "satisfied_rows": F.col("satisfied_flag"),
            "perfect_rows": F.col("perfect_order_flag"),
        }
    )


def sum_count_columns() -> list[Column]:
    """Return expressions that sum the four count columns, preserving their names."""
    return alias_columns({name: total(name) for name in COUNT_COLUMNS})


def roll_up_counts(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the counts by ``keys``, or into a single grand total if no keys are given."""
    return counts_df.groupBy(*keys).agg(*sum_count_columns())


def imperfect_rows() -> Column:
    """Return the number of fact rows that miss the perfect-order criteria."""
    return F.col("fact_rows") - F.col("perfect_rows")


def total_orders() -> Column:
    """Return the volume shown with a percentage. Despite its customary name it counts fact rows."""
    return F.col("fact_rows").alias("total_orders")


def perfect_pct() -> Column:
    """Return the perfect-order percentage from the counts."""
    return percent("perfect_rows", "fact_rows").alias("perfect_order_pct")


def service_pcts() -> list[Column]:
    """Return the on-time, satisfaction and perfect-order percentages from the counts."""
    return [
        percent("on_time_rows", "fact_rows").alias("on_time_delivery_pct"),
        percent("satisfied_rows", "fact_rows").alias("satisfaction_pct"),
        perfect_pct(),
    ]
