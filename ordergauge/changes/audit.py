"""Consistency audits for the change feed and the append-only refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.changes.merge import get_upsert_rows, latest_changes
from ordergauge.functions.flags import is_delete
from ordergauge.functions.rates import total
from ordergauge.operators.fact import filter_by_order_ids
from ordergauge.operators.frames import union_all
from ordergauge.operators.ordered import OrderedRows
from ordergauge.operators.tallies import aggregate_raw_counts
from ordergauge.schemas import ORDERS
from ordergauge.sources.scratch import materialize
from ordergauge.sources.tables import InputTables


def compute_append_drift(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return orders whose counts differ between an append-only refresh and a full rebuild.

    Only changed orders can differ, so all tables are filtered to those before aggregating.
    """
    latest = materialize(latest_changes(changes))
    orders, items, reviews = (
        filter_by_order_ids(latest, df) for df in (orders, items, reviews)
    )
    versions = {
        "appended": union_all([orders, changes]),
        "rebuilt": get_upsert_rows(latest),
    }
    combined = union_all(
        df.withColumn("version", F.lit(name)) for name, df in versions.items()
    )
    agg_exprs = [
        total(count_col, F.col("version") == version).alias(f"{version}_{name}")
        for name, count_col in (("rows", "fact_rows"), ("perfect_rows", "perfect_rows"))
        for version in versions
    ]
    return (
        aggregate_raw_counts(combined, items, reviews, by=["version"])
        .groupBy("order_id")
        .agg(*agg_exprs)
        .where(
            "appended_rows != rebuilt_rows OR appended_perfect_rows != rebuilt_perfect_rows"
        )
    )


def find_feed_violations(changes: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with an adjacent change to the same order.

    ``unpaired_update`` is a before or after image without its adjacent counterpart.
    ``repeated_insert`` is an insert directly after another insert. ``stale_delete`` is a delete
    that does not match the row just inserted. ``clock_reversal`` is a change with an earlier commit
    timestamp than the previous change.
    """
    is_update = F.col("is_update")
    row = F.struct(*ORDERS.names)
    event = F.struct(
        is_delete().alias("deletes"), is_update, "changed_at", row.alias("row")
    )
    ordered_changes = (
        OrderedRows.of(
            changes.where(F.col("order_id").isNotNull()), ["order_id"], ["change_id"]
        )
        .with_previous("before", event)
        .with_next("completed", is_update & ~is_delete())
    )
    previous = F.col("before")
    has_before_image = previous["deletes"] & previous["is_update"]
    is_paired = (
        F.when(is_delete(), F.col("completed"))
        .otherwise(has_before_image)
        .eqNullSafe(True)
    )
    checks = {
        "unpaired_update": is_update & ~is_paired,
        "repeated_insert": ~is_delete() & ~previous["deletes"],
        "stale_delete": is_delete() & ~previous["deletes"] & (previous["row"] != row),
        "clock_reversal": F.col("changed_at") < previous["changed_at"],
    }
    violation = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    results = ordered_changes.frame.select(
        "change_id", "order_id", violation.alias("fault")
    )
    return results.where(F.col("fault").isNotNull())


def change_feed_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change feed violations that can make streaming counts disagree with a merge."""
    return find_feed_violations(InputTables(spark, data_dir).changes)


def fact_append_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appended and rebuilt counts for orders that the append-only refresh would miscount."""
    raw = InputTables(spark, data_dir)
    return compute_append_drift(raw.orders, raw.items, raw.reviews, raw.changes)
