"""Test the query plan properties needed to scale well beyond test data volumes."""

import re

import pytest
from pyspark.sql import functions as F

from ordergauge.catalog import discover_queries
from ordergauge.operators.fact import STATUS_VIEW_COLUMNS, fact_rows
from ordergauge.operators.hot_keys import HotKeys
from ordergauge.operators.tallies import roll_up_counts, aggregate_raw_counts
from ordergauge.plans.marts import MART_KEYS, wide_rows
from ordergauge.reports.buyers import compute_repeat_purchases
from ordergauge.reports.estimates import affected_buyers
from ordergauge.schemas import ORDER_ITEMS, ORDER_REVIEWS, ORDERS
from ordergauge.sources.scratch import materialize
from ordergauge.sources.star import open_star
from ordergauge.sources.tables import InputTables
from ordergauge.streaming.fact_append import read_items_and_reviews
from tests.support.compare import assert_matches_sql_definition, rows_of
from tests.support.tables import item, order, review, write_input_tables

DETAIL_COLUMN_SETS = [
    (),
    ("seller_id",),
    ("customer_id",),
    ("seller_id", "customer_id"),
]

# Thresholds that make a few megabytes behave as terabytes do under the defaults.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def generate_table(spark, schema, num_rows: int, skewed: bool):
    """Generate one row per order; if ``skewed``, assign every third row to order 0."""
    row_id = F.col("id")
    null_columns = {field.name: F.lit(None).cast(field.dataType) for field in schema}
    overrides = {
        "order_id": F.when(F.lit(skewed) & (row_id % 3 == 0), 0)
        .otherwise(row_id)
        .cast("string"),
        "customer_id": F.md5(row_id.cast("string")),
        "seller_id": F.md5(row_id.cast("string")),
        "review_score": F.hash(row_id),
    }
    columns = [
        overrides.get(name, null_col).alias(name)
        for name, null_col in null_columns.items()
    ]
    return spark.range(num_rows, numPartitions=8).select(*columns)


@pytest.mark.parametrize("hot", ["orders", "items", "reviews"])
def test_hot_key_does_not_cause_partition_skew(spark, settings, hot):
    settings(LARGE_SCALE_CONF)
    schemas = {"orders": ORDERS, "items": ORDER_ITEMS, "reviews": ORDER_REVIEWS}
    tables = [
        generate_table(spark, schema, 60_000, name == hot)
        for name, schema in schemas.items()
    ]
    hot_keys = HotKeys.sampled("order_id", *tables)
    assert hot_keys.values == ["0"]
    results = (
        fact_rows(*tables),
        fact_rows(*tables, hot=hot_keys),
        aggregate_raw_counts(*tables, DETAIL_COLUMN_SETS[-1]),
    )
    for df in results:
        tasks_df = df.select(
            F.spark_partition_id().alias("task"), F.hash("*").alias("content")
        )
        task_counts_df = tasks_df.groupBy("task").agg(F.count("*"), F.max("content"))
        partition_sizes = [size for _, size, _ in rows_of(task_counts_df)]
        assert max(partition_sizes) < 0.15 * sum(partition_sizes)


@pytest.mark.parametrize("by", DETAIL_COLUMN_SETS)
def test_counts_avoid_join_fan_out_from_duplicates_and_reviews(spark, by):
    orders_df = spark.createDataFrame(
        [order("a"), order("a", "canceled")] * 5_000, ORDERS
    )
    items_df = spark.createDataFrame([item("a")] * 10_000, ORDER_ITEMS)
    reviews_df = spark.createDataFrame(
        [review("a", 1), review("a", 5)] * 5_000, ORDER_REVIEWS
    )
    hot_keys = HotKeys.sampled("order_id", orders_df, items_df, reviews_df)
    counts = rows_of(
        roll_up_counts(
            aggregate_raw_counts(orders_df, items_df, reviews_df, by, hot=hot_keys)
        )
    )
    assert counts == [(10**12, 10**12 // 2, 10**12 // 2, 10**12 // 4)]


def test_buyer_reports_avoid_many_to_many_fan_out_on_customer_id(spark):
    base_df = spark.range(100_000).withColumn("customer_id", F.lit("shared"))
    customers_df = base_df.selectExpr("customer_id", "string(id) customer_unique_id")
    counts_df = base_df.selectExpr(
        "customer_id",
        "timestamp_ntz '2018-01-01' + make_dt_interval(0, 0, 0, id) order_purchase_timestamp",
        "date '2018-01-01' order_month",
        "1 fact_rows",
        "int(id = 0) perfect_rows",
    )
    assert rows_of(compute_repeat_purchases(counts_df, customers_df))[0][1:] == (
        True,
        100_000,
        100_000,
    )
    assert affected_buyers(counts_df, customers_df).first()[1:] == pytest.approx(
        [100_000] * 2, rel=0.03
    )


def test_hot_keys_are_empty_without_skew_and_none_above_limit(spark):
    uniform_df, skewed_df = (
        spark.range(100_000).selectExpr(f"id % {n} AS key") for n in (1_000, 5)
    )
    assert HotKeys.sampled("key", uniform_df, uniform_df.distinct()).values == []
    assert HotKeys.sampled("key", skewed_df, most=5).values == [0, 1, 2, 3, 4]
    assert HotKeys.sampled("key", skewed_df, most=4).values is None


@pytest.mark.parametrize("values", [None, ["o0", "o1", "o2", "", "unknown"]])
def test_results_are_independent_of_hot_key_selection(spark, awkward_dir, values):
    raw = InputTables(spark, awkward_dir)
    hot_keys = HotKeys("order_id", values)
    tables = raw.orders, raw.items, raw.reviews
    mart_df = roll_up_counts(
        aggregate_raw_counts(*tables, MART_KEYS, hot=hot_keys), *MART_KEYS
    )
    assert_matches_sql_definition(mart_df, "kpi_mart_daily", awkward_dir)


@pytest.mark.parametrize("most", [1_000, 1])
def test_fact_rows_are_independent_of_hot_key_splits(
    spark, awkward_dir, monkeypatch, most
):
    for name, value in {
        "_SAMPLED_SHARE": 0.8,
        "_HOT_ROWS": 0,
        "_LEAST_ROWS_PER_CELL": 0.2,
    }.items():
        monkeypatch.setattr(f"ordergauge.operators.hot_keys.{name}", value)
    raw = InputTables(spark, awkward_dir)
    tables = raw.orders, raw.items, raw.reviews
    hot_keys = HotKeys.sampled("order_id", *tables, most=most)
    assert {side for _, side, _ in hot_keys.splits.collect()} == {0, 1, 2}
    assert_matches_sql_definition(
        fact_rows(*tables, hot=hot_keys).select(*STATUS_VIEW_COLUMNS),
        "fact_orders",
        awkward_dir,
    )
    assert_matches_sql_definition(
        wide_rows(open_star(spark, awkward_dir)), "fact_orders_wide", awkward_dir
    )


def test_fan_out_from_two_sided_skew_is_distributed_by_default(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "32"})
    write_input_tables(
        tmp_path,
        raw_orders=[order("hot"), order("plain")],
        raw_order_items=[item("hot")] * 3_000 + [item("plain")],
        raw_order_reviews=[review("hot")] * 3_000,
    )
    fact_df = open_star(spark, tmp_path).fact()
    task_counts_df = (
        fact_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [size for _, size in rows_of(task_counts_df)]
    assert sum(partition_sizes) == 3_000**2 + 1 and max(partition_sizes) < 0.1 * sum(
        partition_sizes
    )
    assert get_executed_plan(task_counts_df).count("FileScan") == 3
    assert (
        get_executed_plan(task_counts_df).count("Exchange hashpartitioning(order_id")
        == 3
    )


def test_wide_table_never_shuffles_fact_rows(spark, settings, sample_dir):
    plan = get_executed_plan(wide_rows(open_star(spark, sample_dir)))
    assert not re.search(r"Exchange hashpartitioning\((seller|product)_id", plan)
    settings(LARGE_SCALE_CONF)
    plan = get_executed_plan(wide_rows(open_star(spark, sample_dir)))
    assert plan.count("Exchange hash") == 10
    assert plan.index("Join [order_id") < plan.index("Exchange hash")


def test_fact_join_shuffles_each_table_once_without_skew(spark, settings, sample_dir):
    settings(LARGE_SCALE_CONF)
    assert get_executed_plan(open_star(spark, sample_dir).fact()).count("Exchange") == 3


def test_headline_kpi_uses_one_hash_shuffle_and_no_join(spark, sample_dir):
    plan = get_executed_plan(discover_queries()["kpi_headline"](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name", ["kpi_headline", "kpi_by_seller", "kpi_slices", "kpi_trend_month"]
)
def test_reports_scan_each_table_once_with_column_pruning(spark, sample_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, sample_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("order_id" in columns for columns in scans) == 3
    assert not re.search("comment|price|zip|weight|approved", " ".join(scans))


def test_small_batch_is_broadcast_to_avoid_shuffling_items_and_reviews(
    spark, settings, large_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    raw = InputTables(spark, large_dir)
    for df in read_items_and_reviews(materialize(raw.orders.limit(50)), raw):
        assert "BroadcastHashJoin" in get_executed_plan(df)
        assert get_executed_plan(df).count("Exchange hashpartitioning") == 1
