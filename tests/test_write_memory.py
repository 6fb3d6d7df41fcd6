"""Tests that month-partitioned writes stream rows to files without buffering them for a sort."""

import uuid
from contextlib import contextmanager

import pytest

from ordergauge.plans.naming import publish_named_tables
from ordergauge.plans.upkeep import fact_compaction
from ordergauge.streaming.daily_refresh import fact_incremental_append, refresh_history
from tests.support.compare import assert_same_rows
from tests.support.plans import written_frames
from tests.support.tables import (
    make_change_record,
    item,
    order,
    review,
    write_input_tables,
)

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def data_dir(tmp_path):
    return write_input_tables(
        tmp_path,
        raw_orders=[order("a")],
        raw_order_items=[item("a"), item("b"), item("b")],
        raw_order_reviews=[review("b")],
        order_changes=[make_change_record(1, "INSERT", order("b"))],
    )


@contextmanager
def no_write_sorts(spark):
    """Assert that Spark plans no sort for the month-partitioned writes made inside the block."""
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    table = f"by_month_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} (n int, month date) USING parquet PARTITIONED BY (month)"
    )

    def requires_sort(df):
        explain_sql = f"EXPLAIN INSERT INTO {table} SELECT hash(*), month FROM {{rows}}"
        plan = spark.sql(explain_sql, rows=df).first()[0]
        assert "InsertIntoHadoopFsRelationCommand" in plan
        return "Sort [month" in plan

    assert requires_sort(
        spark.range(1_000).selectExpr("date_from_unix_date(id) AS month")
    )
    with written_frames() as dfs:
        yield
    partitioned_dfs = [
        df for df in dfs if "month" in df.columns and "order_id" in df.columns
    ]
    assert partitioned_dfs and not any(map(requires_sort, partitioned_dfs))


def test_compaction_avoids_partition_sort(spark, data_dir):
    with no_write_sorts(spark):
        assert_same_rows(
            fact_compaction(spark, data_dir).drop("order_month"), [(3, 2, 2, 1)]
        )


def test_incremental_append_avoids_partition_sort(spark, data_dir):
    with no_write_sorts(spark):
        fact_df = fact_incremental_append(spark, data_dir)
    assert_same_rows(fact_df.select("order_id"), [("a",), ("b",), ("b",)])


def test_publish_named_tables_avoids_partition_sort(spark, data_dir):
    with no_write_sorts(spark):
        stages_df = publish_named_tables(spark, data_dir).select("stage", "fact_rows")
    assert_same_rows(
        stages_df, [("built", 1), ("appended", 3), ("merged", 3), ("rebuilt", 3)]
    )


def test_backfill_avoids_partition_sort(spark, data_dir):
    with no_write_sorts(spark):
        runs_df = refresh_history(spark, data_dir)
    assert_same_rows(runs_df.drop("scheduled_time"), [("SUCCEEDED", 1, 2)])
