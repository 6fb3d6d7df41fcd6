"""The daily run, change data capture and SQL views, tested on synthetic files."""

import os
from datetime import time
from unittest import mock

import pytest

from ordergauge.changes.capture import capture_orders
from ordergauge.changes.merge import merge_order_changes
from ordergauge.ingest.loader import truncate_table
from ordergauge.operators.fact import FACT_TABLE
from ordergauge.plans.batch_run import Warehouse, run_batch
from ordergauge.plans.naming import name_tables
from ordergauge.plans.star import build_fact
from ordergauge.schemas import ORDER_CHANGES, ORDERS, ORDERS_TABLE
from ordergauge.sources.compaction import compact_table
from ordergauge.sources.star import open_star
from ordergauge.sources.store import (
    Store,
    TableExistsError,
    TableNotFoundError,
    publishing,
)
from ordergauge.sources.views import register_views
from ordergauge.streaming.daily_run import adopt_tables, run_daily
from ordergauge.streaming.daily_upsert import run_daily_upsert
from ordergauge.streaming.run_log import get_run_history, recent_runs
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import stopped_at_publication
from tests.support.tables import (
    at,
    make_change_record,
    item,
    write_landing_files,
    order,
    review,
    write_input_tables,
)

ORDERS_BY_STATE_SQL = """SELECT seller_state, count(*), sum(perfect_order_flag)
              FROM daily.fact_orders JOIN daily.dim_seller USING (seller_id) GROUP BY ALL"""


@pytest.fixture
def landing(tmp_path):
    timestamps = "2018-01-10 12:00:00,,,2018-01-15 12:00:00,2018-01-20 00:00:00"
    files = {
        "orders/1.csv": f"header\nb,c1,delivered,{timestamps}\n",
        "sellers/1.csv": "header\ns1,01000,,NA\ns2,02000,,VL\ns2,03000,,VL\n",
    }
    return write_landing_files(tmp_path / "landing", files)


@pytest.fixture
def warehouse(spark, tmp_path):
    export_dir = write_input_tables(
        tmp_path / "exports",
        raw_orders=[order("a")],
        raw_order_items=[item("a"), item("b"), item("b", "s2")],
        raw_order_reviews=[review("b")],
        raw_sellers=[{"seller_id": "s1", "seller_state": "NA"}],
    )
    adopt_tables(spark, export_dir, tmp_path / "ware [house]")
    return tmp_path / "ware [house]"


def test_interrupted_daily_run_adds_orders_and_sellers_once(
    spark, landing, warehouse, empty_dir
):
    with pytest.raises(TableExistsError):
        adopt_tables(spark, empty_dir, warehouse)
    register_views(spark, Warehouse.at(warehouse).analytics, "daily")
    assert_same_rows(spark.sql(ORDERS_BY_STATE_SQL), [("NA", 1, 0)])

    run_time = at("2018-10-16 06:00")
    for _ in range(3):
        with stopped_at_publication(after=True):
            run_daily(spark, landing, warehouse, scheduled_time=run_time)
    analytics = run_daily(spark, landing, warehouse, scheduled_time=run_time)
    assert_same_rows(recent_runs(analytics), [(run_time, "SUCCEEDED", 1, 2)])
    assert_same_rows(spark.sql(ORDERS_BY_STATE_SQL), [("NA", 2, 1), ("VL", 1, 1)])


def test_daily_upsert_applies_late_rows_once_and_only_after_arrival(
    spark, landing, warehouse, tmp_path
):
    late_files = {
        "order_reviews/1.csv": "h\nr2,a,5,,,\n",
        "order_items/1.csv": "h\na,2,p1,s2,,5,1\n",
    }
    write_landing_files(tmp_path / "landing", late_files)
    for file in (tmp_path / "landing").glob("*/*"):
        arrival_time = (
            "09:00:01"
            if f"{file.parent.name}/{file.name}" in late_files
            else "09:00:00"
        )
        os.utime(file, (0, at(f"2018-10-16 {arrival_time}Z").timestamp()))

    paths = Warehouse.at(warehouse)
    run_times = [at(f"2018-10-{day} 06:00") for day in (16, 17, 18)]
    for run_time, perfect_rows in zip(run_times, (2, 4, 4), strict=True):
        with stopped_at_publication(after=True):
            run_daily_upsert(spark, landing, warehouse, run_time)
        analytics = run_daily_upsert(spark, landing, warehouse, run_time)
        assert_same_rows(analytics.read(FACT_TABLE), open_star(spark, paths.raw).fact())
        assert (
            analytics.read(FACT_TABLE).where("perfect_order_flag = 1").count()
            == perfect_rows
        )
    assert analytics.read("dim_seller").count() == 2
    assert_same_rows(
        get_run_history(analytics).select("state", "changes_read", "rows_appended"),
        [("SKIPPED", 0, 0), ("SUCCEEDED", 1, 2), ("SUCCEEDED", 1, 2)],
        ordered=True,
    )

    truncate_table(spark, paths.raw, "orders")
    analytics = run_daily_upsert(spark, landing, warehouse, at("2018-10-19 06:00"))
    assert_same_rows(analytics.read(FACT_TABLE).select("order_id"), [("b",), ("b",)])


def test_catalog_tables_reflect_only_successful_commits(spark, warehouse):
    paths = Warehouse.at(warehouse)
    assert len(name_tables(spark, warehouse, "shop_raw", "shop")) == 11
    version = Store(spark, paths.analytics).version
    name_tables(spark, warehouse, "shop_raw", "shop")
    assert Store(spark, paths.analytics).version == version

    reader_session = spark.newSession()
    truncate_table(spark, paths.raw, "orders")
    assert reader_session.table("shop_raw.orders").isEmpty()
    with stopped_at_publication():
        build_fact(spark, paths.raw, paths.analytics, overwrite=True)
    assert reader_session.table("shop.fact_orders").count() == 1
    build_fact(spark, paths.raw, paths.analytics, overwrite=True)
    assert reader_session.table("shop.fact_orders").isEmpty()


def test_changes_included_in_rebuild_are_not_appended(spark, landing, warehouse):
    with mock.patch("ordergauge.streaming.daily_run.refresh_fact"):
        run_daily(spark, landing, warehouse)
    assert run_batch(spark, landing, warehouse).first().fact_rows == 3

    analytics = run_daily(spark, landing, warehouse)
    assert analytics.read(FACT_TABLE).count() == 3
    [run] = recent_runs(analytics).collect()
    assert (run.scheduled_time.time(), run.state) == (time(6), "SKIPPED")


def test_daily_run_requires_star_schema(spark, tmp_path):
    with pytest.raises(TableNotFoundError, match="batch run first"):
        run_daily(spark, tmp_path, tmp_path)


def test_change_capture_handles_appends_merges_compaction_and_truncation(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    feed = tmp_path / "feed"

    def capture_changes(**options):
        changes = capture_orders(spark, raw_dir, feed, **options).orderBy("change_id")
        return rows_of(
            changes.select("change_action", "is_update", "order_id", "order_status")
        )

    for order_id in "ab":
        with publishing(spark, raw_dir) as txn:
            txn.append(
                ORDERS_TABLE,
                spark.createDataFrame([order(order_id, "shipped")], ORDERS),
            )
    assert capture_changes(since_version=1) == [("INSERT", False, "b", "shipped")]
    assert capture_changes() == []

    delivery_update = spark.createDataFrame(
        [make_change_record(1, "INSERT", order("a"))], ORDER_CHANGES
    )
    compact_table(spark, raw_dir, ORDERS_TABLE)
    merge_order_changes(spark, raw_dir, delivery_update)
    assert capture_changes() == [
        ("DELETE", True, "a", "shipped"),
        ("INSERT", True, "a", "delivered"),
    ]

    truncate_table(spark, raw_dir, "orders")
    assert capture_changes() == [
        ("DELETE", False, "a", "delivered"),
        ("DELETE", False, "b", "shipped"),
    ]
    assert register_views(spark, raw_dir, "emptied") == ["emptied.orders"]
    assert spark.table("emptied.orders").schema == ORDERS
    assert spark.table("emptied.orders").isEmpty()
