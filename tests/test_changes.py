"""Batch jobs that capture and apply changes."""

from datetime import date

from ordergauge.changes.backfill import backfill_months
from ordergauge.changes.capture import publish_snapshot_diff
from ordergauge.changes.history import compute_status_periods
from ordergauge.changes.merge import merge_order_changes, refresh_sellers
from ordergauge.functions.flags import is_delete
from ordergauge.ingest.loader import load_landing
from ordergauge.operators.dimensions import SELLER
from ordergauge.operators.fact import FACT_TABLE
from ordergauge.plans.star import build_dimension, build_fact
from ordergauge.schemas import ORDER_CHANGES, ORDERS
from ordergauge.sources.feeds import read_feed_batch
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import InputTables
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
from tests.support.faults import stopped_at_publication, unreadable
from tests.support.tables import (
    at,
    make_change_record,
    item,
    write_landing_files,
    order,
    review,
    write_input_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2018, month, 1) for month in (1, 2, 3))


def test_applying_snapshot_diff_reproduces_new_snapshot(spark, awkward_dir, tmp_path):
    raw = InputTables(spark, awkward_dir)
    feed = str(tmp_path / "feed")
    old, new = raw.table("prior_orders"), raw.orders
    changes = publish_snapshot_diff(old, new, feed)
    deletes, inserts = (
        changes.where(c).select(*ORDERS.names) for c in (is_delete(), ~is_delete())
    )
    assert_same_rows(old.exceptAll(deletes).union(inserts), new)

    assert publish_snapshot_diff(new, new, feed).isEmpty()
    with unreadable([feed]):
        publish_snapshot_diff(new, old, feed)
    change_ids = read_feed_batch(spark, feed, ORDER_CHANGES).select("change_id")
    assert_same_rows(change_ids, [(i + 1,) for i in range(2 * changes.count())])


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    raw = InputTables(spark, awkward_dir)
    with publishing(spark, tmp_path) as txn:
        txn.create("raw_orders", raw.orders)
    with stopped_at_publication():
        merge_order_changes(spark, tmp_path, raw.changes)
    assert_same_rows(Store(spark, tmp_path).read("raw_orders"), raw.orders)
    for _ in range(2):
        merged = merge_order_changes(spark, tmp_path, raw.changes)
        assert_matches_sql_definition(
            merged.read("raw_orders"), "orders_merge_changes", awkward_dir
        )


def test_merge_into_loaded_orders_skips_unaffected_partitions(spark, tmp_path):
    def upsert_order(row):
        changes = spark.createDataFrame(
            [make_change_record(1, "INSERT", row)], ORDER_CHANGES
        )
        return merge_order_changes(spark, tmp_path / "raw", changes)

    csv_text = "header\na,,,2018-01-05 00:00:00,,,,\nb,,,2018-02-05 00:00:00,,,,\n"
    loaded = load_landing(
        spark,
        write_landing_files(tmp_path / "in", {"orders/1.csv": csv_text}),
        tmp_path / "raw",
    )
    february_partition = loaded.folders("raw_orders")[1]
    upsert_order(order("a", bought="2018-03-05"))
    with unreadable([february_partition]):
        merged = upsert_order(order("a", bought=None))
    assert february_partition in merged.folders("raw_orders")
    assert_same_rows(
        merged.read("raw_orders").select("order_id", "order_purchase_timestamp"),
        [("a", None), ("b", at("2018-02-05"))],
    )


def test_merge_does_not_read_back_new_index_entries(spark, tmp_path, monkeypatch):
    retained = [order(None), order("kept", bought="2018-02-05")]
    to_delete = [
        order("a"),
        order("a"),
        order("a", bought=None),
        order("", bought="2018-03-05"),
    ]
    with publishing(spark, tmp_path) as txn:
        orders = spark.createDataFrame(to_delete + retained, ORDERS)
        txn.create("raw_orders", orders, by_month="order_purchase_timestamp")
    original_read, files_read = Store.read, []

    def spy_read(store, *args):
        df = original_read(store, *args)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(Store, "read", spy_read)
    deletes = [
        make_change_record(n, "DELETE", order(key))
        for n, key in enumerate(["a", "a", "", None])
    ]
    merged = merge_order_changes(
        spark, tmp_path, spark.createDataFrame(deletes, ORDER_CHANGES)
    )
    assert_same_rows(merged.read("raw_orders"), spark.createDataFrame(retained, ORDERS))
    assert txn.folders("raw_orders")[1] in merged.folders("raw_orders")
    assert merged.folders("order_months") and not any(
        "/order_months/" in f for f in files_read
    )


def test_seller_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    build_dimension(spark, awkward_dir, tmp_path, SELLER)
    for _ in range(2):
        refreshed = refresh_sellers(
            spark, f"{awkward_dir}/landing_records.parquet", tmp_path
        )
        assert_matches_sql_definition(
            refreshed.read(SELLER.name), "dim_seller_refresh", awkward_dir
        )


def test_backfill_rewrites_only_affected_months_and_is_idempotent(spark, tmp_path):
    late_fields = {"loaded_at": at("2018-10-01")}
    raw_dir = write_input_tables(
        tmp_path / "raw",
        raw_orders=[
            order("a"),
            order("b", bought="2018-02-05"),
            order("c", bought="2018-03-05"),
        ],
        raw_order_items=[item("a"), item("b")],
        late_order_items=[item("a", **late_fields), item("unknown", **late_fields)],
        late_order_reviews=[review("a", **late_fields), review("c", **late_fields)],
    )
    raw = InputTables(spark, raw_dir)
    late_dfs = raw.table("late_order_items"), raw.table("late_order_reviews")
    target = tmp_path / "analytics"
    february_files = (
        build_fact(spark, raw_dir, target).read(FACT_TABLE, [FEBRUARY]).inputFiles()
    )

    first_run = backfill_months(spark, raw_dir, target, *late_dfs)
    assert_same_rows(first_run, [(JANUARY, 1, 2, 0, 2), (MARCH, 0, 0, 0, 0)])
    second_run = backfill_months(spark, raw_dir, target, *late_dfs)
    assert_same_rows(second_run, [(JANUARY, 2, 2, 2, 2), (MARCH, 0, 0, 0, 0)])
    assert (
        Store(spark, target).read(FACT_TABLE, [FEBRUARY]).inputFiles() == february_files
    )


def test_status_periods_for_deleted_and_reinserted_order(spark):
    events = [
        ("INSERT", "created", False),
        ("DELETE", "created", True),
        ("INSERT", "created", True),
        ("INSERT", None, True),
        ("DELETE", None, False),
        ("DELETE", None, False),
        ("INSERT", None, False),
    ]
    changes = [
        make_change_record(
            day, action, order("a", status), f"2018-09-0{day}", is_update
        )
        for day, (action, status, is_update) in enumerate(events, start=1)
    ]
    assert_same_rows(
        compute_status_periods(spark.createDataFrame(changes[::-1], ORDER_CHANGES)),
        [
            (1, "a", "created", at("2018-09-01"), at("2018-09-04")),
            (4, "a", None, at("2018-09-04"), at("2018-09-05")),
            (7, "a", None, at("2018-09-07"), None),
        ],
    )
