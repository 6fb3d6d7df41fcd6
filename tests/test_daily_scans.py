"""Daily runs avoid redundant scans of the large tables."""

import pytest

from ordergauge.ingest.loader import STRICT_LOAD, load_history, load_pending
from ordergauge.operators.fact import FACT_TABLE
from ordergauge.plans.batch_run import Warehouse
from ordergauge.sources.landing import resolve_landing_path
from ordergauge.sources.star import open_star
from ordergauge.sources.store import Transaction, Store, publishing
from ordergauge.streaming.daily_run import adopt_tables
from ordergauge.streaming.daily_upsert import files_to_star_upsert, run_daily_upsert
from ordergauge.streaming.fact_append import append_new_orders
from ordergauge.streaming.run_log import recent_runs
from tests.support.compare import assert_same_rows
from tests.support.faults import unreadable
from tests.support.plans import written_frames
from tests.support.tables import (
    append_to_change_feed,
    at,
    item,
    order,
    review,
    write_input_tables,
)

FIRST, SECOND, THIRD = (at(f"2018-10-0{day} 06:00") for day in (1, 2, 3))


def make_archive_records(path, landed_at, *texts):
    """Build the archive records for a synthetic landing file, including its header."""
    return [
        {
            "file_path": path,
            "landed_at": landed_at,
            "record_no": record_no,
            "record_text": text,
        }
        for record_no, text in enumerate(["header", *texts], start=1)
    ]


@pytest.fixture
def data_dir(tmp_path):
    partial_file = make_archive_records(
        "products/unfinished.csv", FIRST, "p2,,,,,", "p3,,,,,"
    )
    partial_file[-1]["landed_at"] = SECOND
    return write_input_tables(
        tmp_path / "data",
        raw_orders=[order("a"), order(None)],
        raw_order_items=[item("a"), item("b"), item(None)],
        raw_order_reviews=[review("b"), review(None)],
        landing_records=[
            *make_archive_records(
                "order_items/1.csv", FIRST, "b,2,,,,,", "b,2,,,,,", ",1,,,,,"
            ),
            *make_archive_records("order_reviews/1.csv", FIRST, "r2,b,,,,"),
            *make_archive_records("sellers/1.csv", FIRST, "s1,,,"),
            *make_archive_records("sellers/bad.csv", FIRST, "s2,,,", None),
            *partial_file,
            *make_archive_records("orders/2.csv", SECOND, "b,,,,,,,", "b,,,,,,,"),
            *make_archive_records("orders/3.csv", THIRD, ",,,,,,,"),
        ],
    )


def test_daily_load_scans_archive_twice_regardless_of_table_count(
    spark, data_dir, tmp_path
):
    txn = Transaction(spark, tmp_path / "raw")
    landing = resolve_landing_path(spark, data_dir)
    with written_frames() as written_dfs:
        load_pending(txn, STRICT_LOAD.zone(spark, landing), STRICT_LOAD, FIRST)
    assert_same_rows(
        load_history(txn).select("file_path", "status", "rows_loaded"),
        [
            ("order_items/1.csv", "LOADED", 3),
            ("order_reviews/1.csv", "LOADED", 1),
            ("sellers/1.csv", "LOADED", 1),
            ("sellers/bad.csv", "REFUSED", 0),
        ],
    )
    assert sum(landing in file for df in written_dfs for file in df.inputFiles()) == 2


def test_early_items_and_reviews_trigger_no_scan_until_order_arrives(
    spark, data_dir, tmp_path
):
    landing = resolve_landing_path(spark, data_dir)
    warehouse = tmp_path / "warehouse"
    adopt_tables(spark, data_dir, warehouse)
    raw = Store(spark, Warehouse.at(warehouse).raw)
    with unreadable(raw.folders("raw_order_items") + raw.folders("raw_order_reviews")):
        run_daily_upsert(spark, landing, warehouse, FIRST)
    for run_time in (SECOND, THIRD):
        analytics = run_daily_upsert(spark, landing, warehouse, run_time)
    assert_same_rows(analytics.read(FACT_TABLE), open_star(spark, raw.location).fact())
    assert_same_rows(
        recent_runs(analytics),
        [
            (FIRST, "SUCCEEDED", 1, 0),
            (SECOND, "SUCCEEDED", 1, 12),
            (THIRD, "SKIPPED", 0, 0),
        ],
    )


def test_multi_day_replay_lists_archive_once(spark, data_dir):
    landing = resolve_landing_path(spark, data_dir)
    with written_frames() as written_dfs:
        fact = files_to_star_upsert(spark, data_dir).select("order_id", "refreshed_at")
    assert_same_rows(fact, [("a", None), *[("b", SECOND)] * 12])
    scan_count = sum(landing in file for df in written_dfs for file in df.inputFiles())
    assert scan_count == 1 + len((FIRST, SECOND, THIRD))


def test_load_skips_partial_and_unlisted_files_but_includes_undated_files(
    spark, tmp_path
):
    partial_file = make_archive_records("sellers/unfinished.csv", FIRST, "s1,,,")
    partial_file[-1]["landed_at"] = SECOND
    other_files = make_archive_records(
        "sellers/undated.csv", None
    ) + make_archive_records("sellers/unlisted.csv", SECOND)
    data_dir = write_input_tables(
        tmp_path / "data", landing_records=partial_file + other_files
    )
    zone = STRICT_LOAD.zone(spark, resolve_landing_path(spark, data_dir))
    listing = zone.listing().where("file_path != 'sellers/unlisted.csv'")
    txn = Transaction(spark, tmp_path / "raw")
    load_pending(txn, zone, STRICT_LOAD, FIRST, listing)
    assert_same_rows(load_history(txn).select("file_path"), [("sellers/undated.csv",)])


def test_upsert_of_new_orders_skips_initial_build_partitions(spark, tmp_path):
    purchased_at = "2018-01-05 00:00:00"
    new_orders = [
        f"{order_id},,,{purchased_at},,,," for order_id in ("b", "b", "", "undated")
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        raw_orders=[order("a"), order("undated", bought=None)],
        raw_order_items=[item("a"), item("b"), item("undated"), item(None)],
        landing_records=make_archive_records(
            "orders/1.csv", FIRST, *new_orders, ",,,,,,,"
        ),
    )
    warehouse = tmp_path / "warehouse"
    initial_partitions = adopt_tables(spark, data_dir, warehouse).folders(FACT_TABLE)
    with unreadable(path for path in initial_partitions if path.endswith("2018-01-01")):
        analytics = run_daily_upsert(
            spark, resolve_landing_path(spark, data_dir), warehouse, FIRST
        )
    rebuilt_fact = open_star(spark, Warehouse.at(warehouse).raw).fact()
    assert_same_rows(analytics.read(FACT_TABLE), rebuilt_fact)


def test_upsert_replaces_fact_rows_written_by_another_job(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data",
        raw_order_items=[item("b")],
        landing_records=make_archive_records("orders/2.csv", SECOND, "b,c2,,,,,,"),
    )
    warehouse = tmp_path / "warehouse"
    paths = Warehouse.at(tmp_path / "warehouse")
    adopt_tables(spark, data_dir, warehouse)
    feed = append_to_change_feed(
        tmp_path / "feed", "raw_orders", [order("b", bought=None)]
    )
    append_new_orders(spark, feed, paths.raw, paths.analytics)
    for run_time in (FIRST, SECOND):
        analytics = run_daily_upsert(
            spark, resolve_landing_path(spark, data_dir), warehouse, run_time
        )
    assert_same_rows(
        analytics.read(FACT_TABLE).select("order_id", "customer_id"), [("b", "c2")]
    )


def test_upsert_finds_initial_build_order_after_raw_partition_rewrite(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data",
        raw_orders=[order("a")],
        raw_order_items=[item("a")],
        landing_records=make_archive_records("order_reviews/1.csv", FIRST, "r1,a,4,,,"),
    )
    warehouse = tmp_path / "warehouse"
    adopt_tables(spark, data_dir, warehouse)
    with publishing(spark, Warehouse.at(warehouse).raw) as txn:
        txn.replace_folders(
            "raw_orders", txn.read("raw_orders"), txn.folders("raw_orders")
        )
    analytics = run_daily_upsert(
        spark, resolve_landing_path(spark, data_dir), warehouse, FIRST
    )
    assert_same_rows(
        analytics.read(FACT_TABLE).select("order_id", "review_score"), [("a", 4)]
    )
