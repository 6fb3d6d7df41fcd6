"""Tests for streaming jobs with out-of-order data, interruptions, retries and idle runs."""

import random
import shutil
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordergauge.operators.fact import DATE_VIEW_COLUMNS, FACT_TABLE
from ordergauge.plans.star import ensure_fact
from ordergauge.sources.store import Transaction, Store, partition_of
from ordergauge.streaming import live_counts, reviews
from ordergauge.streaming.daily_refresh import refresh_due, refresh_fact
from ordergauge.streaming.fact_append import append_new_orders
from ordergauge.streaming.fact_upsert import upsert_fact
from ordergauge.streaming.overdue import follow_open_orders, overdue_orders
from ordergauge.streaming.run_log import RUN_LOG_TABLE, get_run_history, recent_runs
from ordergauge.streaming.runner import LostCheckpointError
from ordergauge.streaming.schedule import Schedule
from tests.support.compare import assert_same_rows
from tests.support.faults import unreadable
from tests.support.tables import (
    append_to_change_feed,
    at,
    make_change_record,
    item,
    order,
    review,
    write_input_tables,
)


@dataclass(frozen=True)
class StreamingJob:
    run: Callable
    result: Callable
    feeds: tuple[str, ...] = ("order_changes",)
    reads_raw_tables: bool = False


def table(name):
    return lambda store: store.read(name)


def dated_fact(store):
    return store.read(FACT_TABLE).select(*DATE_VIEW_COLUMNS)


def refresh_built_fact(spark, feed, raw_dir, target):
    ensure_fact(spark, raw_dir, target)
    return refresh_fact(spark, feed, raw_dir, target)


JOBS = {
    "fact_orders_dated": StreamingJob(
        append_new_orders, dated_fact, ("raw_orders",), True
    ),
    "fact_incremental_append": StreamingJob(
        refresh_built_fact, dated_fact, reads_raw_tables=True
    ),
    "refresh_history": StreamingJob(refresh_fact, recent_runs, reads_raw_tables=True),
    "fact_incremental_upsert": StreamingJob(
        upsert_fact,
        dated_fact,
        ("order_changes", "late_order_items", "late_order_reviews"),
        True,
    ),
    "stream_kpi_by_seller_state": StreamingJob(
        live_counts.follow_seller_states,
        live_counts.seller_state_counts,
        reads_raw_tables=True,
    ),
    "stream_daily_deliveries": StreamingJob(
        live_counts.follow_deliveries, table(live_counts.DAILY_DELIVERIES_TABLE)
    ),
    "stream_feed_volume": StreamingJob(
        live_counts.follow_feed_volume, table(live_counts.HOURLY_CHANGES_TABLE)
    ),
    "stream_overdue_orders": StreamingJob(
        follow_open_orders, overdue_orders, reads_raw_tables=True
    ),
    "stream_delivery_reviews": StreamingJob(
        reviews.follow_delivery_reviews,
        table(reviews.DELIVERY_REVIEWS_TABLE),
        ("order_changes", "raw_order_reviews"),
    ),
    "stream_current_review": StreamingJob(
        reviews.follow_current_reviews,
        table(reviews.CURRENT_REVIEWS_TABLE),
        ("late_order_reviews",),
    ),
}


@pytest.mark.parametrize(
    ("name", "result"),
    [
        ("fact_incremental_upsert", FACT_TABLE),
        ("stream_overdue_orders", "awaited_orders"),
        ("stream_delivery_reviews", reviews.DELIVERY_REVIEWS_TABLE),
        ("stream_current_review", reviews.CURRENT_REVIEWS_TABLE),
    ],
)
def test_single_order_batch_skips_unrelated_partitions_and_buckets(
    spark, tmp_path, monkeypatch, name, result
):
    monkeypatch.setattr("ordergauge.sources.keyed_log.MOST_FOLDERS", 2)
    job, target = JOBS[name], tmp_path / "target"
    raw_dir = write_input_tables(
        tmp_path / "raw", raw_order_items=[item("a"), item("b")]
    )

    def process_order(change_id, order_id, day):
        status, delivered_at = (
            ("shipped", None) if "overdue" in name else ("delivered", day)
        )
        change = make_change_record(
            change_id, "INSERT", order(order_id, status, day, delivered_at, day)
        )
        rows = {"order_changes": change, "late_order_items": item(order_id)}
        for feed in job.feeds:
            append_to_change_feed(
                tmp_path / feed, feed, [rows.get(feed, review(order_id, written=day))]
            )
        raw_dirs = [raw_dir] if job.reads_raw_tables else []
        assert (
            job.run(spark, *[tmp_path / feed for feed in job.feeds], *raw_dirs, target)
            == 1
        )
        return Store(spark, target)

    before = process_order(1, "b", "2018-01-05")
    unrelated_dirs = [
        f for table in before.tables for f in before.folders(table) if "=" in f
    ]
    with unreadable(unrelated_dirs):
        for month in (2, 3, 4):
            after = process_order(month, "a", f"2018-0{month}-05")
    assert set(before.folders(result)) < set(after.folders(result))
    months = (1, 2, 3, 4) if result == reviews.DELIVERY_REVIEWS_TABLE else (1, 4)
    assert sorted(map(partition_of, after.folders(result))) == [
        date(2018, m, 1) for m in months
    ]


def test_append_reads_latest_items_and_writes_nothing_when_idle(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    feed = tmp_path / "feed"
    target = tmp_path / "target"
    for order_id in "ab":
        write_input_tables(raw_dir, raw_order_items=[item(order_id)])
        append_to_change_feed(feed, "raw_orders", [order(order_id)])
        append_new_orders(spark, feed, raw_dir, target)
    assert_same_rows(
        Store(spark, target).read(FACT_TABLE).select("order_id"), [("a",), ("b",)]
    )

    paths_before = sorted(target.rglob("*"))
    append_new_orders(spark, feed, raw_dir, target)
    assert sorted(target.rglob("*")) == paths_before


def test_lost_checkpoint_raises_instead_of_skipping_data(spark, tmp_path):
    feed = tmp_path / "feed"
    target = tmp_path / "target"
    append_to_change_feed(
        feed, "order_changes", [make_change_record(1, "INSERT", order("a"))]
    )
    live_counts.follow_deliveries(spark, feed, target)
    shutil.rmtree(target / "_checkpoints")
    append_to_change_feed(
        feed, "order_changes", [make_change_record(2, "INSERT", order("b"))]
    )
    with pytest.raises(LostCheckpointError):
        live_counts.follow_deliveries(spark, feed, target)


def test_run_log_records_failed_retried_and_skipped_runs(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    feed = tmp_path / "feed"
    target = tmp_path / "target"
    commit_times = ["2018-09-01 06:00:00", "2018-09-02 06:00:01"]
    changes = [
        make_change_record(n, "INSERT", order("a"), ts)
        for n, ts in enumerate(commit_times)
    ]
    append_to_change_feed(feed, "order_changes", changes)
    day1, day2, day3, day4 = (at(f"2018-09-0{day} 06:00") for day in (1, 2, 3, 4))

    write_input_tables(raw_dir)
    (raw_dir / "raw_order_items.parquet").write_text("made up, and not Parquet")
    with pytest.raises(Exception, match="raw_order_items"):
        refresh_fact(spark, feed, raw_dir, target)
    store = Store(spark, target)
    assert_same_rows(
        recent_runs(store), [(day1, "FAILED", 0, 0), (day3, "FAILED", 0, 0)]
    )
    assert all(
        "raw_order_items" in row.error for row in store.read(RUN_LOG_TABLE).collect()
    )

    write_input_tables(raw_dir, raw_order_items=[item("a"), item("a")])
    refresh_fact(spark, feed, raw_dir, target)
    refresh_fact(spark, feed, raw_dir, target, scheduled_time=day3)
    refresh_fact(spark, feed, raw_dir, target, scheduled_time=day4)
    assert_same_rows(
        recent_runs(Store(spark, target)),
        [
            (day4, "SKIPPED", 0, 0),
            (day3, "SUCCEEDED", 1, 2),
            (day2, "SKIPPED", 0, 0),
            (day1, "SUCCEEDED", 1, 2),
        ],
        ordered=True,
    )


@pytest.mark.parametrize("refresh", [refresh_fact, refresh_due])
@pytest.mark.parametrize("fault", ["reading", "publishing"])
def test_failure_is_logged_and_consumes_no_changes(
    spark, tmp_path, monkeypatch, refresh, fault
):
    def fail_on_fact_publish(txn, publish=Transaction.publish):
        if txn.folders(FACT_TABLE):
            raise OSError("no room for the manifest")
        publish(txn)

    def run_refresh():
        refresh(
            spark,
            feed,
            raw_dir,
            tmp_path / "target",
            scheduled_time=at("2018-09-02 06:00"),
        )

    raw_dir = write_input_tables(tmp_path / "raw", raw_order_items=[item("a")])
    feed = append_to_change_feed(
        tmp_path / "feed",
        "order_changes",
        [make_change_record(1, "INSERT", order("a"))],
    )
    expected_error = {
        "reading": "FAILED_READ_FILE",
        "publishing": "no room for the manifest",
    }[fault]
    with monkeypatch.context() as patch, pytest.raises(Exception, match=expected_error):
        patch.setattr(Transaction, "publish", fail_on_fact_publish)
        with unreadable([feed]) if fault == "reading" else nullcontext():
            run_refresh()
    [failed_run] = get_run_history(Store(spark, tmp_path / "target")).collect()
    assert failed_run.state == "FAILED" and expected_error in failed_run.error[:300]

    run_refresh()
    history_df = get_run_history(Store(spark, tmp_path / "target")).drop(
        "scheduled_time"
    )
    assert_same_rows(history_df, [(at("2018-09-02 09:00"), "SUCCEEDED", 1, 1, 1, None)])


def test_idle_refresh_defaults_to_latest_scheduled_time(spark, empty_dir, tmp_path):
    refresh_fact(spark, f"{empty_dir}/order_changes.parquet", empty_dir, tmp_path)
    [run] = get_run_history(Store(spark, tmp_path), Schedule(3, "Asia/Tokyo")).collect()
    assert (run.state, run.scheduled_time.hour, run.scheduled_utc.hour) == (
        "SKIPPED",
        3,
        18,
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Pacific/Auckland"])
def test_schedule_is_independent_of_session_time_zone(spark, settings, session_zone):
    settings({"spark.sql.session.timeZone": session_zone})
    utc_times = ["2018-07-10 08:59:59", "2018-07-10 09:00:00", "2018-01-10 08:00:00"]
    run_times = [
        Schedule().run_before(F.lit(f"{ts}Z").cast("timestamp")) for ts in utc_times
    ]
    expected = at("2018-07-09 06:00"), at("2018-07-10 06:00"), at("2018-01-10 06:00")
    assert_same_rows(spark.range(1).select(*run_times), [expected])


def test_upsert_removes_stale_rows_of_moved_or_deleted_orders(spark, tmp_path):
    raw_dir = write_input_tables(
        tmp_path / "raw",
        raw_orders=[
            order("moved"),
            order("gone", bought=None),
            order("still", bought="2018-05-05"),
        ],
        raw_order_items=[item("moved"), item("gone"), item("still")],
    )
    feed = tmp_path / "feed"
    target = tmp_path / "target"
    may = [at("2018-05-01").date()]
    may_files = ensure_fact(spark, raw_dir, target).read(FACT_TABLE, may).inputFiles()
    moved_order = order("moved", bought="2018-03-03")
    append_to_change_feed(
        feed, "order_changes", [make_change_record(9, "DELETE", order("gone"))]
    )
    late_changes = [
        make_change_record(1, "INSERT", order("gone")),
        make_change_record(2, "INSERT", moved_order),
    ]
    append_to_change_feed(feed, "order_changes", late_changes)

    late_feeds = [
        f"{raw_dir}/late_order_{kind}.parquet" for kind in ("items", "reviews")
    ]
    assert (
        upsert_fact(spark, feed, *late_feeds, raw_dir, target, files_per_batch=1) == 2
    )
    store = Store(spark, target)
    assert_same_rows(
        store.read(FACT_TABLE).selectExpr("order_id", "string(order_date)"),
        [("moved", "2018-03-03"), ("still", "2018-05-05")],
    )
    assert store.read(FACT_TABLE, may).inputFiles() == may_files


def test_advancing_event_time_marks_order_overdue_until_delivered(spark, tmp_path):
    open_order = order("a", "shipped", arrived=None, promised="2018-09-02")
    raw_dir = write_input_tables(tmp_path / "raw", raw_orders=[open_order])
    steps = [
        (make_change_record(1, "INSERT", order("other"), "2018-09-02 00:00"), []),
        (
            make_change_record(2, "INSERT", order(None), "2018-09-04 01:00"),
            [("a", at("2018-09-02"), 2)],
        ),
        (make_change_record(3, "INSERT", order("a"), "2018-09-05 00:00"), []),
    ]
    for change, expected in steps:
        feed = append_to_change_feed(tmp_path / "feed", "order_changes", [change])
        follow_open_orders(spark, feed, raw_dir, tmp_path / "target")
        assert_same_rows(overdue_orders(Store(spark, tmp_path / "target")), expected)


def test_review_join_window_spans_start_of_delivery_day_to_week_after_delivery(
    spark, tmp_path
):
    start_boundary_times = ["2018-01-14 23:59:59", "2018-01-15"]
    review_times = [
        *start_boundary_times,
        "2018-01-22 12:00:00",
        "2018-01-22 12:00:01",
        None,
    ]
    write_input_tables(
        tmp_path,
        order_changes=[
            make_change_record(1, "INSERT", order("a")),
            make_change_record(2, "INSERT", order("unreviewed")),
        ],
        raw_order_reviews=[
            review("a", score, ts) for score, ts in enumerate(review_times)
        ],
    )
    joined_df = reviews.stream_delivery_reviews(spark, tmp_path).select(
        "change_id", "review_score"
    )
    assert_same_rows(joined_df, [(1, 1), (1, 2), (2, None)])
