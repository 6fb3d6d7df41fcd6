"""Test reports on small synthetic datasets whose results can be verified by hand."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ordergauge.changes.audit import change_feed_faults
from ordergauge.quality.cleaning import kpi_after_cleaning
from ordergauge.reports import kpi, movements, seller_history
from ordergauge.sources.tables import InputTables
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import (
    make_change_record,
    item,
    order,
    review,
    write_input_tables,
)


def test_monthly_kpis_mature_as_delivery_and_review_arrive(spark, tmp_path):
    write_input_tables(
        tmp_path,
        raw_orders=[order("a", bought="2018-01-01 23:00", arrived="2018-01-15 23:30")],
        raw_order_items=[item("a")],
        raw_order_reviews=[review("a", 5, "2018-02-01"), review("a", 5, None)],
    )
    raw = InputTables(spark, tmp_path)
    maturity_df = movements.compute_kpi_maturity(
        raw.orders, raw.items, raw.reviews, as_of=date(2018, 3, 2)
    )
    assert_same_rows(
        maturity_df.drop("order_month", "total_orders", "immature_rows"),
        [(7, 0, 0, 0), (14, 100, 0, 0), (30, 100, 0, 0), (60, 100, 50, 50)],
    )


def make_steady_orders(state, orders_per_day, is_delivered=lambda day, i: True):
    """Yield orders with a 10-day delivery time and a 12-day estimate, as of 2018-04-15."""
    days = [date(2018, 1, 1) + timedelta(days=offset) for offset in range(105)]
    for day in days:
        for i in range(orders_per_day):
            delivery_date = day + timedelta(days=10)
            estimated_date = day + timedelta(days=12)
            delivered_at = (
                str(delivery_date)
                if delivery_date <= days[-1] and is_delivered(day, i)
                else None
            )
            status = "delivered" if delivered_at else "shipped"
            yield order(
                f"{state} {day} {i}",
                status,
                str(day),
                delivered_at,
                str(estimated_date),
                state,
            )


def test_constant_service_level_yields_same_rate_per_age_through_last_day(
    spark, tmp_path
):
    orders = [
        *make_steady_orders("s", 4, lambda _, i: i > 0),
        order("x", bought="2081-01-01"),
    ]
    write_input_tables(
        tmp_path,
        raw_orders=orders,
        raw_order_items=[item(o["order_id"]) for o in orders],
    )
    assert movements.infer_last_trading_day(
        InputTables(spark, tmp_path).orders
    ) == date(2018, 4, 15)
    maturity_df = movements.kpi_maturity(spark, tmp_path)
    rates_df = (
        maturity_df.dropna().select("age_days", "on_time_delivery_pct").distinct()
    )
    assert_same_rows(rates_df, [(7, 0.0), (14, 75.0), (30, 75.0), (60, 75.0)])
    april_df = maturity_df.where("order_month = '2018-04-01'")
    assert_same_rows(
        april_df.select("age_days", "total_orders", "immature_rows"),
        [(7, 32, 28), (14, 4, 56), (30, 0, 60), (60, 0, 60)],
    )


def test_alerts_on_regional_outage_but_not_single_late_order(spark, tmp_path):
    outage_start = date(2018, 3, 28)
    orders = [
        *make_steady_orders("stopped", 3, lambda day, _: day < outage_start),
        *make_steady_orders(
            "one parcel", 30, lambda day, i: (day, i) != (outage_start, 0)
        ),
        *(
            o
            for o in make_steady_orders("dwindling", 30)
            if o["order_id"] < f"dwindling {outage_start}"
        ),
        order("lone", "shipped", str(outage_start), None, "2018-04-10", "dwindling"),
    ]
    customers = [
        {"customer_id": o["customer_id"], "customer_state": o["customer_id"]}
        for o in orders
    ]
    write_input_tables(tmp_path, raw_orders=orders, raw_customers=customers)
    weekly_df = movements.late_delivery_alerts(spark, tmp_path)
    assert_same_rows(
        weekly_df.where("alert").drop("z_score", "alert"),
        [("stopped", date(2018, 4, 9), True, 21, 21, 100.0, 0.0)],
    )
    future_weeks_df = weekly_df.where("promise_week > '2018-04-09'").select(
        "week_is_over", "late_pct"
    )
    assert_same_rows(future_weeks_df.distinct(), [(False, None)])


def test_rate_and_mix_effects_sum_to_monthly_change(spark, sample_dir):
    by_month = movements.kpi_change_by_category(spark, sample_dir).groupBy(
        "order_month"
    )
    totals = rows_of(
        by_month.agg(F.expr("sum(rate_points + mix_points)"), F.first("month_points"))
    )
    assert len(totals) > 20
    assert [effect_sum for _, effect_sum, _ in totals] == pytest.approx(
        [change for _, _, change in totals]
    )


def test_late_rate_spike_alerts_only_with_sufficient_volume(spark, tmp_path):
    mondays = [date(2018, 1, 1) + timedelta(weeks=week) for week in range(4)]
    orders = [
        order(
            "a",
            arrived=f"{day} {delivery_time}",
            promised=f"{day} 00:00",
            customer_id=state,
        )
        for state, multiplier in (("big", 10), ("small", 1))
        for day, late_count in zip(mondays, (1, 1, 1, 4), strict=True)
        for delivery_time in (["09:00"] * late_count + ["00:00"] * (10 - late_count))
        * multiplier
    ]
    customers = [
        {"customer_id": state, "customer_state": state} for state in ("big", "small")
    ]
    write_input_tables(tmp_path, raw_orders=orders, raw_customers=customers)
    raw = InputTables(spark, tmp_path)
    alerts_df = movements.build_late_delivery_control_chart(
        raw.orders, raw.customers, date(2018, 2, 1)
    ).where("alert")
    expected = [("big", mondays[-1], True, 100, 0, 40.0, 10.0)]
    assert_same_rows(alerts_df.drop("z_score", "alert"), expected)


def test_each_cleaning_step_fixes_its_data_quality_issue(spark, tmp_path):
    write_input_tables(
        tmp_path,
        raw_orders=[order("a"), order("a"), order("b", " Delivered")],
        raw_order_items=[item("a"), item("b"), item("b", order_item_id=2)],
        raw_order_reviews=[
            review("a", 1, "2018-01-16"),
            review("a", 5, "2018-01-17"),
            review("b"),
        ],
    )
    assert_same_rows(
        kpi_after_cleaning(spark, tmp_path).select(
            "step", "fact_rows", "perfect_order_pct"
        ),
        [
            ("as_loaded", 6, 33.33),
            ("without_copies", 4, 25.0),
            ("status_respelt", 4, 75.0),
            ("latest_review", 3, 100.0),
        ],
    )


def test_price_band_lower_bound_is_inclusive(spark, tmp_path):
    items = [item("a", price=price) for price in (None, -1.0, 0.0, 9.99, 10.0, 1e6)]
    write_input_tables(tmp_path, raw_orders=[order("a")], raw_order_items=items)
    bands_df = kpi.kpi_by_price_band(spark, tmp_path).select(
        "price_from", "total_orders"
    )
    assert_same_rows(bands_df, [(None, 2), (0.0, 2), (10.0, 1), (1000.0, 1)])


def test_rolling_window_excludes_sales_90_days_old(spark, tmp_path):
    days = [date(2018, 1, 1) + timedelta(days=offset) for offset in (0, 89, 90)]
    write_input_tables(
        tmp_path,
        raw_orders=[order(str(day), bought=str(day)) for day in days],
        raw_order_items=[item(str(day)) for day in days],
    )
    rolling_df = seller_history.seller_rolling_kpi(spark, tmp_path).orderBy(
        "order_date"
    )
    assert [row.total_orders for row in rolling_df.collect()] == [1, 2, 2]


def test_change_feed_audit_accepts_valid_changes_and_reports_each_violation(
    spark, tmp_path
):
    def make_update(change_id, action, order_id, status):
        return make_change_record(
            change_id, action, order(order_id, status), is_update=True
        )

    changes = [
        make_change_record(1, "INSERT", order("sound", None)),
        make_update(2, "DELETE", "sound", None),
        make_update(3, "INSERT", "sound", "shipped"),
        make_change_record(4, "DELETE", order("sound", "shipped")),
        make_change_record(5, "INSERT", order("odd", "created")),
        make_change_record(
            6, "INSERT", order("odd", "created"), committed="2018-08-31"
        ),
        make_update(7, "DELETE", "odd", "shipped"),
    ]
    write_input_tables(tmp_path, order_changes=changes[::-1])
    assert_same_rows(
        change_feed_faults(spark, tmp_path).drop("order_id"),
        [
            (6, "repeated_insert"),
            (6, "clock_reversal"),
            (7, "stale_delete"),
            (7, "unpaired_update"),
        ],
    )
