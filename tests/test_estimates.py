"""Estimates from sketches and samples stay within their stated error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordergauge.definitions import load_sql_definition
from ordergauge.reports import estimates
from tests.support.compare import assert_same_rows, rows_of, fetch_sql_rows
from tests.support.tables import item, order, review, write_input_tables

FACT_SUBQUERY = f"({load_sql_definition('fact_rows')})"


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_affected_buyers(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT order_month, count(DISTINCT customer_unique_id),
                   count(DISTINCT customer_unique_id) FILTER (perfect_order_flag = 0)
            FROM {FACT_SUBQUERY} JOIN raw_customers USING (customer_id)
            WHERE customer_unique_id IS NOT NULL AND order_month IS NOT NULL
            GROUP BY ROLLUP (order_month)""",
    )
    rows = rows_of(estimates.approx_affected_buyers(spark, data_dir))
    assert len(rows) == len(exact)
    assert {month: counts for month, *counts in rows} == {
        month: pytest.approx(counts, rel=0.03) for month, *counts in exact
    }


def test_high_cardinality_buyer_estimates_ignore_duplicates(spark):
    customers = spark.range(300_000).selectExpr(
        "string(id) customer_id", "string(id) customer_unique_id"
    )
    counts = customers.select(
        "customer_id",
        F.lit("2018-01-01").cast("date").alias("order_month"),
        F.lit(1).alias("fact_rows"),
        F.col("customer_id").endswith("0").cast("int").alias("perfect_rows"),
    )
    baseline = rows_of(estimates.affected_buyers(counts, customers))
    assert [row[1:] for row in baseline] == [
        pytest.approx((300_000, 270_000), rel=0.03)
    ] * 2
    assert_same_rows(
        estimates.affected_buyers(counts.union(counts).repartition(5), customers),
        baseline,
    )


def test_delay_quantiles(spark, data_dir):
    exact = dict(
        fetch_sql_rows(
            data_dir,
            f"""SELECT customer_state, list_sort(list(delay))
                FROM (SELECT *, epoch(order_delivered_customer_date
                                      - order_estimated_delivery_date) / 86400 AS delay
                      FROM raw_orders)
                JOIN ({load_sql_definition("dim_customer")}) USING (customer_id)
                WHERE order_status = 'delivered' AND delay IS NOT NULL GROUP BY ALL""",
        )
    )
    rows = rows_of(estimates.approx_delay_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows], [(state, len(v)) for state, v in exact.items()]
    )
    for state, n, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_bound = exact[state][
                max(math.floor((probability - 0.001) * n), 1) - 1
            ]
            upper_bound = exact[state][
                min(math.ceil((probability + 0.001) * n) + 1, n) - 1
            ]
            assert lower_bound - 1e-9 <= value <= upper_bound + 1e-9


def test_failing_products(spark, data_dir):
    query = f"SELECT product_id FROM {FACT_SUBQUERY} WHERE perfect_order_flag = 0 AND product_id NOT NULL"
    exact = Counter(product for (product,) in fetch_sql_rows(data_dir, query))
    margin = 0.001 * exact.total()
    actual = dict(rows_of(estimates.approx_failing_products(spark, data_dir)))
    assert {product for product, count in exact.items() if count >= 2 * margin} <= set(
        actual
    )
    assert all(exact[p] >= margin and count == exact[p] for p, count in actual.items())


def test_failing_products_finds_heavy_hitter_in_a_million_rows(spark):
    product = F.when(F.col("id") % 500 == 0, "heavy").when(
        F.col("id") % 1100 == 1, "light"
    )
    counts = spark.range(1_000_000).select(
        product.otherwise(F.col("id").cast("string")).alias("product_id"),
        F.lit(1).alias("fact_rows"),
        F.lit(0).alias("perfect_rows"),
    )
    assert rows_of(estimates.find_failing_products(counts)) == [("heavy", 2000)]


def test_failing_products_avoids_join_explosion_on_hot_key(spark, tmp_path):
    item_counts = {"heavy": 9_900, "light": 20, "rare": 9, None: 5_000}
    write_input_tables(
        tmp_path,
        raw_orders=[order("hot")] * 10_000 + [order("plain", "canceled")],
        raw_order_items=[
            item("hot", product_id=p) for p in Counter(item_counts).elements()
        ]
        + [item("plain", product_id="light")],
        raw_order_reviews=[review("hot", 1), review("hot", 5)] * 10_000,
    )
    assert_same_rows(
        estimates.approx_failing_products(spark, tmp_path),
        [("heavy", 9_900 * 10**8), ("light", 20 * 10**8 + 1)],
    )


def test_sampled_kpis_are_deterministic_and_within_five_standard_errors(
    spark, large_dir
):
    [sampled] = rows_of(estimates.approx_kpi_from_sample(spark, large_dir))
    assert rows_of(estimates.approx_kpi_from_sample(spark, large_dir)) == [sampled]

    per_order_sql = (
        f"SELECT count(*), sum(COLUMNS('_flag')) FROM {FACT_SUBQUERY} GROUP BY order_id"
    )
    orders = fetch_sql_rows(large_dir, per_order_sql)
    assert abs(sampled[0] - 0.1 * len(orders)) <= 1.5 * math.sqrt(len(orders))
    total_rows = sum(counts[0] for counts in orders)
    for kpi_index in (1, 2, 3):
        rate = sum(counts[kpi_index] for counts in orders) / total_rows
        residual_norm = math.sqrt(
            sum((counts[kpi_index] - rate * counts[0]) ** 2 for counts in orders)
        )
        assert abs(sampled[kpi_index] - 100 * rate) <= 1500 * residual_norm / total_rows


def test_empty_sample_returns_null_percentages(spark, empty_dir):
    assert rows_of(estimates.approx_kpi_from_sample(spark, empty_dir)) == [
        (0, None, None, None)
    ]
