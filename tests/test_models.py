"""Test models against brute-force references and holdout data. Review texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ordergauge.definitions import load_sql_definition
from ordergauge.models import complaints, delivery_forecast, review_text, sellers
from ordergauge.schemas import INPUT_SCHEMAS, ORDER_REVIEWS
from tests.support.compare import assert_same_rows, rows_of, fetch_sql_rows
from tests.support.plain import lowest_connected, compute_roc_auc
from tests.support.tables import at, item, order, read_rows, review, write_input_tables

FACT_SUBQUERY = f"({load_sql_definition('fact_rows')})"
RECENT_ORDERS = "raw_orders WHERE order_purchase_timestamp >= '2018-06-01'"
DELIVERY_DAYS_SQL = (
    "epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        sellers.seller_adjusted_on_time,
        sellers.seller_peer_groups,
        sellers.seller_segments,
        delivery_forecast.late_delivery_risk,
        delivery_forecast.delivery_promise_days,
        review_text.review_text_satisfaction,
        complaints.review_complaint_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []


def test_adjusted_rates_match_dense_ridge_solution(spark, data_dir):
    observations = fetch_sql_rows(
        data_dir,
        """SELECT DISTINCT order_id, seller_id, customer_state, customer_city,
                  (order_delivered_customer_date <= order_estimated_delivery_date)::INTEGER AS y
           FROM raw_orders JOIN raw_order_items USING (order_id)
           JOIN raw_customers USING (customer_id)
           WHERE order_status = 'delivered' AND seller_id IS NOT NULL AND y IS NOT NULL""",
    )
    seller_ids = sorted({row[1] for row in observations})
    level_index = {
        level: i
        for i, level in enumerate([*seller_ids, *{r[2:4] for r in observations}])
    }
    design_matrix = np.zeros((len(observations), len(level_index)))
    for i, row in enumerate(observations):
        design_matrix[i, [level_index[row[1]], level_index[row[2:4]]]] = 1
    y = np.array([row[4] for row in observations])
    regularized_gram = design_matrix.T @ design_matrix + 10 * np.eye(len(level_index))
    effects = np.linalg.solve(regularized_gram, design_matrix.T @ (y - y.mean()))

    actual = sorted(rows_of(sellers.seller_adjusted_on_time(spark, data_dir)))
    assert [row[0] for row in actual] == seller_ids
    for i, row in enumerate(actual):
        seller_y = y[design_matrix[:, i] == 1]
        expected = (len(seller_y), 100 * seller_y.mean(), 100 * (y.mean() + effects[i]))
        assert row[1:] == pytest.approx(expected, abs=1e-7, rel=0)


def test_peer_groups_match_reference_connected_components(spark, data_dir):
    fact_rows = fetch_sql_rows(
        data_dir,
        f"SELECT seller_id, product_id, perfect_order_flag FROM {FACT_SUBQUERY} WHERE seller_id NOT NULL",
    )
    seller_to_group = lowest_connected(row[:2] for row in fact_rows)
    sizes = Counter(seller_to_group.values())

    def perfect_order_pct(members):
        flags = [flag for seller, _, flag in fact_rows if seller in members]
        return (20000 * sum(flags) + len(flags)) // (2 * len(flags)) / 100

    group_rates = {
        g: perfect_order_pct({s for s in seller_to_group if seller_to_group[s] == g})
        for g in sizes
    }
    assert_same_rows(
        sellers.seller_peer_groups(spark, data_dir),
        [
            (s, g, sizes[g], perfect_order_pct({s}), group_rates[g])
            for s, g in seller_to_group.items()
        ],
    )


def test_segments_converge_with_lower_inertia_than_quartiles(spark, sample_dir):
    segments_df = sellers.seller_segments(spark, sample_dir)
    actual = rows_of(segments_df.orderBy("on_time_share", "seller_id"))
    profiles_sql = f"""SELECT seller_id, avg(on_time_flag), avg(satisfied_flag),
                          count(*) FILTER (order_delivered_carrier_date > shipping_limit_date)
                          / count(*)
                   FROM {FACT_SUBQUERY} WHERE seller_id NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
    assert_same_rows(
        [row[:4] for row in actual], fetch_sql_rows(sample_dir, profiles_sql)
    )

    points = np.array([row[1:4] for row in actual])
    segments = np.array([row[4] for row in actual])

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    row_indices = np.arange(len(points))
    quartiles = np.arange(len(points)) * 4 // len(points)
    assert (squared_distances(segments).argmin(axis=1) == segments).all()
    inertia = squared_distances(segments)[row_indices, segments].sum()
    assert inertia < 0.8 * squared_distances(quartiles)[row_indices, quartiles].sum()


def test_fewer_sellers_than_segments(spark, tmp_path):
    items = [item("a", seller_id) for seller_id in ("s1", "s2") for _ in range(20)]
    write_input_tables(tmp_path, raw_orders=[order("a")], raw_order_items=items)
    assert [
        row.segment for row in sellers.seller_segments(spark, tmp_path).collect()
    ] == [0, 0]


def test_delivery_forecasts_generalize_to_holdout_orders(spark, large_dir):
    risks = rows_of(delivery_forecast.late_delivery_risk(spark, large_dir))
    assert compute_roc_auc([row[1:] for row in risks]) > 0.75

    promises = rows_of(delivery_forecast.delivery_promise_days(spark, large_dir))
    actual_days, promised_days = np.array(
        [row[1:] for row in promises if row[1] is not None]
    ).T
    [(baseline_days,)] = fetch_sql_rows(
        large_dir,
        f"""SELECT quantile_cont({DELIVERY_DAYS_SQL}, 0.9) FROM raw_orders WHERE {DELIVERY_DAYS_SQL} >= 0
            AND order_status = 'delivered' AND order_purchase_timestamp < '2018-06-01'""",
    )

    def pinball_loss(prediction):
        return np.maximum(
            0.9 * (actual_days - prediction), 0.1 * (prediction - actual_days)
        ).mean()

    assert 0.86 < (actual_days <= promised_days).mean() < 0.96
    assert pinball_loss(promised_days) < 0.85 * pinball_loss(baseline_days)


def test_every_recent_order_row_has_valid_forecast(spark, awkward_dir):
    risks = rows_of(delivery_forecast.late_delivery_risk(spark, awkward_dir))
    is_late_sql = (
        "(order_delivered_customer_date > order_estimated_delivery_date)::INTEGER"
    )
    labels_sql = f"SELECT order_id, if(order_status = 'delivered', {is_late_sql}, NULL) FROM {RECENT_ORDERS}"
    assert_same_rows(
        [row[:2] for row in risks], fetch_sql_rows(awkward_dir, labels_sql)
    )
    assert all(0 <= row[2] <= 1 for row in risks)

    promises = rows_of(delivery_forecast.delivery_promise_days(spark, awkward_dir))
    days_sql = f"if(order_status = 'delivered' AND {DELIVERY_DAYS_SQL} >= 0, {DELIVERY_DAYS_SQL}, NULL)"
    expected = fetch_sql_rows(
        awkward_dir, f"SELECT order_id, {days_sql} FROM {RECENT_ORDERS}"
    )
    assert_same_rows([row[:2] for row in promises], expected)
    assert all(0 < row[2] < math.inf for row in promises)


def test_forecasts_have_no_target_leakage_from_recent_orders(
    spark, sample_dir, tmp_path
):
    tables = {name: read_rows(sample_dir, name) for name in INPUT_SCHEMAS}
    outcome_columns = ["order_status", "order_approved_at"]
    outcome_columns += ["order_delivered_carrier_date", "order_delivered_customer_date"]
    for row in tables["raw_orders"]:
        if (row["order_purchase_timestamp"] or at("2000-01-01")) >= at("2018-06-01"):
            row.update(dict.fromkeys(outcome_columns))
    write_input_tables(tmp_path, **tables)
    for query in (
        delivery_forecast.late_delivery_risk,
        delivery_forecast.delivery_promise_days,
    ):
        with_outcomes, without_outcomes = (
            sorted(row[2] for row in query(spark, input_dir).collect())
            for input_dir in (sample_dir, tmp_path)
        )
        assert without_outcomes == pytest.approx(with_outcomes)


def test_forecasts_use_defaults_without_training_data(spark, tmp_path):
    write_input_tables(
        tmp_path, raw_orders=[order(None, "created", "2018-07-01", None, None, None)]
    )
    assert rows_of(delivery_forecast.late_delivery_risk(spark, tmp_path)) == [
        (None, None, 0.5)
    ]
    assert rows_of(delivery_forecast.delivery_promise_days(spark, tmp_path)) == [
        (None, None, 30.0)
    ]


def test_review_text_predicts_holdout_satisfaction(spark, large_dir):
    rows = rows_of(review_text.review_text_satisfaction(spark, large_dir))
    expected_sql = """SELECT review_id, order_id, (review_score >= 4)::INTEGER FROM raw_order_reviews
                  WHERE review_comment_message NOT NULL AND review_creation_date >= '2018-06-01'"""
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(large_dir, expected_sql))
    assert compute_roc_auc([row[2:] for row in rows]) > 0.9


def test_text_scoring_is_case_insensitive_and_does_not_truncate(spark):
    train_rows = [
        review("old", s, review_comment_message=t)
        for s, t in [(5, "ótimo"), (1, "péssimo")]
    ]
    texts = {
        "lower": "péssimo",
        "upper": "PÉSSIMO",
        "blank": " ",
        "long": "x " * 50_000 + "ótimo",
    }
    holdout_rows = [
        review(k, 3, "2018-07-01", review_comment_message=text)
        for k, text in texts.items()
    ]
    reviews_df = spark.createDataFrame(train_rows * 9 + holdout_rows, ORDER_REVIEWS)
    scored_df = review_text.predict_satisfaction(reviews_df)
    probability = dict(rows_of(scored_df.select("order_id", "satisfied_probability")))
    assert (
        0
        < probability["upper"]
        == probability["lower"]
        < probability["blank"]
        < probability["long"]
        < 1
    )


def test_synthetic_complaint_themes_are_recovered(spark):
    theme_terms = {
        "late": ["atraso", "demora", "prazo", "espera"],
        "broken": ["quebrado", "rachado", "amassado", "trincado"],
        "wrong": ["errado", "trocado", "diferente", "engano"],
        "short": ["faltou", "incompleto", "metade", "parcial"],
    }
    rng = random.Random(2)
    rows = [
        review(
            theme,
            1,
            review_comment_message="O produto: " + " ".join(rng.sample(words, 2)),
        )
        for theme, words in theme_terms.items()
        for _ in range(60)
    ]
    rows += [review("happy", 5, review_comment_message="produto ótimo")] * 100
    rows += [review("vague", 2, review_comment_message="produto"), review("silent", 1)]
    themed_df = complaints.assign_complaint_themes(
        spark.createDataFrame(rows, ORDER_REVIEWS)
    )

    actual = rows_of(themed_df.select("order_id", "top_terms").distinct())
    assert {theme: terms and set(terms.split(", ")[:4]) for theme, terms in actual} == {
        "vague": None,
        **{theme: set(words) for theme, words in theme_terms.items()},
    }
    summary_df = complaints.summarize_themes(themed_df)
    assert rows_of(summary_df.select("reviews", "share_pct")) == [(60, 24.9)] * 4 + [
        (1, 0.41)
    ]


def test_rare_term_complaints_are_assigned_themes_with_large_vocabulary(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(700)]
    rows = [review("a", 1, review_comment_message=text) for text in texts * 2]
    themed_df = complaints.assign_complaint_themes(
        spark.createDataFrame(rows, ORDER_REVIEWS), starts=1
    )
    assert themed_df.dropna(subset="theme").count() == len(rows)


def test_sample_review_themes_are_distinct_and_cover_complaints(spark, large_dir):
    [(text_complaint_count,)] = fetch_sql_rows(
        large_dir,
        r"""SELECT count(*) FROM raw_order_reviews WHERE review_score <= 2
            AND regexp_matches(concat(review_comment_title, review_comment_message), '[\pL\pN]')""",
    )
    summary = complaints.review_complaint_themes(spark, large_dir).collect()
    themes = [row for row in summary if row.theme is not None]
    assert (
        0.98 * text_complaint_count
        <= sum(row.reviews for row in summary)
        <= text_complaint_count
    )
    assert (
        sum(row.share_pct for row in themes) > 80
        and min(row.share_pct for row in themes) > 5
    )
    assert len({row.top_terms.split(", ")[0] for row in themes}) == 4
