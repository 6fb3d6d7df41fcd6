"""A batch's items and reviews are filtered using one shared set of order IDs."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ordergauge.operators.fact import DATE_VIEW_COLUMNS, FACT_TABLE, fact_rows
from ordergauge.operators.hot_keys import HotKeys
from ordergauge.sources.scratch import materialize
from ordergauge.sources.store import Store
from ordergauge.sources.tables import InputTables
from ordergauge.streaming.fact_append import (
    append_new_orders,
    materialize_items_and_scores,
)
from tests.support.compare import assert_matches_sql_definition
from tests.support.faults import unreadable
from tests.support.plans import get_scanned_columns, written_frames
from tests.support.tables import (
    append_to_change_feed,
    item,
    order,
    review,
    write_input_tables,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
BATCHES = [
    [order("a"), order("a"), order("")],
    [order(None)],
    [order("a"), order("unsold")],
]


@pytest.fixture(params=["10m", "-1"])
def raw_dir(request, settings, tmp_path):
    settings({BROADCAST_THRESHOLD_KEY: request.param})
    return write_input_tables(
        tmp_path / "raw",
        raw_orders=[row for batch in BATCHES for row in batch],
        raw_order_items=[
            item("a"),
            item("a"),
            {"order_id": ""},
            item(None),
            item("unknown"),
        ],
        raw_order_reviews=[
            review("a"),
            review("a", None),
            review(None),
            review("unsold"),
        ],
    )


def test_item_and_review_scans_share_order_ids_and_prune_columns(spark, raw_dir):
    raw = InputTables(spark, raw_dir)
    with written_frames() as written_dfs:
        materialize_items_and_scores(raw.orders, raw, materialize)
    scans = [columns for df in written_dfs for columns in get_scanned_columns(df)]
    assert 0 < scans.count({"order_id"}) <= 2
    assert sorted(sorted(columns) for columns in scans if columns != {"order_id"}) == [
        ["freight_value", "order_id", "price", "product_id", "seller_id"],
        ["order_id", "review_score"],
    ]


def test_append_matches_sql_definition_with_nulls_and_duplicates(
    spark, raw_dir, tmp_path
):
    for batch in BATCHES:
        feed = append_to_change_feed(tmp_path / "feed", "raw_orders", batch)
        append_new_orders(spark, feed, raw_dir, tmp_path / "target")
    fact = Store(spark, tmp_path / "target").read(FACT_TABLE)
    assert_matches_sql_definition(
        fact.select(*DATE_VIEW_COLUMNS), "fact_orders_dated", raw_dir
    )


def test_hot_keys_are_detected_without_rescanning_materialized_rows(spark, tmp_path):
    raw_dir = write_input_tables(
        tmp_path,
        raw_orders=map(order, ["busy", "busy", "discussed", "", None]),
        raw_order_items=map(item, ["busy"] * 12_000 + ["discussed", "", None]),
        raw_order_reviews=map(review, ["discussed"] * 12_000 + ["busy", None]),
    )
    raw = InputTables(spark, raw_dir)
    items, scores = materialize_items_and_scores(raw.orders, raw, materialize)
    written_files = {
        urlparse(file).path for file in items.inputFiles() + scores.inputFiles()
    }
    with unreadable(
        file for file in written_files if pq.read_metadata(file).num_rows > 1_000
    ):
        hot_keys = HotKeys.sampled("order_id", raw.orders, items, scores)
        fact = fact_rows(raw.orders, items, scores)
    assert hot_keys.values == ["busy", "discussed"]
    assert_matches_sql_definition(
        fact.select(*DATE_VIEW_COLUMNS), "fact_orders_dated", raw_dir
    )
