"""Test that filtering items and reviews to a backlog stays cheap, since it runs on every attempt."""

from ordergauge.sources.scratch import materialize
from ordergauge.sources.tables import InputTables
from ordergauge.streaming.fact_append import materialize_items_and_scores
from tests.support.plans import most_rows_shuffled, written_frames
from tests.support.tables import (
    make_change_record,
    item,
    order,
    review,
    write_input_tables,
)


def test_backlog_too_large_to_broadcast_shuffles_only_matching_rows(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    order_ids = [None, *map(str, range(10_000))]
    write_input_tables(
        tmp_path,
        raw_order_items=map(item, order_ids * 2),
        raw_order_reviews=map(review, order_ids),
        order_changes=[
            make_change_record(n, "INSERT", order(order_id))
            for n, order_id in enumerate(order_ids[:51] * 2)
        ],
    )
    raw = InputTables(spark, tmp_path)
    with written_frames() as written_dfs:
        items, scores = materialize_items_and_scores(raw.changes, raw, materialize)
    assert (items.count(), scores.count()) == (100, 50)
    assert 0 < max(map(most_rows_shuffled, written_dfs)) < 200
