"""Incrementally append newly landed orders to the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.operators.fact import (
    FACT_TABLE,
    fact_rows,
    filter_by_order_ids,
    select_item_sales,
    select_review_scores,
)
from ordergauge.operators.frames import union_all
from ordergauge.operators.hot_keys import DRAWN, add_sample_flag
from ordergauge.operators.joins import get_distinct_keys, bloom_semi_join
from ordergauge.plans.star import ensure_empty_fact
from ordergauge.schemas import ORDERS
from ordergauge.sources.feeds import read_feed_stream
from ordergauge.sources.scratch import Materializer
from ordergauge.sources.tables import InputTables
from ordergauge.streaming.runner import MicroBatch, run_available_now

_SOURCE_COLUMN = "_source"


def read_items_and_reviews(
    orders: DataFrame, raw: InputTables
) -> tuple[DataFrame, DataFrame]:
    """Read the raw items and reviews for a batch of orders, filtering at scan time."""
    order_ids = get_distinct_keys(orders, "order_id")
    return filter_by_order_ids(order_ids, raw.items), filter_by_order_ids(
        order_ids, raw.reviews
    )


def materialize_items_and_scores(
    orders: DataFrame, raw: InputTables, materializer: Materializer
) -> list[DataFrame]:
    """Materialize the items and review scores for ``orders`` so the raw tables are scanned once.

    Rows of other orders are not shuffled, even if the batch is too large to broadcast. A single job
    filters both tables, so they share the order IDs and their Bloom filter. The output is
    partitioned by source table and by the sample flag used for hot key detection. ``orders`` should
    already be materialized.
    """
    order_ids = get_distinct_keys(orders, "order_id")
    source_dfs = (select_item_sales(raw.items), select_review_scores(raw.reviews))
    filtered_dfs = [bloom_semi_join(df, order_ids, "order_id") for df in source_dfs]
    combined_df = union_all(
        df.withColumn(_SOURCE_COLUMN, F.lit(i)) for i, df in enumerate(filtered_dfs)
    )
    materialized_df = materializer(add_sample_flag(combined_df), _SOURCE_COLUMN, DRAWN)
    return [
        materialized_df.where(F.col(_SOURCE_COLUMN) == i).select(*df.columns, DRAWN)
        for i, df in enumerate(filtered_dfs)
    ]


def append_new_orders(
    spark: SparkSession,
    orders_feed: str,
    raw_dir: str,
    analytics_dir: str,
    files_per_batch: int | None = None,
) -> int:
    """Append fact rows for the order files that have landed since the last run.

    Items and reviews are read in their current state, so this job misses any that arrive after
    their order. Use the backfill or the upsert refresh for late-arriving rows.
    """
    ensure_empty_fact(spark, raw_dir, analytics_dir)

    def append_batch(batch: MicroBatch) -> None:
        items, scores = materialize_items_and_scores(
            batch.rows, InputTables(spark, raw_dir), batch.keep
        )
        batch.draft.append(FACT_TABLE, fact_rows(batch.rows, items, scores))

    order_stream = read_feed_stream(spark, orders_feed, ORDERS, files_per_batch)
    return run_available_now(order_stream, analytics_dir, "new_orders", append_batch)
