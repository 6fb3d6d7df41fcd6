"""End-to-end daily pipeline: load new files and update the star schema incrementally."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordergauge.changes.capture import capture_orders
from ordergauge.ingest.loader import STRICT_LOAD, LoadOptions, load_landing
from ordergauge.plans.batch_run import Warehouse
from ordergauge.plans.star import (
    BUILT_FROM,
    build_star,
    append_new_dimension_members,
    count_star_rows,
    write_tables,
)
from ordergauge.schemas import RAW_PARTITION_COLUMNS, raw_table_name
from ordergauge.sources import files
from ordergauge.sources.landing import resolve_landing_path
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.store import Store, TableNotFoundError, publishing
from ordergauge.sources.tables import InputTables
from ordergauge.streaming.daily_refresh import refresh_fact
from ordergauge.streaming.run_log import failures_logged
from ordergauge.streaming.schedule import DAILY_SCHEDULE, Schedule


def adopt_tables(spark: SparkSession, data_dir: str, warehouse_dir: str) -> Store:
    """Bootstrap a warehouse from Parquet exports of the six raw tables instead of landed files."""
    paths = Warehouse.at(warehouse_dir)
    exports = {
        raw_table_name(name): df
        for name, df in InputTables(spark, data_dir).raw_tables().items()
    }
    with publishing(spark, paths.raw) as txn:
        txn.refuse_existing(*exports)
        write_tables(txn, exports, RAW_PARTITION_COLUMNS)
    return build_star(spark, paths.raw, paths.analytics)


def run_daily(
    spark: SparkSession,
    landing: str,
    warehouse_dir: str,
    options: LoadOptions = STRICT_LOAD,
    scheduled_time: datetime | None = None,
    schedule: Schedule = DAILY_SCHEDULE,
) -> Store:
    """Load new files, capture the inserted orders, and append them to the star schema.

    Each of the four steps checkpoints its progress, so an interrupted run can safely be restarted.
    Dimensions are updated first, so a fact row is never appended ahead of its customer.
    Late-arriving items and reviews are not applied; use ``run_daily_upsert`` for those.
    """
    paths = Warehouse.at(warehouse_dir)
    build_info = Store(spark, paths.analytics).progress(BUILT_FROM)
    if not build_info:
        raise TableNotFoundError(
            f"{paths.analytics} holds no star schema; do a batch run first"
        )
    # Each full build starts a new change feed, so changes it already includes are not replayed.
    since_version = build_info["raw_version"]
    run_time = scheduled_time or schedule.latest_run(spark)
    changes_feed = files.join(paths.changes, f"since-{since_version}")

    with failures_logged(spark, paths.analytics, run_time):
        raw = load_landing(spark, landing, paths.raw, options)
        with publishing(spark, paths.analytics) as txn:
            append_new_dimension_members(txn, raw)
        capture_orders(
            spark,
            paths.raw,
            changes_feed,
            since_version=since_version,
            scheduled_time=run_time,
        )
    refresh_fact(
        spark,
        changes_feed,
        paths.raw,
        paths.analytics,
        scheduled_time=run_time,
        schedule=schedule,
    )
    return Store(spark, paths.analytics)


def files_to_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the raw tables, run the daily pipeline, and return row counts."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    adopt_tables(spark, data_dir, warehouse_dir)
    return count_star_rows(
        run_daily(spark, resolve_landing_path(spark, data_dir), warehouse_dir)
    )
