"""Daily upsert that keeps the star schema equal to a full build, even with late-arriving data.

Reviews usually arrive days after an append-only run has processed their order. This job recomputes
the fact rows of every order for which an order, item or review row was loaded.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.changes.merge import collect_distinct_months, upsert
from ordergauge.concurrency import run_concurrently
from ordergauge.functions.times import time_literal
from ordergauge.ingest.loader import STRICT_LOAD, LoadOptions, load_pending
from ordergauge.operators.fact import DATE_VIEW_COLUMNS, FACT_TABLE, fact_rows
from ordergauge.operators.frames import create_single_row_df, union_all
from ordergauge.operators.joins import get_distinct_keys, bloom_semi_join, skew_join
from ordergauge.plans.batch_run import Warehouse
from ordergauge.plans.star import BUILT_FROM, FACT_FROM, append_new_dimension_members
from ordergauge.schemas import ORDERS_TABLE, raw_table_name
from ordergauge.sources.landing import resolve_landing_path, open_landing
from ordergauge.sources.scratch import materialize, new_scratch_path, workspace
from ordergauge.sources.store import (
    Transaction,
    Months,
    Store,
    TableNotFoundError,
    publishing,
)
from ordergauge.sources.tables import InputTables
from ordergauge.streaming.daily_run import adopt_tables
from ordergauge.streaming.fact_append import materialize_items_and_scores
from ordergauge.streaming.run_log import (
    to_run_counts,
    failures_logged,
    log_runs,
    create_run_df,
)
from ordergauge.streaming.schedule import DAILY_SCHEDULE, Schedule

REFRESHED_ORDERS_TABLE = "refreshed_orders"

_SOURCE_TABLES = (
    ORDERS_TABLE,
    raw_table_name("order_items"),
    raw_table_name("order_reviews"),
)
_IN_FULL_BUILD = "_in_build"


def run_daily_upsert(
    spark: SparkSession,
    landing: str,
    warehouse_dir: str,
    scheduled_time: datetime,
    options: LoadOptions = STRICT_LOAD,
    schedule: Schedule = DAILY_SCHEDULE,
    listing: DataFrame | None = None,
) -> Store:
    """Load the files that landed by ``scheduled_time`` and upsert the affected orders.

    The load and the upsert each commit atomically and checkpoint their progress, so an interrupted
    run can safely be restarted. The run log counts each affected order as one change.
    Consecutive runs can share a materialized file ``listing``; see ``load_pending``.
    """
    paths = Warehouse.at(warehouse_dir)
    if not Store(spark, paths.analytics).progress(FACT_FROM):
        raise TableNotFoundError(
            f"{paths.analytics} holds no star schema; do a batch run first"
        )
    with failures_logged(spark, paths.analytics, scheduled_time):
        landing_zone, cutoff = options.zone(spark, landing), scheduled_time
        if landing_zone.times_in_utc:
            scheduled_time_utc = schedule.in_utc(time_literal(scheduled_time))
            cutoff = create_single_row_df(spark, time=scheduled_time_utc).first().time
        with publishing(spark, paths.raw) as txn:
            load_pending(txn, landing_zone, options, cutoff, listing)

        raw = InputTables(spark, paths.raw)
        with publishing(spark, paths.analytics) as txn:
            jobs = [
                lambda: append_new_dimension_members(txn, raw.store),
                lambda: _upsert_changed_orders(txn, raw, scheduled_time),
            ]
            run_concurrently(spark, jobs)
    return Store(spark, paths.analytics)


def read_fact_with_refresh_times(analytics: Store) -> DataFrame:
    """Read the fact table with ``refreshed_at``: each order's latest upsert run time, or null."""
    fact_df = analytics.read(FACT_TABLE)
    if REFRESHED_ORDERS_TABLE not in analytics:
        return fact_df.withColumn("refreshed_at", time_literal(None))
    latest_refresh = F.max("refreshed_at").alias("refreshed_at")
    refresh_times = (
        analytics.read(REFRESHED_ORDERS_TABLE).groupBy("order_id").agg(latest_refresh)
    )
    return skew_join(fact_df, refresh_times, "order_id", "left")


def _upsert_changed_orders(
    txn: Transaction, raw: InputTables, scheduled_time: datetime
) -> None:
    """Upsert fact rows for the orders in raw files added or removed since the last checkpoint."""
    spark = txn.spark
    current_raw = raw.store
    current_run = create_run_df(txn.spark, scheduled_time)
    previous_raw = Store(
        spark, current_raw.location, txn.progress(FACT_FROM)["raw_version"]
    )
    txn.record_progress(FACT_FROM, raw_version=current_raw.version)
    changed_tables = [
        table for table in _SOURCE_TABLES if current_raw.differs(table, previous_raw)
    ]
    if not changed_tables:
        log_runs(txn, current_run)
        return

    added_dfs = [
        current_raw.read_unshared(table, previous_raw) for table in changed_tables
    ]
    removed_dfs = [
        previous_raw.read_unshared(table, current_raw) for table in changed_tables
    ]
    order_ids = get_distinct_keys(union_all(added_dfs + removed_dfs), "order_id")
    run_time = time_literal(scheduled_time)
    affected_ids = txn.append(
        REFRESHED_ORDERS_TABLE, order_ids.withColumn("refreshed_at", run_time)
    )
    changes = affected_ids.withColumn("scheduled_time", run_time)
    change_counts = to_run_counts(changes, "changes_pending", "changes_read")
    with workspace(spark) as materializer:
        flagged_orders = raw.orders.withColumn(
            _IN_FULL_BUILD, _may_be_in_full_build(txn, current_raw)
        )
        orders = materializer(bloom_semi_join(flagged_orders, affected_ids, "order_id"))
        removed_orders = previous_raw.read_unshared(
            ORDERS_TABLE, current_raw
        ).withColumn(_IN_FULL_BUILD, F.lit(True))
        order_versions = orders.unionByName(removed_orders)
        months = collect_distinct_months(order_versions, "order_purchase_timestamp")
        if not months:
            # No affected ID has a current or previous order row, so no fact rows can result.
            log_runs(txn, current_run, change_counts)
            return

        candidate_folders = _prune_fact_folders(txn, order_versions, months)
        fact_df = materializer(
            fact_rows(
                orders, *materialize_items_and_scores(affected_ids, raw, materializer)
            )
        )
        appended_counts = to_run_counts(
            fact_df.withColumn("scheduled_time", run_time), "rows_appended"
        )
        jobs = [
            lambda: upsert(
                txn,
                FACT_TABLE,
                "order_id",
                affected_ids,
                fact_df,
                months,
                candidate_folders,
            ),
            lambda: log_runs(txn, current_run, change_counts, appended_counts),
        ]
        run_concurrently(spark, jobs)


def _may_be_in_full_build(analytics: Store, raw: Store) -> Column:
    """Return a predicate that is false for order rows known to be loaded after the full build."""
    build_snapshot = Store(
        raw.spark, raw.location, analytics.progress(BUILT_FROM)["raw_version"]
    )
    folders = set(raw.folders(ORDERS_TABLE))
    # If a folder read by the full build has been rewritten, its rows may now be in any folder.
    is_append_only = folders and folders.issuperset(
        build_snapshot.folders(ORDERS_TABLE)
    )
    return build_snapshot.holds_row(ORDERS_TABLE) if is_append_only else F.lit(True)


def _prune_fact_folders(
    analytics: Store, orders: DataFrame, months: Months
) -> set[str]:
    """Return the fact folders for ``months``, skipping full-build folders that predate ``orders``."""
    folders = set(analytics.folders_in(FACT_TABLE, months))
    if version := analytics.progress(BUILT_FROM).get("version"):
        build_snapshot = Store(analytics.spark, analytics.location, version)
        if folders.intersection(build_snapshot.folders(FACT_TABLE)):
            build_months = collect_distinct_months(
                orders.where(F.col(_IN_FULL_BUILD)), "order_purchase_timestamp"
            )
            folders -= set(
                build_snapshot.folders_in(FACT_TABLE, set(months) - set(build_months))
            )
    return folders


def files_to_star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the raw tables, then run the upsert for each day with new files."""
    landing = resolve_landing_path(spark, data_dir)
    warehouse_dir = new_scratch_path(spark, "warehouse")
    analytics = adopt_tables(spark, data_dir, warehouse_dir)
    landing_zone = open_landing(spark, landing)
    landed_at = (
        DAILY_SCHEDULE.from_utc("landed_at")
        if landing_zone.times_in_utc
        else F.col("landed_at")
    )
    listing = materialize(landing_zone.listing().select("file_path", "landed_at"))
    # Safe to collect: there is only one row per day with new files.
    run_times = (
        listing.select(DAILY_SCHEDULE.run_taking(landed_at)).distinct().collect()
    )
    for (scheduled_time,) in sorted(run_times):
        analytics = run_daily_upsert(
            spark, landing, warehouse_dir, scheduled_time, listing=listing
        )
    return read_fact_with_refresh_times(analytics).select(
        *DATE_VIEW_COLUMNS, "refreshed_at"
    )
