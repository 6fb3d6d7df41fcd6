"""Daily append-only refresh of the fact table from the change feed.

Every change appends fact rows, including deletes and the before and after images of an update. The
result is only correct for an insert-only feed: ``fact_append_drift`` measures the error and the
upsert refresh avoids it.

Each change is assigned to the first scheduled run at or after its commit time. After downtime, the
job catches up on all missed runs in a single scan of the items and still logs each run separately.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.concurrency import run_concurrently
from ordergauge.functions.times import time_literal
from ordergauge.operators.fact import DATE_VIEW_COLUMNS, FACT_TABLE, fact_rows
from ordergauge.operators.frames import union_all
from ordergauge.operators.hot_keys import HotKeys
from ordergauge.operators.tallies import aggregate_raw_counts
from ordergauge.plans.star import build_fact, ensure_empty_fact
from ordergauge.schemas import ORDER_CHANGES
from ordergauge.sources import files
from ordergauge.sources.feeds import read_feed_stream
from ordergauge.sources.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    workspace,
)
from ordergauge.sources.store import Transaction, Store, publishing
from ordergauge.sources.tables import InputTables, table_path
from ordergauge.streaming.fact_append import materialize_items_and_scores
from ordergauge.streaming.run_log import (
    RUN_LOG_TABLE,
    to_run_counts,
    failures_logged,
    log_runs,
    create_run_df,
    recent_runs,
)
from ordergauge.streaming.runner import MicroBatch, run_available_now
from ordergauge.streaming.schedule import DAILY_SCHEDULE, Schedule

PENDING_CHANGES_TABLE = "waiting_changes"


def refresh_fact(
    spark: SparkSession,
    changes_feed: str,
    raw_dir: str,
    analytics_dir: str,
    files_per_batch: int | None = None,
    scheduled_time: datetime | None = None,
    schedule: Schedule = DAILY_SCHEDULE,
) -> int:
    """Process all new changes and stop. Intended to be called daily by a scheduler.

    If there are no new changes, only a ``SKIPPED`` entry is logged for ``scheduled_time``. Read,
    append and commit failures are logged with their error and re-raised, and the affected changes
    are retried on the next call.
    """

    def append_batch(batch: MicroBatch) -> None:
        changes = batch.rows.withColumn(
            "scheduled_time", schedule.run_taking("changed_at")
        )
        raw = InputTables(spark, raw_dir)
        try:
            logged_runs = _append_runs(
                batch.draft, batch.keep, changes, changes, raw, schedule
            )
        except Exception:
            pending_counts = changes.groupBy("scheduled_time").agg(
                F.count("*").alias("changes_pending")
            )
            attempt.runs, attempt.draft = materialize(pending_counts), None
            raise
        attempt.runs = logged_runs.select("scheduled_time", "changes_pending")
        attempt.draft = batch.draft

    with failures_logged(spark, analytics_dir, scheduled_time) as attempt:
        ensure_empty_fact(spark, raw_dir, analytics_dir)
        change_stream = read_feed_stream(
            spark, changes_feed, ORDER_CHANGES, files_per_batch
        )
        num_batches = run_available_now(
            change_stream, analytics_dir, _stream_name(changes_feed), append_batch
        )
        if not num_batches:
            with publishing(spark, analytics_dir) as txn:
                log_runs(txn, create_run_df(spark, scheduled_time))
    return num_batches


def refresh_due(
    spark: SparkSession,
    changes_feed: str,
    raw_dir: str,
    analytics_dir: str,
    scheduled_time: datetime,
    schedule: Schedule = DAILY_SCHEDULE,
) -> Store:
    """Execute the runs due by ``scheduled_time``, deferring changes committed after it.

    New changes are first staged in the pending changes table until their run is due. Changes left
    there by a failed run are attributed to the next successful run.
    """
    with failures_logged(spark, analytics_dir, scheduled_time) as attempt:
        ensure_empty_fact(spark, raw_dir, analytics_dir)
        change_stream = read_feed_stream(spark, changes_feed, ORDER_CHANGES)
        run_available_now(
            change_stream, analytics_dir, _stream_name(changes_feed), _enqueue_changes
        )

        with workspace(spark) as materializer, publishing(spark, analytics_dir) as txn:
            txn.declare(PENDING_CHANGES_TABLE, ORDER_CHANGES)
            pending_changes = txn.read(PENDING_CHANGES_TABLE)
            cutoff = time_literal(scheduled_time)
            next_run_time = time_literal(_get_next_run_time(txn))
            run_time = F.least(
                F.greatest(schedule.run_taking("changed_at"), next_run_time), cutoff
            )
            due_changes = pending_changes.where(
                F.col("changed_at") <= cutoff
            ).withColumn("scheduled_time", run_time)
            current_run = create_run_df(spark, scheduled_time)
            pending_counts = to_run_counts(
                due_changes.withColumn("scheduled_time", cutoff), "changes_pending"
            )
            attempt.runs = union_all([current_run, pending_counts])

            if due_changes.isEmpty():
                log_runs(
                    txn, current_run, _find_unlogged_runs(txn, current_run, schedule)
                )
            else:
                runs = union_all([due_changes, current_run])
                raw = InputTables(spark, raw_dir)
                _append_runs(txn, materializer, due_changes, runs, raw, schedule)
                txn.replace(
                    PENDING_CHANGES_TABLE,
                    pending_changes.where(F.col("changed_at") > cutoff),
                )
    return Store(spark, analytics_dir)


def _stream_name(changes_feed: str) -> str:
    return f"refresh-{files.basename(changes_feed)}"


def _enqueue_changes(batch: MicroBatch) -> None:
    batch.draft.append(PENDING_CHANGES_TABLE, batch.rows)


def _get_next_run_time(analytics: Store) -> datetime | None:
    if RUN_LOG_TABLE not in analytics:
        return None
    last_run_time = (
        analytics.read(RUN_LOG_TABLE).agg(F.max("scheduled_time")).first()[0]
    )
    return last_run_time and last_run_time + timedelta(days=1)


def _append_runs(
    txn: Transaction,
    materializer: Materializer,
    changes: DataFrame,
    runs: DataFrame,
    raw: InputTables,
    schedule: Schedule,
) -> DataFrame:
    """Append the fact rows for ``changes`` and log ``runs``, filling any gaps in the run log."""
    tables = changes, *materialize_items_and_scores(changes, raw, materializer)
    hot_keys = HotKeys.sampled("order_id", *tables)
    appended_counts = aggregate_raw_counts(*tables, ["scheduled_time"], hot=hot_keys)
    run_counts = (
        to_run_counts(changes, "changes_pending", "changes_read"),
        appended_counts.select(
            "scheduled_time", F.col("fact_rows").alias("rows_appended")
        ),
        _find_unlogged_runs(txn, runs, schedule),
    )
    fact_df = fact_rows(*tables, hot=hot_keys)
    jobs = [lambda: log_runs(txn, *run_counts), lambda: txn.append(FACT_TABLE, fact_df)]
    return run_concurrently(txn.spark, jobs)[0]


def _find_unlogged_runs(
    analytics: Store, runs: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return the daily runs between the first and last known run that are missing from the log."""
    if RUN_LOG_TABLE not in analytics:
        return schedule.runs_spanning(runs)
    logged_runs = analytics.read(RUN_LOG_TABLE).select("scheduled_time")
    expected_runs = schedule.runs_spanning(
        logged_runs.union(runs.select("scheduled_time"))
    )
    return expected_runs.join(logged_runs, "scheduled_time", "left_anti")


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, append the rows for all pending changes, and return the result."""
    analytics_dir = new_scratch_path(spark, "analytics")
    build_fact(spark, data_dir, analytics_dir)
    refresh_fact(spark, table_path(data_dir, "order_changes"), data_dir, analytics_dir)
    return Store(spark, analytics_dir).read(FACT_TABLE).select(*DATE_VIEW_COLUMNS)


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on the daily runs for all pending changes and return the last ten log entries."""
    analytics_dir = new_scratch_path(spark, "analytics")
    refresh_fact(spark, table_path(data_dir, "order_changes"), data_dir, analytics_dir)
    return recent_runs(Store(spark, analytics_dir))
