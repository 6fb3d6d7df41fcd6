"""Audit log of the daily runs, with an entry for every succeeded, skipped or failed attempt."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.rates import total
from ordergauge.functions.times import time_literal
from ordergauge.operators.frames import create_single_row_df, union_all
from ordergauge.schemas import STRING
from ordergauge.sources.store import Transaction, Store, publishing
from ordergauge.streaming.schedule import DAILY_SCHEDULE, Schedule

RUN_LOG_TABLE = "refresh_log"

SUCCEEDED = "SUCCEEDED"
SKIPPED = "SKIPPED"
FAILED = "FAILED"

_COUNT_COLUMNS = ("changes_pending", "changes_read", "rows_appended")


def create_run_df(spark: SparkSession, scheduled_time: datetime | None) -> DataFrame:
    return create_single_row_df(spark, scheduled_time=time_literal(scheduled_time))


def to_run_counts(df: DataFrame, *count_columns: str) -> DataFrame:
    """Select ``scheduled_time`` and a literal 1 for each count column, to be summed per run."""
    return df.select(
        "scheduled_time", *[F.lit(1).alias(column) for column in count_columns]
    )


def log_runs(
    txn: Transaction, *count_dfs: DataFrame, error: str | None = None
) -> DataFrame:
    """Sum the counts by ``scheduled_time``, append them to the run log and return the new entries."""
    counts = union_all(count_dfs)
    missing_columns = {
        column: F.lit(0) for column in _COUNT_COLUMNS if column not in counts.columns
    }
    sums = [total(column).alias(column) for column in _COUNT_COLUMNS]
    audit_columns = {
        "state": _run_status(F.lit(error), F.col("changes_read")),
        "error": F.lit(error).cast(STRING),
        "entry_no": F.lit(txn.version + 1),
        "logged_at": F.current_timestamp(),
    }
    runs = counts.withColumns(missing_columns).groupBy("scheduled_time").agg(*sums)
    return txn.append(RUN_LOG_TABLE, runs.withColumns(audit_columns))


@dataclass
class RunAttempt:
    """The ``runs`` to log if the attempt fails, and the transaction that holds their writes.

    ``runs`` has ``scheduled_time`` and ``changes_pending``, and must stay readable after a failure.
    """

    runs: DataFrame | None = None
    draft: Transaction | None = None


@contextmanager
def failures_logged(
    spark: SparkSession, analytics_dir: str, scheduled_time: datetime | None
) -> Iterator[RunAttempt]:
    """Write any exception raised in the block to the run log, then re-raise it."""
    attempt = RunAttempt()
    try:
        yield attempt
    except Exception as error:
        runs = attempt.runs
        if runs is None or (attempt.draft and not attempt.draft.changed):
            runs = create_run_df(spark, scheduled_time)
        try:
            with publishing(spark, analytics_dir) as txn:
                log_runs(txn, runs, error=_described(error))
        except Exception as logging_error:
            error.add_note(
                f"The failure could not be logged either: {_described(logging_error)}"
            )
        raise


def recent_runs(analytics: Store, newest: int = 10) -> DataFrame:
    """Return the status and counts of the most recent runs that have a scheduled time."""
    runs = _aggregate_by_run(
        analytics.read(RUN_LOG_TABLE).dropna(subset="scheduled_time")
    )
    return (
        runs.orderBy(F.desc("scheduled_time"))
        .limit(newest)
        .drop("changes_pending", "error")
    )


def get_run_history(analytics: Store, schedule: Schedule = DAILY_SCHEDULE) -> DataFrame:
    """Return all runs, newest first, with the scheduled time in UTC and the error for failed runs.

    An entry without a scheduled time is attributed to the latest run due when it was logged.
    """
    run_time = F.coalesce("scheduled_time", schedule.run_before(F.col("logged_at")))
    runs = _aggregate_by_run(
        analytics.read(RUN_LOG_TABLE).withColumn("scheduled_time", run_time)
    )
    scheduled_utc = schedule.in_utc("scheduled_time").alias("scheduled_utc")
    return runs.select(scheduled_utc, "*").orderBy(F.desc("scheduled_time"))


def _aggregate_by_run(entries: DataFrame) -> DataFrame:
    """Aggregate entries per run, including retries and late data. A run failed if its last attempt did."""
    last_error = F.max_by("error", "entry_no")
    changes_read = total("changes_read")
    backlog = F.max_by(F.col("changes_pending") - F.col("changes_read"), "entry_no")
    return entries.groupBy("scheduled_time").agg(
        _run_status(last_error, changes_read).alias("state"),
        (changes_read + backlog).alias("changes_pending"),
        changes_read.alias("changes_read"),
        total("rows_appended").alias("rows_appended"),
        last_error.alias("error"),
    )


def _run_status(error: Column, changes_read: Column) -> Column:
    return (
        F.when(error.isNotNull(), FAILED)
        .when(changes_read > 0, SUCCEEDED)
        .otherwise(SKIPPED)
    )


def _described(error: Exception) -> str:
    """Format an exception's type and message, stripping the stack frames that Spark embeds."""
    lines = [line for line in str(error).splitlines() if line and not line[0].isspace()]
    return f"{type(error).__name__}: {' '.join(lines)}"
