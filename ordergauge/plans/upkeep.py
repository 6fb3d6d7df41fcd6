"""Compact small files in the stored fact table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.concurrency import run_concurrently
from ordergauge.functions.rates import total
from ordergauge.functions.times import date_of, day_literal
from ordergauge.operators.fact import FACT_TABLE, fact_rows
from ordergauge.operators.frames import create_literal_df, union_all
from ordergauge.operators.tallies import fact_to_counts
from ordergauge.plans.star import build_fact
from ordergauge.sources.compaction import compact_table, get_file_sizes
from ordergauge.sources.scratch import new_scratch_path, workspace
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import InputTables
from ordergauge.streaming.fact_append import materialize_items_and_scores


def append_daily_batches(
    changes: DataFrame, raw: InputTables, analytics_dir: str
) -> Store:
    """Append fact rows for the changes, writing separate files per day to simulate daily runs."""
    spark = raw.spark
    dated_changes = changes.withColumn("day", date_of("changed_at"))
    with workspace(spark) as materialize, publishing(spark, analytics_dir) as txn:
        fact_df = fact_rows(
            dated_changes,
            *materialize_items_and_scores(changes, raw, materialize),
            "day"
        )
        # Sort by day so that reading one day can skip the data of the others.
        fact_df = materialize(
            fact_df.hint("rebalance", "day").sortWithinPartitions("day")
        )

        def append_day(day: date) -> None:
            txn.append(
                FACT_TABLE, fact_df.where(F.col("day") == day_literal(day)).drop("day")
            )

        days = fact_df.select("day").distinct().collect()
        run_concurrently(spark, [partial(append_day, row.day) for row in days])
    return Store(spark, analytics_dir)


def build_compaction_report(before: Store, after: Store) -> DataFrame:
    """Report each month's current fact row counts and file counts before and after compaction."""
    file_counts = [
        {
            "order_month": month and month.isoformat(),
            column: sum(map(len, sizes_by_dir.values())),
        }
        for column, snapshot in {"files_before": before, "files_after": after}.items()
        for month, sizes_by_dir in get_file_sizes(snapshot, FACT_TABLE).items()
    ]
    schema = "order_month date, files_before long, files_after long"
    file_counts_df = create_literal_df(after.spark, file_counts, schema)
    grouped = union_all(
        [fact_to_counts(after.read(FACT_TABLE)), file_counts_df]
    ).groupBy("order_month")
    columns = ("fact_rows", "perfect_rows", "files_before", "files_after")
    return grouped.agg(*[total(column).alias(column) for column in columns])


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, append pending changes in daily batches, and compact small files."""
    raw = InputTables(spark, data_dir)
    analytics_dir = new_scratch_path(spark, "analytics")
    build_fact(spark, data_dir, analytics_dir)
    uncompacted = append_daily_batches(raw.changes, raw, analytics_dir)
    return build_compaction_report(
        uncompacted, compact_table(spark, analytics_dir, FACT_TABLE)
    )
