"""Incrementally ingest new files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from ordergauge.ingest.loader import (
    STRICT_LOAD,
    LoadOptions,
    declare_tables,
    load_history,
    load_pending,
)
from ordergauge.sources.landing import in_table_folders, resolve_landing_path
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.store import Store, publishing
from ordergauge.streaming.runner import MicroBatch, run_available_now


def watch_landing(
    spark: SparkSession,
    landing: str,
    raw_dir: str,
    options: LoadOptions = STRICT_LOAD,
    files_per_batch: int | None = None,
) -> int:
    """Load the files that have landed since the last run, in bounded micro-batches.

    The load history is shared with ``load_landing``, so no file is loaded twice across the two
    jobs. Unlike ``load_landing``, this job does not retry rejected files.
    """
    landing_zone = options.zone(spark, landing)
    with publishing(spark, raw_dir) as txn:
        declare_tables(txn, options.tables)

    def load_batch(batch: MicroBatch) -> None:
        load_pending(batch.draft, landing_zone.limited_to(batch.rows), options)

    file_stream = landing_zone.arrivals(files_per_batch).where(
        in_table_folders(options.tables)
    )
    return run_available_now(
        file_stream, raw_dir, f"landing-{'-'.join(sorted(options.tables))}", load_batch
    )


def stream_load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing zone into new raw tables and return the load status of each file."""
    raw_dir = new_scratch_path(spark, "raw")
    watch_landing(spark, resolve_landing_path(spark, data_dir), raw_dir)
    return load_history(Store(spark, raw_dir)).select(
        "file_path", "tbl", "status", "rows_loaded"
    )
