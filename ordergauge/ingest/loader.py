"""Load landed files into the raw tables, each file at most once.

Rows and the load history are committed atomically. An interrupted load therefore publishes
nothing, and the next load reprocesses the same files.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.concurrency import run_concurrently
from ordergauge.functions.delimited import CSV, FileFormat
from ordergauge.functions.rates import total
from ordergauge.functions.times import time_literal
from ordergauge.ingest import validation
from ordergauge.operators.frames import union_all
from ordergauge.operators.joins import get_distinct_keys, semi_join, anti_join
from ordergauge.quality.counts import column_profile, row_counts
from ordergauge.schemas import (
    LOAD_HISTORY,
    QUARANTINE,
    QUARANTINE_PIECES,
    RAW_PARTITION_COLUMNS,
    RAW_SCHEMAS,
    raw_table_name,
)
from ordergauge.sources.landing import (
    LandedFile,
    LandingArchive,
    LandingFolder,
    LandingZone,
    folder_name,
    in_table_folders,
    is_continuation,
    open_landing,
)
from ordergauge.sources.scratch import Materializer, workspace
from ordergauge.sources.store import Transaction, Store, publishing

log = logging.getLogger(__name__)

HISTORY_TABLE = "load_history"
QUARANTINE_TABLE = "quarantine"
PIECES_TABLE = "quarantine_pieces"

LOADED = "LOADED"
PARTLY_LOADED = "PARTLY_LOADED"
REFUSED = "REFUSED"
UNASSIGNED = "UNASSIGNED"


class CountMismatchError(RuntimeError):
    """Raised when the written and validated row counts differ. Nothing is committed."""


@dataclass(frozen=True)
class LoadOptions:
    """Options that control which tables are loaded and how files are parsed.

    ``by_header`` maps fields to columns by each file's header instead of by position.
    ``quarantine`` quarantines invalid records and loads the rest, instead of rejecting the file.
    ``file_names`` maps each table to a file name pattern, for a landing folder without subfolders.
    """

    tables: Sequence[str] = tuple(RAW_SCHEMAS)
    by_header: bool = False
    quarantine: bool = False
    form: FileFormat = CSV
    file_names: Mapping[str, str] | None = None

    def __post_init__(self):
        if self.by_header and not self.form.header_lines:
            raise ValueError("files without a header cannot be bound by it")

    def zone(self, spark: SparkSession, landing_path: str) -> LandingZone:
        return open_landing(spark, landing_path, self.form, self.file_names)


STRICT_LOAD = LoadOptions()


def load_landing(
    spark: SparkSession,
    landing_path: str,
    raw_dir: str,
    options: LoadOptions = STRICT_LOAD,
) -> Store:
    """Append a landing zone's pending files to the tables in ``raw_dir``.

    Rejected files are retried on every load, since the sender may have fixed them.
    """
    with publishing(spark, raw_dir) as txn:
        load_pending(txn, options.zone(spark, landing_path), options)
    return Store(spark, raw_dir)


def load_file(
    spark: SparkSession,
    path: str,
    table: str,
    raw_dir: str,
    by_header: bool = False,
    quarantine: bool = False,
    form: FileFormat = CSV,
) -> Store:
    """Load a file from any path into a raw table, unless that file name is already loaded there."""
    options = LoadOptions([table], by_header, quarantine, form)
    with publishing(spark, raw_dir) as txn:
        load_pending(txn, LandedFile(spark, path, table, form), options)
    return Store(spark, raw_dir)


def load_pending(
    draft: Transaction,
    zone: LandingZone,
    options: LoadOptions,
    landed_by: datetime | None = None,
    listing: DataFrame | None = None,
) -> None:
    """Load a zone's pending files in a transaction, up to the optional ``landed_by`` cutoff.

    Applying the cutoff to an archive requires a scan. To avoid it, loads with different cutoffs
    can share a materialized ``listing`` with ``file_path`` and ``landed_at``. Files missing from
    that listing stay pending.
    """
    declare_tables(draft, options.tables)
    with workspace(draft.spark) as materialize:
        filter_pending = partial(
            _filter_pending_files, draft, landed_by, listing, materialize
        )
        unread_summaries = []
        if isinstance(zone, LandingFolder):
            zone = zone.limited_to(zone.listing(materialize))
            unread_summaries.append(
                _summarize_unread_files(filter_pending(zone.listing()), options.tables)
            )

        def select_files(candidates: DataFrame) -> DataFrame:
            pending = filter_pending(candidates.where(in_table_folders(options.tables)))
            # Materialize so that validation and each table write do not rescan the whole archive.
            return (
                materialize(pending)
                if landed_by and isinstance(zone, LandingArchive)
                else pending
            )

        validated_records = _validate_records(
            zone.records(select_files, materialize), options, materialize
        )
        attempts = union_all(
            [_summarize_read_files(validated_records, options), *unread_summaries]
        ).withColumns(
            {"load_no": F.lit(draft.version + 1), "attempted_at": F.current_timestamp()}
        )
        _write_rows(
            draft, validated_records, draft.append(HISTORY_TABLE, attempts), options
        )


def declare_tables(draft: Transaction, tables: Sequence[str]) -> None:
    """Create empty raw, load history and quarantine tables if they do not exist."""
    for table in tables:
        draft.declare(
            raw_table_name(table),
            RAW_SCHEMAS[table],
            by_month=RAW_PARTITION_COLUMNS.get(raw_table_name(table)),
        )
    draft.declare(HISTORY_TABLE, LOAD_HISTORY)
    draft.declare(QUARANTINE_TABLE, QUARANTINE)
    draft.declare(PIECES_TABLE, QUARANTINE_PIECES)


def truncate_table(spark: SparkSession, raw_dir: str, table: str) -> Store:
    """Truncate a raw table and clear its history and quarantine rows, forcing a full reload."""
    with publishing(spark, raw_dir) as txn:
        txn.truncate(raw_table_name(table))
        for audit_table in (HISTORY_TABLE, QUARANTINE_TABLE, PIECES_TABLE):
            if audit_table in txn and txn.folders(audit_table):
                txn.replace(
                    audit_table, txn.read(audit_table).where(~in_table_folders([table]))
                )
    return Store(spark, raw_dir)


def load_history(raw: Store) -> DataFrame:
    """Return the latest load attempt for each file."""
    attempts = raw.read(HISTORY_TABLE)
    latest = F.max_by(F.struct(*attempts.columns), "load_no")
    return attempts.groupBy("file_path").agg(latest.alias("latest")).select("latest.*")


def get_rejected_files(raw: Store) -> DataFrame:
    """Return each rejected file with its first invalid record and the rejection reason."""
    rejected_files = load_history(raw).where(F.col("status") == REFUSED)
    return rejected_files.drop("status", "rows_loaded", "load_no", "attempted_at")


def summarize_load(raw: Store, tables: Sequence[str] = tuple(RAW_SCHEMAS)) -> DataFrame:
    """Count loaded files, rejected files and stored rows per table."""
    table_counts = row_counts(
        {table: raw.read(raw_table_name(table)) for table in tables}
    )
    file_statuses = (
        load_history(raw).where(F.col("tbl").isin(*tables)).select("tbl", "status")
    )
    return (
        union_all([table_counts, file_statuses])
        .groupBy("tbl")
        .agg(
            F.count_if(F.col("status") != REFUSED).alias("files_loaded"),
            F.count_if(F.col("status") == REFUSED).alias("files_refused"),
            total("row_count").alias("row_count"),
        )
    )


def profile_loaded_columns(
    raw: Store, tables: Sequence[str] = tuple(RAW_SCHEMAS)
) -> DataFrame:
    """Compute statistics for every loaded column, for reconciliation against the source."""
    return column_profile({table: raw.read(raw_table_name(table)) for table in tables})


def _filter_pending_files(
    raw: Store,
    landed_by: datetime | None,
    listing: DataFrame | None,
    keep: Materializer,
    candidates: DataFrame,
) -> DataFrame:
    excluded_files = (
        raw.read(HISTORY_TABLE).where(F.col("status") != REFUSED).select("file_path")
    )
    if landed_by:
        is_after_cutoff = F.col("landed_at") > time_literal(landed_by)
        # Materialize the paths so Spark knows their size and can avoid shuffling the records.
        if listing is not None:
            landed_files = listing.where(
                F.col("landed_at").isNull() | ~is_after_cutoff
            ).select("file_path")
            pending_files = keep(anti_join(landed_files, excluded_files, "file_path"))
            return semi_join(candidates, pending_files, "file_path")
        newer_files = get_distinct_keys(candidates.where(is_after_cutoff), "file_path")
        excluded_files = keep(excluded_files.union(newer_files))
    return anti_join(candidates, excluded_files, "file_path")


def _validate_records(
    records: DataFrame, options: LoadOptions, keep: Materializer
) -> DataFrame:
    if options.by_header:
        bound_records = validation.bind_by_header(
            records, options.tables, keep, options.form
        )
    else:
        bound_records = validation.bind_by_position(records, options.tables)
    return validation.with_validation_errors(
        bound_records, options.tables, options.form
    )


def _summarize_read_files(
    validated_records: DataFrame, options: LoadOptions
) -> DataFrame:
    error_status = PARTLY_LOADED if options.quarantine else REFUSED
    status = F.when(F.col("bad_records") == 0, LOADED).otherwise(error_status)
    valid_count = F.col("data_records") - F.col("bad_records")
    return validation.summarize_file_validation(validated_records).withColumns(
        {
            "tbl": folder_name(),
            "status": status,
            "rows_loaded": F.when(status == REFUSED, 0).otherwise(valid_count),
        }
    )


def _summarize_unread_files(listing: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Build load history rows for empty files and files that do not map to a table."""
    is_empty = in_table_folders(tables) & (F.col("size_bytes") == 0)
    count_columns = ("rows_loaded", "data_records", "bad_records")
    return listing.where(is_empty | ~in_table_folders(RAW_SCHEMAS)).select(
        "file_path",
        F.when(is_empty, folder_name()).alias("tbl"),
        F.when(is_empty, REFUSED).otherwise(UNASSIGNED).alias("status"),
        F.when(is_empty, "empty").alias("reason"),
        *[F.lit(0).cast("long").alias(name) for name in count_columns],
    )


def _write_rows(
    draft: Transaction,
    validated_records: DataFrame,
    file_results: DataFrame,
    options: LoadOptions,
) -> None:
    record_totals = total("rows_loaded").alias("good"), total("bad_records").alias(
        "bad"
    )
    rejected_count = F.count_if(F.col("status") == REFUSED).alias("refused")
    # At most one row per raw table is collected.
    table_stats = (
        file_results.dropna(subset="tbl")
        .groupBy("tbl")
        .agg(*record_totals, rejected_count)
        .collect()
    )
    if total_rejected := sum(stats.refused for stats in table_stats):
        log.warning(
            "files refused: %d; see table %s in %s",
            total_rejected,
            HISTORY_TABLE,
            draft.location,
        )
    if options.quarantine:
        valid_records, invalid_records = validation.split_valid_invalid(
            validated_records
        )
        quarantined_records = invalid_records.where(~is_continuation()).select(
            *QUARANTINE.names
        )
        writes = [
            (
                QUARANTINE_TABLE,
                quarantined_records,
                sum(stats.bad for stats in table_stats),
            )
        ]
        continuations = invalid_records.where(is_continuation()).select(
            *QUARANTINE_PIECES.names
        )
        writes.append((PIECES_TABLE, continuations, continuations.count()))
    else:
        valid_records, writes = (
            validation.records_of_clean_files(validated_records, file_results),
            [],
        )
    for stats in table_stats:
        rows = validation.parse_typed_rows(valid_records, stats.tbl, form=options.form)
        writes.append((raw_table_name(stats.tbl), rows, stats.good))
    run_concurrently(
        draft.spark,
        [partial(_append_and_verify_count, draft, *write) for write in writes],
    )


def _append_and_verify_count(
    draft: Transaction, table: str, rows: DataFrame, expected: int
) -> None:
    """Append rows and verify that the written row count matches the validated count."""
    written = draft.append(table, rows).count() if expected else 0
    if written != expected:
        raise CountMismatchError(
            f"{table}: validated {expected} rows but wrote {written}"
        )
