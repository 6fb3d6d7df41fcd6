"""Merge changes into stored tables, rewriting only the affected folders."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import is_delete
from ordergauge.functions.times import month_of
from ordergauge.ingest import validation
from ordergauge.operators.dimensions import SELLER
from ordergauge.operators.joins import bloom_semi_join, anti_join
from ordergauge.plans.star import build_dimension
from ordergauge.schemas import (
    ORDER_CHANGES,
    ORDERS,
    ORDERS_TABLE,
    RAW_PARTITION_COLUMNS,
)
from ordergauge.sources.keyed_log import MOST_FOLDERS, BucketedLog
from ordergauge.sources.landing import (
    in_table_folders,
    resolve_landing_path,
    open_landing,
)
from ordergauge.sources.scratch import new_scratch_path, workspace
from ordergauge.sources.store import (
    Transaction,
    Months,
    Store,
    partition_of,
    publishing,
)
from ordergauge.sources.tables import InputTables

_ORDER_MONTHS = BucketedLog("order_months", condense=lambda df: df.distinct())


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the highest-id change per non-null order id, which determines the final state."""
    latest = F.max_by(F.struct(*ORDER_CHANGES.names), "change_id")
    keyed_changes = changes.where(F.col("order_id").isNotNull())
    return (
        keyed_changes.groupBy("order_id").agg(latest.alias("latest")).select("latest.*")
    )


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Filter out deletes and select the order columns."""
    return changes.where(~is_delete()).select(*ORDERS.names)


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes, leaving at most one row per changed order and other orders untouched."""
    latest = latest_changes(changes)
    return anti_join(orders, latest, "order_id").unionByName(get_upsert_rows(latest))


def collect_distinct_months(df: DataFrame, time_col: str) -> Months:
    """Collect a column's distinct months. Their low cardinality makes this safe for the driver."""
    return [row[0] for row in df.select(month_of(time_col)).distinct().collect()]


def upsert(
    txn: Transaction,
    table: str,
    key_col: str,
    keys_df: DataFrame,
    source_df: DataFrame,
    months: Months | None = None,
    scan_folders: Collection[str] | None = None,
) -> None:
    """Delete all stored rows whose key is in ``keys_df`` and insert ``source_df``.

    If the affected ``months`` are given, other partitions are pruned, and folders are rewritten
    only if they contain a matching key or their partition needs compaction. Callers that know
    which folders may contain the keys can pass ``scan_folders`` to restrict the lookup to those.
    """
    if months is None:
        merged = source_df.unionByName(anti_join(txn.read(table), keys_df, key_col))
        txn.replace(table, merged, by_month=txn.month_column(table))
    elif months or scan_folders:
        scan_folders = (
            txn.folders_in(table, months) if scan_folders is None else scan_folders
        )
        target_df = txn.take_folders(
            table,
            _find_stale_folders(txn, table, key_col, keys_df, months, scan_folders),
        )
        txn.append(table, source_df.unionByName(anti_join(target_df, keys_df, key_col)))


def _find_stale_folders(
    store: Store,
    table: str,
    key_col: str,
    keys_df: DataFrame,
    months: Months,
    scan_folders: Collection[str],
) -> list[str]:
    """Return the folders that contain a matching key or need compaction.

    Only the key column is read, and one value is collected per matching folder.
    """
    suffixes = ()
    if scan_folders:
        suffix = F.regexp_extract("_metadata.file_path", "(/[^/]+/[^/]+)/[^/]+$", 1)
        stored_keys = store.read_folders(table, scan_folders).select(
            key_col, suffix.alias("_folder")
        )
        matches = (
            bloom_semi_join(stored_keys, keys_df, key_col).select("_folder").distinct()
        )
        suffixes = tuple(row[0] for row in matches.collect())
    folders = store.folders_in(table, {*months, *map(partition_of, suffixes)})
    counts = Counter(map(partition_of, folders))
    return [
        f
        for f in folders
        if f.endswith(suffixes) or counts[partition_of(f)] >= MOST_FOLDERS
    ]


def merge_order_changes(spark: SparkSession, raw_dir: str, changes: DataFrame) -> Store:
    """Merge changes into the stored orders atomically and idempotently.

    A change does not identify the monthly partitions of its order's existing rows, so they are
    looked up in an index. Each loaded folder is indexed once, by the first merge after the load.
    That merge scans the folder directly, which is cheaper than reading its index entries back and
    then scanning it.
    """
    with workspace(spark) as materializer, publishing(spark, raw_dir) as txn:
        latest, months, scan_folders = materializer(latest_changes(changes)), None, None
        if txn.month_column(ORDERS_TABLE):
            months, scan_folders = _lookup_and_update_month_index(txn, latest)
        upsert(
            txn,
            ORDERS_TABLE,
            "order_id",
            latest,
            get_upsert_rows(latest),
            months,
            scan_folders,
        )
    return Store(spark, raw_dir)


def _lookup_and_update_month_index(
    txn: Transaction, latest: DataFrame
) -> tuple[Months, list[str]]:
    """Look up the changed orders and update the index to the version that ``txn`` will commit.

    Returns the affected months (found in the index or receiving a row) and the folders to scan:
    those in the affected months plus any that were not yet indexed.
    """
    progress = txn.progress(_ORDER_MONTHS.table) or {"version": 0}
    indexed = Store(txn.spark, txn.location, progress["version"])
    index_cols = "order_id", txn.partitioning(ORDERS_TABLE).alias("order_month")
    inserted = get_upsert_rows(latest).select(*index_cols)
    unindexed = (
        txn.read_unshared(ORDERS_TABLE, indexed).select(*index_cols).union(inserted)
    )
    existing_entries = _ORDER_MONTHS.exchange(txn, unindexed.distinct(), latest)
    txn.record_progress(_ORDER_MONTHS.table, version=txn.version + 1)

    months = collect_distinct_months(
        existing_entries.unionByName(inserted), "order_month"
    )
    indexed_folders = (
        set(indexed.folders(ORDERS_TABLE)) if ORDERS_TABLE in indexed else set()
    )
    folders = txn.folders(ORDERS_TABLE)
    return months, [
        f for f in folders if f not in indexed_folders or partition_of(f) in months
    ]


def refresh_sellers(spark: SparkSession, landing: str, analytics_dir: str) -> Store:
    """Upsert each seller's latest record from valid landing files into the seller dimension."""
    tables = ["sellers"]
    arrival_cols = ("landed_at", "file_path", "record_no")
    with workspace(spark) as materializer, publishing(spark, analytics_dir) as txn:
        landing_zone = open_landing(spark, landing)
        records = landing_zone.records(
            lambda df: df.where(in_table_folders(tables)), materializer
        )
        validated = validation.with_validation_errors(
            validation.bind_by_position(records, tables), tables
        )
        valid_records = validation.records_of_clean_files(
            validated, materializer(validation.summarize_file_validation(validated))
        )
        sellers = validation.parse_typed_rows(valid_records, "sellers", *arrival_cols)
        latest = F.max_by(F.struct(*SELLER.columns), F.struct(*arrival_cols))
        per_seller = (
            sellers.dropna(subset=SELLER.key)
            .groupBy(SELLER.key)
            .agg(latest.alias("last"))
        )
        latest_sellers = materializer(per_seller.select("last.*"))
        upsert(txn, SELLER.name, SELLER.key, latest_sellers, latest_sellers)
    return Store(spark, analytics_dir)


def orders_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending changes into a scratch copy of the orders table and return the result."""
    raw = InputTables(spark, data_dir)
    raw_dir = new_scratch_path(spark, "raw")
    with publishing(spark, raw_dir) as txn:
        txn.create(
            ORDERS_TABLE, raw.orders, by_month=RAW_PARTITION_COLUMNS[ORDERS_TABLE]
        )
    return merge_order_changes(spark, raw_dir, raw.changes).read(ORDERS_TABLE)


def dim_seller_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension, refresh it from the landing files and return it."""
    analytics_dir = new_scratch_path(spark, "analytics")
    build_dimension(spark, data_dir, analytics_dir, SELLER)
    return refresh_sellers(
        spark, resolve_landing_path(spark, data_dir), analytics_dir
    ).read(SELLER.name)
