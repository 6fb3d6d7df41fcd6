"""Named load jobs. Each loads a data directory's landing zone into a new scratch location."""

from pyspark.sql import DataFrame, SparkSession

from ordergauge.ingest.loader import (
    QUARANTINE_TABLE,
    STRICT_LOAD,
    LoadOptions,
    load_landing,
    summarize_load,
    get_rejected_files,
    truncate_table,
)
from ordergauge.quality.counts import row_counts
from ordergauge.schemas import ORDERS_TABLE, raw_table_name
from ordergauge.sources.landing import resolve_landing_path
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import InputTables


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six raw tables and return counts of loaded files, rejected files and rows."""
    return summarize_load(_load(spark, data_dir))


def load_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six raw tables and return the rejected files with their rejection reasons."""
    return get_rejected_files(_load(spark, data_dir))


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows from all valid order files."""
    return _load_table(spark, data_dir, "orders")


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows from all valid order item files."""
    return _load_table(spark, data_dir, "order_items")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows from all valid customer files, preserving leading zeros in zip prefixes."""
    return _load_table(spark, data_dir, "customers")


def load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows from all valid seller files."""
    return _load_table(spark, data_dir, "sellers")


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows from all valid product files."""
    return _load_table(spark, data_dir, "products")


def load_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows from all valid review files, preserving free-text fields."""
    return _load_table(spark, data_dir, "order_reviews")


def load_products_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product files by header name, so files with a different column layout also load."""
    return _load_table(spark, data_dir, "products", by_header=True)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid records and return the quarantined records with their failure reasons."""
    return _load(spark, data_dir, LoadOptions(quarantine=True)).read(QUARANTINE_TABLE)


def reload_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a reload on a copy of the orders table and return the row count after each stage.

    Loading must be idempotent, and a load after truncation must reload all files.
    """
    landing_path = resolve_landing_path(spark, data_dir)
    raw_dir = new_scratch_path(spark, "raw")
    options = LoadOptions(tables=["orders"])
    with publishing(spark, raw_dir) as txn:
        txn.create(ORDERS_TABLE, InputTables(spark, data_dir).orders)
    snapshots = {
        "start": Store(spark, raw_dir),
        "load": load_landing(spark, landing_path, raw_dir, options),
        "load_again": load_landing(spark, landing_path, raw_dir, options),
        "truncate": truncate_table(spark, raw_dir, "orders"),
        "reload": load_landing(spark, landing_path, raw_dir, options),
    }
    orders_by_stage = {
        stage: snapshot.read(ORDERS_TABLE) for stage, snapshot in snapshots.items()
    }
    return row_counts(orders_by_stage, label="stage")


def _load(
    spark: SparkSession, data_dir: str, options: LoadOptions = STRICT_LOAD
) -> Store:
    return load_landing(
        spark,
        resolve_landing_path(spark, data_dir),
        new_scratch_path(spark, "raw"),
        options,
    )


def _load_table(
    spark: SparkSession, data_dir: str, table: str, by_header: bool = False
) -> DataFrame:
    return _load(spark, data_dir, LoadOptions([table], by_header)).read(
        raw_table_name(table)
    )
