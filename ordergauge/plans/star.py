"""Build and write the star schema: four dimensions and the fact table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.concurrency import run_concurrently
from ordergauge.operators.dimensions import (
    CALENDAR,
    CUSTOMER,
    DATE_TABLE,
    DIMENSIONS,
    PRODUCT,
    SELLER,
    Calendar,
    Dimension,
)
from ordergauge.operators.fact import (
    DATE_VIEW_COLUMNS,
    FACT_TABLE,
    STATUS_VIEW_COLUMNS,
    fact_rows,
    build_item_grain_fact,
)
from ordergauge.operators.frames import union_all
from ordergauge.operators.hot_keys import NO_ORDER
from ordergauge.operators.joins import find_new_rows
from ordergauge.operators.tallies import roll_up_counts
from ordergauge.quality.counts import row_counts
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.star import DerivedStar, Star, StoredStar
from ordergauge.sources.store import Transaction, Store, publishing
from ordergauge.sources.tables import InputTables

DIMENSION_TABLES: Sequence[str] = (
    *(dimension.name for dimension in DIMENSIONS),
    DATE_TABLE,
)

# Partition by purchase month: trend reports read a range of months and refreshes rewrite a few.
FACT_PARTITION_COLUMN = "order_date"

# Progress keys for the raw table version last processed by the full build, the dimensions and the
# fact restatement. BUILT_FROM also records the star schema's own version after that build.
BUILT_FROM = "full_build"
DIMENSIONS_FROM = "dimensions"
FACT_FROM = "restated_fact"


def build_star(
    spark: SparkSession,
    raw_dir: str,
    analytics_dir: str,
    *,
    overwrite_dimensions: bool = False,
    calendar: Calendar = CALENDAR,
) -> Store:
    """Build all five tables from the raw tables and publish them atomically.

    The fact table is always replaced. Dimensions may contain upserts missing from the raw tables,
    so the job fails if any already exist unless ``overwrite_dimensions`` is set.
    """
    raw = InputTables(spark, raw_dir)
    with publishing(spark, analytics_dir) as txn:
        if not overwrite_dimensions:
            txn.refuse_existing(*DIMENSION_TABLES)
        write_tables(
            txn,
            get_star_tables(DerivedStar(raw, calendar)),
            {FACT_TABLE: FACT_PARTITION_COLUMN},
        )
        txn.record_progress(
            BUILT_FROM, raw_version=raw.store.version, version=txn.version + 1
        )
        for progress_key in (DIMENSIONS_FROM, FACT_FROM):
            txn.record_progress(progress_key, raw_version=raw.store.version)
    return Store(spark, analytics_dir)


def append_new_dimension_members(txn: Transaction, raw: Store) -> None:
    """Append the customers, sellers and products loaded since the last dimension update.

    Without them, every report that joins a dimension would drop the newly appended fact rows.
    """
    previous_snapshot = Store(
        raw.spark, raw.location, txn.progress(DIMENSIONS_FROM)["raw_version"]
    )

    def append_members(dimension: Dimension) -> None:
        incoming_df = raw.read_unshared(dimension.source, previous_snapshot).select(
            *dimension.columns
        )
        txn.append(dimension.name, find_new_rows(incoming_df, txn.read(dimension.name)))

    changed_dims = [
        dim for dim in DIMENSIONS if raw.differs(dim.source, previous_snapshot)
    ]
    run_concurrently(
        raw.spark, [partial(append_members, dimension) for dimension in changed_dims]
    )
    txn.record_progress(DIMENSIONS_FROM, raw_version=raw.version)


def build_dimension(
    spark: SparkSession,
    raw_dir: str,
    analytics_dir: str,
    dimension: Dimension,
    *,
    overwrite: bool = False,
) -> Store:
    """Build one dimension. An existing table is replaced only if ``overwrite`` is set."""
    dim_df = DerivedStar(InputTables(spark, raw_dir)).dimension(dimension)
    with publishing(spark, analytics_dir) as txn:
        txn.create(dimension.name, dim_df, overwrite=overwrite)
    return Store(spark, analytics_dir)


def build_fact(
    spark: SparkSession, raw_dir: str, analytics_dir: str, *, overwrite: bool = False
) -> Store:
    """Build only the fact table. The old version stays readable until the new one is committed."""
    with publishing(spark, analytics_dir) as txn:
        if not overwrite:
            txn.refuse_existing(FACT_TABLE)
        txn.replace(
            FACT_TABLE,
            DerivedStar(InputTables(spark, raw_dir)).fact(),
            by_month=FACT_PARTITION_COLUMN,
        )
    return Store(spark, analytics_dir)


def ensure_fact(spark: SparkSession, raw_dir: str, analytics_dir: str) -> Store:
    """Build the fact table if it does not exist, as the baseline for incremental jobs."""
    analytics = Store(spark, analytics_dir)
    return (
        analytics
        if FACT_TABLE in analytics
        else build_fact(spark, raw_dir, analytics_dir)
    )


def ensure_empty_fact(spark: SparkSession, raw_dir: str, analytics_dir: str) -> None:
    """Create an empty fact table if none exists."""
    with publishing(spark, analytics_dir) as txn:
        if FACT_TABLE not in txn:
            raw = InputTables(spark, raw_dir)
            schema = fact_rows(raw.orders, raw.items, raw.reviews, hot=NO_ORDER).schema
            txn.declare(FACT_TABLE, schema, by_month=FACT_PARTITION_COLUMN)


def get_star_tables(star: Star) -> dict[str, DataFrame]:
    """Return the five star schema tables, keyed by name."""
    dimensions = {dimension.name: star.dimension(dimension) for dimension in DIMENSIONS}
    return {FACT_TABLE: star.fact(), **dimensions, DATE_TABLE: star.dates()}


def write_tables(
    txn: Transaction,
    tables: Mapping[str, DataFrame],
    by_month: Mapping[str, str] | None = None,
) -> None:
    """Create or replace several tables concurrently."""
    partition_columns = by_month or {}
    writes = [
        partial(txn.replace, name, df, by_month=partition_columns.get(name))
        for name, df in tables.items()
    ]
    run_concurrently(txn.spark, writes)


def count_star_rows(analytics: Store) -> DataFrame:
    """Return the row count of each stored table, plus per-flag counts for the fact table."""
    dim_counts = row_counts({name: analytics.read(name) for name in DIMENSION_TABLES})
    fact_counts = roll_up_counts(StoredStar(analytics).tallies()).withColumnRenamed(
        "fact_rows", "row_count"
    )
    return union_all([dim_counts, fact_counts.withColumn("tbl", F.lit(FACT_TABLE))])


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full star schema and return its row counts."""
    return count_star_rows(
        build_star(spark, data_dir, new_scratch_path(spark, "analytics"))
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension: distinct id, city and state."""
    return _stored_dimension(spark, data_dir, CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the seller dimension: distinct id, city and state."""
    return _stored_dimension(spark, data_dir, SELLER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension: distinct id and category."""
    return _stored_dimension(spark, data_dir, PRODUCT)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the fact table, and return it with status and full timestamps."""
    analytics = build_fact(
        spark, data_dir, new_scratch_path(spark, "analytics"), overwrite=True
    )
    return analytics.read(FACT_TABLE).select(*STATUS_VIEW_COLUMNS)


def fact_orders_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact table, and return it with its three join keys to the date dimension."""
    analytics = build_fact(spark, data_dir, new_scratch_path(spark, "analytics"))
    return analytics.read(FACT_TABLE).select(*DATE_VIEW_COLUMNS)


def fact_orders_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per item, using the latest review of each order."""
    raw = InputTables(spark, data_dir)
    return build_item_grain_fact(raw.orders, raw.items, raw.reviews)


def _stored_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    analytics = build_dimension(
        spark, data_dir, new_scratch_path(spark, "analytics"), dimension
    )
    return analytics.read(dimension.name)
