"""Uniqueness and referential integrity checks.

The source enforces no key constraints, so joins can silently duplicate or drop rows.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.operators.frames import explode_rows, union_all
from ordergauge.operators.joins import semi_join
from ordergauge.sources.scratch import materialize
from ordergauge.sources.tables import InputTables

# The columns that should uniquely identify a row of each raw table. Reviews are checked by
# order_id because a second review doubles the order's fact rows.
EXPECTED_UNIQUE_KEYS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_reviews": ("order_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
}

_KEY_COLUMNS = ("tbl", "key_value", "order_item_id")


class ForeignKeyCheck(NamedTuple):
    """Every value of ``column`` in ``source`` should also be in ``target``."""

    check_name: str
    source: str
    target: str
    column: str


FOREIGN_KEY_CHECKS = (
    ForeignKeyCheck("item_without_order", "order_items", "orders", "order_id"),
    ForeignKeyCheck("order_without_item", "orders", "order_items", "order_id"),
    ForeignKeyCheck("review_without_order", "order_reviews", "orders", "order_id"),
    ForeignKeyCheck("order_without_customer", "orders", "customers", "customer_id"),
    ForeignKeyCheck("item_without_seller", "order_items", "sellers", "seller_id"),
    ForeignKeyCheck("item_without_product", "order_items", "products", "product_id"),
)


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct row versions.

    Keys containing a null are ignored. One version means that the rows are exact duplicates.
    Keys are counted first, so full rows are compared only for the few duplicate keys.
    """
    keyed_tables = {name: _add_key_columns(name, df) for name, df in tables.items()}
    keys_df = union_all(df.select(*_KEY_COLUMNS) for df in keyed_tables.values())
    duplicate_keys_df = materialize(
        keys_df.groupBy(*_KEY_COLUMNS).count().where(F.col("count") > 1)
    )
    versions_df = union_all(
        _count_row_copies(df, duplicate_keys_df.where(F.col("tbl") == name))
        for name, df in keyed_tables.items()
    )
    return versions_df.groupBy(*_KEY_COLUMNS).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )


def _add_key_columns(table: str, df: DataFrame) -> DataFrame:
    id_column, *extra_columns = EXPECTED_UNIQUE_KEYS[table]
    item_id = F.col(extra_columns[0]) if extra_columns else F.lit(None).cast("long")
    non_null_df = df.dropna(subset=EXPECTED_UNIQUE_KEYS[table])
    return non_null_df.withColumns(
        dict(zip(_KEY_COLUMNS, (F.lit(table), F.col(id_column), item_id), strict=True))
    )


def _count_row_copies(df: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row that has a duplicate key."""
    key = F.struct("key_value", "order_item_id")
    matched_df = semi_join(
        df.withColumn("key", key), duplicate_keys_df.withColumn("key", key), "key"
    )
    return matched_df.groupBy(*df.columns).count().select(*_KEY_COLUMNS, "count")


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys missing from their target table, with row counts. Nulls never match.

    All keys are counted per table in one aggregation, so the six checks share a scan and a shuffle.
    """
    keys_df = union_all(_select_foreign_keys(table, df) for table, df in tables.items())
    key_counts = keys_df.groupBy("column", "key_value").agg(
        *[F.count_if(F.col("tbl") == table).alias(table) for table in tables]
    )
    is_null_key = F.col("key_value").isNull()
    checks = explode_rows(
        {
            "check_name": F.lit(check.check_name),
            "key_value": F.col("key_value"),
            "row_count": F.when(
                (F.col("column") == check.column)
                & (is_null_key | (F.col(check.target) == 0)),
                F.col(check.source),
            ),
        }
        for check in FOREIGN_KEY_CHECKS
    )
    return key_counts.select(checks).where(F.col("row_count") > 0)


def _select_foreign_keys(table: str, df: DataFrame) -> DataFrame:
    columns = sorted(
        {
            check.column
            for check in FOREIGN_KEY_CHECKS
            if table in (check.source, check.target)
        }
    )
    keys = explode_rows(
        {"column": F.lit(name), "key_value": F.col(name)} for name in columns
    )
    return df.select(F.lit(table).alias("tbl"), keys)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw tables and whether their rows are identical."""
    return repeated_keys(InputTables(spark, data_dir).raw_tables())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan keys and the number of rows an inner join would drop for each."""
    return find_orphan_keys(InputTables(spark, data_dir).raw_tables())
