"""Read the input tables from a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordergauge.schemas import INPUT_SCHEMAS, RAW_SCHEMAS, raw_table_name
from ordergauge.sources import files
from ordergauge.sources.store import Store


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


class InputTables:
    """The tables in ``data_dir``, read with their declared schemas.

    The directory is either a store written by a load job or contains one ``NAME.parquet`` per table.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.store = Store(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        if name in self.store:
            return self.store.read(name)
        path = table_path(self.store.location, name)
        return files.read_parquet(self.spark, INPUT_SCHEMAS[name], path)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return all six raw tables, keyed by name without the ``raw_`` prefix."""
        return {table: self.table(raw_table_name(table)) for table in RAW_SCHEMAS}

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("raw_order_items")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("raw_order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("raw_sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @cached_property
    def changes(self) -> DataFrame:
        return self.table("order_changes")
