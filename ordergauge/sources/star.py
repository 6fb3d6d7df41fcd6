"""Star schema access for reports, either read from stored tables or derived from raw tables."""

from functools import cached_property, partial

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
from ordergauge.operators.fact import FACT_TABLE, fact_rows
from ordergauge.operators.hot_keys import ANY_ORDER, NO_ORDER, HotKeys
from ordergauge.operators.joins import get_distinct_keys, semi_join, skew_join
from ordergauge.operators.tallies import (
    COUNT_COLUMNS,
    fact_to_counts,
    aggregate_raw_counts,
)
from ordergauge.sources.scratch import materialize
from ordergauge.sources.store import Store
from ordergauge.sources.tables import InputTables

_PROBE_ITEM_COUNT = 50


class DerivedStar:
    """A star schema defined as views over the raw tables, with no build step required."""

    def __init__(self, raw_tables: InputTables, calendar: Calendar = CALENDAR):
        self._raw = raw_tables
        self._calendar = calendar

    def fact(self) -> DataFrame:
        return fact_rows(*self._joined, hot=self._hot_orders)

    def tallies(self, *group_cols: str) -> DataFrame:
        # Grouping by order alone takes one shuffle regardless of skew, so skip hot key sampling.
        return aggregate_raw_counts(
            *self._joined, group_cols, hot=self._hot_orders if group_cols else ANY_ORDER
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        return dimension.rows(self._raw.table(dimension.source))

    def dates(self) -> DataFrame:
        return self._calendar.rows(self._raw.spark)

    def wide_fact(self) -> DataFrame:
        """Return the denormalized fact table.

        Dimensions are joined to orders and items first, so fact rows are never shuffled.
        """
        hot_keys, raw_tables = self._hot_orders, self._raw
        # Materialize the two small dimensions so Spark knows their size and can broadcast them.
        tasks = [partial(materialize, self.dimension(dim)) for dim in (SELLER, PRODUCT)]
        sellers_df, products_df = run_concurrently(raw_tables.spark, tasks)
        orders_df = skew_join(
            hot_keys.salted(raw_tables.orders),
            self.dimension(CUSTOMER),
            CUSTOMER.key,
            "left",
        )
        items_df = skew_join(
            hot_keys.salted(raw_tables.items), sellers_df, SELLER.key, "left"
        )
        items_df = skew_join(items_df, products_df, PRODUCT.key, "left")
        attributes = [name for dimension in DIMENSIONS for name in dimension.attributes]
        return fact_rows(
            orders_df, items_df, raw_tables.reviews, *attributes, hot=hot_keys
        )

    def some_fact_rows(self, num_rows: int) -> DataFrame:
        """Return up to ``num_rows`` fact rows, joining only a few order IDs that have items."""
        order_ids = []
        # The first few items are almost always enough. Fall back to a full scan otherwise.
        for items_df in (
            self._raw.items.limit(_PROBE_ITEM_COUNT * num_rows),
            self._raw.items,
        ):
            if len(order_ids) < num_rows:
                matched_df = semi_join(
                    self._raw.orders,
                    get_distinct_keys(items_df, "order_id"),
                    "order_id",
                )
                order_ids = [
                    row.order_id for row in matched_df.select("order_id").take(num_rows)
                ]
        filtered_dfs = [
            df.where(F.col("order_id").isin(order_ids)) for df in self._joined
        ]
        return fact_rows(*filtered_dfs, hot=NO_ORDER).limit(num_rows)

    @property
    def _joined(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self._raw.orders, self._raw.items, self._raw.reviews

    @cached_property
    def _hot_orders(self) -> HotKeys:
        return HotKeys.sampled("order_id", *self._joined)


class StoredStar:
    """A published snapshot of the analytics tables. Counts need only a scan, with no joins."""

    def __init__(self, store: Store):
        self._store = store

    def fact(self) -> DataFrame:
        return self._store.read(FACT_TABLE)

    def tallies(self, *group_cols: str) -> DataFrame:
        return fact_to_counts(self.fact()).select(
            "order_id", *group_cols, *COUNT_COLUMNS
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._store.read(dimension.name)

    def dates(self) -> DataFrame:
        return self._store.read(DATE_TABLE)

    def wide_fact(self) -> DataFrame:
        df = self.fact()
        for dimension in DIMENSIONS:
            df = skew_join(df, self.dimension(dimension), dimension.key, "left")
        return df

    def some_fact_rows(self, num_rows: int) -> DataFrame:
        return self.fact().limit(num_rows)


Star = DerivedStar | StoredStar


def open_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema stored in ``data_dir``, or derive it from the raw tables if absent."""
    inputs = InputTables(spark, data_dir)
    return (
        StoredStar(inputs.store) if FACT_TABLE in inputs.store else DerivedStar(inputs)
    )
