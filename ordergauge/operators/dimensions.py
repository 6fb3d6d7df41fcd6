"""The dimensions of the star schema."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.times import as_column, day_literal


@dataclass(frozen=True)
class Dimension:
    """A dimension that is a distinct projection of a raw table.

    Values are not cleaned, so an id with two cities in the source produces two rows and is
    double-counted in every report that joins it.
    """

    name: str
    source: str
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    def rows(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(*self.columns).distinct()


CUSTOMER = Dimension(
    "dim_customer", "raw_customers", "customer_id", ("customer_city", "customer_state")
)
SELLER = Dimension(
    "dim_seller", "raw_sellers", "seller_id", ("seller_city", "seller_state")
)
PRODUCT = Dimension(
    "dim_product", "raw_products", "product_id", ("product_category_name",)
)
DIMENSIONS = (CUSTOMER, SELLER, PRODUCT)

DATE_TABLE = "dim_date"


@dataclass(frozen=True)
class Calendar:
    """A contiguous date range. Its length is configured here and does not grow with the data."""

    first: date = date(2016, 1, 1)
    days: int = 1200

    @property
    def last(self) -> date:
        return self.first + timedelta(days=self.days - 1)

    def covers(self, day: Column | str) -> Column:
        return as_column(day).between(day_literal(self.first), day_literal(self.last))

    def rows(self, spark: SparkSession) -> DataFrame:
        day = F.date_add(day_literal(self.first), F.col("id").cast("int"))
        return spark.range(self.days, numPartitions=1).select(
            day.alias("date_key"),
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            F.dayofmonth(day).alias("day"),
            F.dayname(day).alias("day_of_week"),
        )


CALENDAR = Calendar()
