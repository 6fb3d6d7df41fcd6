"""Build a star schema with strict many-to-one relationships, for tools that require them.

The standard dimensions have duplicate keys when the source lists an id with two cities, and omit
ids that appear only in the fact table. Joining them duplicates some fact rows and drops others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.rates import total
from ordergauge.operators.dimensions import DIMENSIONS, Dimension
from ordergauge.operators.fact import FACT_TABLE
from ordergauge.operators.frames import union_all
from ordergauge.plans.dashboard import check_relationship
from ordergauge.plans.star import FACT_PARTITION_COLUMN, write_tables
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.star import DerivedStar
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import InputTables

UNKNOWN = "unknown"

# Common attribute names used when the members of all dimensions are unioned.
_CONFORMED_COLUMN_NAMES = {
    "customer_city": "city",
    "customer_state": "state",
    "seller_city": "city",
    "seller_state": "state",
    "product_category_name": "category",
}


class BrokenRelationshipError(RuntimeError):
    """A fact row does not match exactly one row of a dimension. Nothing was published."""


def conform_star(spark: SparkSession, raw_dir: str, analytics_dir: str) -> Store:
    """Build the fact table and three dimensions so that each fact row matches one row in each."""
    raw = InputTables(spark, raw_dir)
    filled_keys = {dim.key: F.coalesce(dim.key, F.lit(UNKNOWN)) for dim in DIMENSIONS}
    conformed_df = DerivedStar(raw).fact().withColumns(filled_keys)
    with publishing(spark, analytics_dir) as txn:
        txn.replace(FACT_TABLE, conformed_df, by_month=FACT_PARTITION_COLUMN)
        fact_df = txn.read(FACT_TABLE)
        write_tables(
            txn,
            {
                dim.name: members(dim, raw.table(dim.source), fact_df)
                for dim in DIMENSIONS
            },
        )
        _validate_relationships(txn)
    return Store(spark, analytics_dir)


def members(
    dimension: Dimension, source_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return one row per dimension key with its most frequent combination of attributes.

    Ties are broken by attribute values in ascending order, nulls last. Keys that appear only in
    the fact table are flagged as ``inferred``.
    """
    source_counts = (
        source_df.dropna(subset=dimension.key).groupBy(*dimension.columns).count()
    )
    sort_keys = [-F.col("count")]
    for name in dimension.attributes:
        sort_keys += [F.col(name).isNull(), F.col(name)]
    most_frequent = F.min(F.when(F.col("count").isNotNull(), F.struct(*sort_keys)))
    grouped = union_all(
        [source_counts, fact_df.select(dimension.key).distinct()]
    ).groupBy(dimension.key)
    attributes = [most_frequent[name].alias(name) for name in dimension.attributes]
    return grouped.agg(*attributes, most_frequent.isNull().alias("inferred"))


def count_member_references(star: Store) -> DataFrame:
    """Return the members of all three dimensions with the number of fact rows referencing each."""

    def count_references(dimension: Dimension) -> DataFrame:
        fact_counts = star.read(FACT_TABLE).groupBy(dimension.key).count()
        return (
            star.read(dimension.name)
            .join(fact_counts, dimension.key, "left")
            .withColumnsRenamed({dimension.key: "member_id", **_CONFORMED_COLUMN_NAMES})
            .withColumn("dimension", F.lit(dimension.name))
        )

    return union_all(map(count_references, DIMENSIONS)).select(
        *["dimension", "member_id", "city", "state", "category", "inferred"],
        F.coalesce("count", F.lit(0)).alias("fact_rows"),
    )


def _validate_relationships(star: Store) -> None:
    fact_df = star.read(FACT_TABLE)
    checks = (
        check_relationship(dim.name, star.read(dim.name), dim.key, fact_df, dim.key)
        for dim in DIMENSIONS
    )
    violations = (
        union_all(checks)
        .agg(total("repeated_keys"), total("unmatched_fact_rows"))
        .first()
    )
    if any(violations):
        raise BrokenRelationshipError(
            "{} repeated ids, {} unmatched fact rows".format(*violations)
        )


def conform_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema with conformed keys and return fact row counts per dimension member."""
    return count_member_references(
        conform_star(spark, data_dir, new_scratch_path(spark, "conformed"))
    )
