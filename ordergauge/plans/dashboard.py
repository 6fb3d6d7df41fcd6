"""Export data for a dashboard tool, either as the full model or as one small dataset per visual."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.rates import percent, total
from ordergauge.operators.dimensions import DATE_TABLE, DIMENSIONS, PRODUCT, SELLER
from ordergauge.operators.fact import FACT_TABLE
from ordergauge.operators.frames import explode_rows, union_all
from ordergauge.operators.tallies import roll_up_counts, sum_count_columns, total_orders
from ordergauge.plans.star import get_star_tables
from ordergauge.reports.kpi import aggregate_by_attribute
from ordergauge.reports.trends import aggregate_by_calendar
from ordergauge.sources.exports import Export, export_tables
from ordergauge.sources.scratch import new_scratch_path, workspace
from ordergauge.sources.star import Star, open_star

VISUALS = ("card", "seller_state", "category", "month")


def export_model(spark: SparkSession, source_dir: str, export_dir: str) -> Export:
    """Export the fact table and the four dimensions, replacing the previous export."""
    return export_tables(
        spark, get_star_tables(open_star(spark, source_dir)), export_dir
    )


def check_relationships(export: Export) -> DataFrame:
    """Count violations of the many-to-one relationship from the fact table to each dimension."""
    relationships = [
        (dimension.name, dimension.key, dimension.key) for dimension in DIMENSIONS
    ]
    relationships.append((DATE_TABLE, "date_key", "order_date"))
    fact_df = export.read(FACT_TABLE)
    return union_all(
        check_relationship(name, export.read(name), dim_key, fact_df, fact_key)
        for name, dim_key, fact_key in relationships
    )


def check_relationship(
    name: str, dim_df: DataFrame, dim_key: str, fact_df: DataFrame, fact_key: str
) -> DataFrame:
    """Return one row counting a dimension's duplicate keys and unmatched fact rows."""
    dim_counts = dim_df.groupBy(F.col(dim_key).alias("key")).agg(
        F.count("*").alias("listed")
    )
    fact_counts = fact_df.groupBy(F.col(fact_key).alias("key")).agg(
        F.count("*").alias("used")
    )
    return dim_counts.join(fact_counts, "key", "full").agg(
        F.lit(name).alias("dimension"),
        total("listed").alias("dim_rows"),
        F.count_if(F.col("key").isNotNull() & (F.col("listed") > 1)).alias(
            "repeated_keys"
        ),
        total("used").alias("fact_rows"),
        total("used", F.col("listed").isNull()).alias("unmatched_fact_rows"),
    )


def refresh_visuals(spark: SparkSession, source_dir: str, output_dir: str) -> Export:
    """Export one dataset per visual. All are derived from a single scan of the fact rows and
    published atomically, so the cards and the charts stay consistent."""
    star = open_star(spark, source_dir)
    with workspace(spark) as materialize:
        return export_tables(
            spark,
            build_visual_datasets(materialize(compute_marginal_counts(star)), star),
            output_dir,
        )


def compute_marginal_counts(star: Star) -> DataFrame:
    """Aggregate counts separately by seller, product and day using grouping sets.

    In each grouping set the other two keys are null. ``per_day`` flags the daily rows.
    """
    keys = ("seller_id", "product_id", "order_date")
    grouped = star.tallies(*keys).groupingSets([[key] for key in keys], *keys)
    return grouped.agg(
        (F.grouping("order_date") == 0).alias("per_day"), *sum_count_columns()
    )


def build_visual_datasets(
    marginal_counts: DataFrame, star: Star
) -> dict[str, DataFrame]:
    """Build each visual's labels, volumes and percentages from the marginal counts."""
    cards = explode_rows(
        {"test": F.lit(metric), "passing": F.col(f"{metric}_rows")}
        for metric in ("on_time", "satisfied", "perfect")
    )
    overall = (
        roll_up_counts(marginal_counts.where("per_day"))
        .where("fact_rows > 0")
        .select("fact_rows", cards)
    )
    states = aggregate_by_attribute(
        marginal_counts, star.dimension(SELLER), "seller_id", "seller_state"
    )
    categories = aggregate_by_attribute(
        marginal_counts, star.dimension(PRODUCT), "product_id", "product_category_name"
    )
    months = aggregate_by_calendar(marginal_counts, star.dates(), "year", "month")
    return {
        "card": _build_series(overall, F.col("test"), "passing"),
        "seller_state": _build_series(states, F.col("seller_state"), "perfect_rows"),
        "category": _build_series(
            categories, F.col("product_category_name"), "on_time_rows"
        ),
        "month": _build_series(
            months, F.format_string("%04d-%02d", "year", "month"), "perfect_rows"
        ),
    }


def _build_series(
    counts_df: DataFrame, label: Column, numerator_column: str
) -> DataFrame:
    pct = percent(numerator_column, "fact_rows")
    return counts_df.select(label.alias("label"), total_orders(), pct.alias("pct"))


def union_visual_datasets(export: Export) -> DataFrame:
    """Union the exported datasets into one DataFrame, labeled by visual."""
    return union_all(
        export.read(name).select(F.lit(name).alias("visual"), "*") for name in VISUALS
    )


def export_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema, then check its four relationships on the exported files."""
    return check_relationships(
        export_model(spark, data_dir, new_scratch_path(spark, "export"))
    )


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the datasets for the KPI cards and the three charts."""
    return union_visual_datasets(
        refresh_visuals(spark, data_dir, new_scratch_path(spark, "dashboard"))
    )
