"""Register warehouse tables as catalog views with stable names that always return current data."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.changes.merge import merge_order_changes
from ordergauge.functions.rates import percent, total
from ordergauge.operators.frames import union_all
from ordergauge.plans.batch_run import Warehouse
from ordergauge.plans.star import build_fact
from ordergauge.sources.scratch import materialize, new_scratch_path
from ordergauge.sources.tables import InputTables, table_path
from ordergauge.sources.views import register_views
from ordergauge.streaming.daily_refresh import refresh_fact
from ordergauge.streaming.daily_run import adopt_tables


def name_tables(
    spark: SparkSession, warehouse_dir: str, raw_database: str, analytics_database: str
) -> list[str]:
    """Register raw and star tables as views in two databases. The views reflect later writes."""
    paths = Warehouse.at(warehouse_dir)
    raw_views = register_views(spark, paths.raw, raw_database)
    return raw_views + register_views(spark, paths.analytics, analytics_database)


def query_catalog_metrics(
    spark: SparkSession, raw_database: str, analytics_database: str
) -> DataFrame:
    """Query the order and fact row counts and the perfect-order rate through the catalog views."""
    order_count = spark.table(f"{raw_database}.orders").agg(F.count("*"))
    fact_counts = spark.table(f"{analytics_database}.fact_orders").agg(
        F.count("*").alias("fact_rows"),
        total("perfect_order_flag").alias("perfect_rows"),
    )
    pct = percent("perfect_rows", "fact_rows").alias("perfect_order_pct")
    return fact_counts.select(
        order_count.scalar().alias("order_rows"), "fact_rows", pct
    )


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new warehouse's views once; query them after build, append, merge and rebuild."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    suffix = uuid.uuid4().hex
    paths = Warehouse.at(warehouse_dir)
    databases = (f"raw_{suffix}", f"analytics_{suffix}")
    feed_path = table_path(data_dir, "order_changes")
    changes = InputTables(spark, data_dir).changes
    name_tables(spark, warehouse_dir, *databases)
    stages = {
        "built": lambda: adopt_tables(spark, data_dir, warehouse_dir),
        "appended": lambda: refresh_fact(spark, feed_path, paths.raw, paths.analytics),
        "merged": lambda: merge_order_changes(spark, paths.raw, changes),
        "rebuilt": lambda: build_fact(
            spark, paths.raw, paths.analytics, overwrite=True
        ),
    }
    snapshots = []
    for stage, job in stages.items():
        job()
        metrics_df = query_catalog_metrics(spark, *databases).select(
            F.lit(stage).alias("stage"), "*"
        )
        snapshots.append(materialize(metrics_df))
    return union_all(snapshots)
