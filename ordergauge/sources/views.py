"""Expose stored tables as SQL views, such as ``raw.orders`` and ``analytics.fact_orders``."""

from pyspark.sql import SparkSession

from ordergauge.sources.store import VIEWS, publishing


def register_views(spark: SparkSession, location: str, database: str) -> list[str]:
    """Register a catalog view for every table at a location and return the view names.

    The database name is saved in the manifest, so every later commit refreshes the views, and a
    failed job leaves them on the previous version. With a shared metastore, the views are also
    visible to dashboard tools.
    """
    with publishing(spark, location) as txn:
        txn.record_progress(VIEWS, database=database)
    return txn.show_as_views(database)
