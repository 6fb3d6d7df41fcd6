"""End-to-end batch pipeline: landing files to raw tables, star schema and headline KPIs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordergauge.ingest.loader import STRICT_LOAD, LoadOptions, load_landing
from ordergauge.operators.dimensions import CALENDAR, Calendar
from ordergauge.operators.tallies import roll_up_counts, service_pcts
from ordergauge.plans.star import build_star
from ordergauge.sources import files
from ordergauge.sources.landing import resolve_landing_path
from ordergauge.sources.scratch import new_scratch_path
from ordergauge.sources.star import StoredStar


class Warehouse(NamedTuple):
    """Storage paths for the tables and change feeds of the batch and daily runs."""

    raw: str
    analytics: str
    changes: str

    @classmethod
    def at(cls, warehouse_dir: str) -> "Warehouse":
        return cls(*[files.join(warehouse_dir, name) for name in cls._fields])


def run_batch(
    spark: SparkSession,
    landing: str,
    warehouse_dir: str,
    options: LoadOptions = STRICT_LOAD,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Load the landing files, build the star schema and return its headline KPIs.

    The run is safe to restart at any point: the load validates its counts and skips files already
    loaded, and the star schema is fully rebuilt from the current raw tables.
    """
    paths = Warehouse.at(warehouse_dir)
    load_landing(spark, landing, paths.raw, options)
    analytics = build_star(
        spark, paths.raw, paths.analytics, overwrite_dimensions=True, calendar=calendar
    )
    return roll_up_counts(StoredStar(analytics).tallies()).select(
        "fact_rows", *service_pcts()
    )


def files_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline on the landing files and return the three headline percentages."""
    return run_batch(
        spark,
        resolve_landing_path(spark, data_dir),
        new_scratch_path(spark, "warehouse"),
    )
