"""Spark session setup for the CLI.

Jobs can run in any session: their results do not depend on its time zone or ANSI mode.
"""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE detects skew by compressed size, and rows that share a key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LIBRARY_ROOT = str(Path(__file__).absolute().parents[1])


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ordergauge")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the Python workers' ``PYTHONPATH``.

    This uses the library's path on the driver. Executors on other machines need the library
    installed or passed with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _LIBRARY_ROOT not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, _LIBRARY_ROOT])
        )
