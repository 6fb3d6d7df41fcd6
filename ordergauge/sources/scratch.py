"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss. It also has accurate size statistics, which let Spark
choose between a broadcast join and a shuffle join.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordergauge.sources import files
from ordergauge.sources.store import enable_concurrent_writers

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Materializer = Callable[..., DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordergauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame, *by: str) -> DataFrame:
    """Write a DataFrame that a lazily evaluated result depends on to Parquet, and read it back.

    The output is partitioned by the ``by`` columns, so filters on them use partition pruning.
    """
    return _materialize(frame, by, new_scratch_path(frame.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with files.FileSystem(
        spark, get_checkpoint_dir(spark)
    ).temporary_folder() as temp_dir:

        def materialize_temporary(frame: DataFrame, *by: str) -> DataFrame:
            return _materialize(
                frame, by, files.join(temp_dir, uuid.uuid4().hex), spark
            )

        yield materialize_temporary


def _materialize(
    frame: DataFrame,
    by: Sequence[str],
    path: str,
    read_session: SparkSession | None = None,
) -> DataFrame:
    if by:
        enable_concurrent_writers(frame.sparkSession)
        frame.write.partitionBy(*by).parquet(path)
    else:
        frame.write.parquet(path)
    return files.read_parquet(read_session or frame.sparkSession, frame.schema, path)
