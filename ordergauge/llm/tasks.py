"""Run vectorized code inside Spark tasks, on batches of a few megabytes of text."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordergauge.llm.arrays import iter_batch_slices
from ordergauge.session import add_library_to_worker_path

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 * 1024**2

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Replace a string or binary column with the results of ``func``, typed by ``output_ddl``."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_ddl).fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            passthrough = [batch[field.name] for field in passthrough_fields]
            yield pa.record_batch(
                [*passthrough, *func(batch[column])], names=schema.names
            )

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in iter_batch_slices(sizes, SLICE_BYTES):
            yield batch[row_slice]


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a vocabulary file. The path defaults to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the path of {default_name}, or set TOKENIZER_DIR to its folder"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers, and set the Arrow batch limit if unset."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    add_library_to_worker_path(spark)
