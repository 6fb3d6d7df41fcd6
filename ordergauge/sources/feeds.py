"""Streaming and batch readers for feeds: folders to which a producer appends Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordergauge.sources.files import literal_glob

# Process a large backlog in micro-batches of this size, so a failure reprocesses only one batch.
MAX_BYTES_PER_BATCH = 256 * 1024**3


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that limit a micro-batch by file count if given, else by bytes."""
    # By default, Spark ignores files modified more than a week before the newest file.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if files_per_batch:
        return {**options, "maxFilesPerTrigger": str(files_per_batch)}
    return {**options, "maxBytesPerTrigger": str(MAX_BYTES_PER_BATCH)}


def read_feed_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` with an explicit schema."""
    options = stream_options(files_per_batch)
    return spark.readStream.load(literal_glob(path), "parquet", schema, **options)


def read_feed_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all files currently in a feed as a batch DataFrame."""
    return spark.read.load(
        literal_glob(path), "parquet", schema, recursiveFileLookup=True
    )
