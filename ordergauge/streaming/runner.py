"""Run a stream until it has caught up, applying each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordergauge.operators.frames import union_all
from ordergauge.sources import files
from ordergauge.sources.scratch import Materializer, workspace
from ordergauge.sources.store import Transaction, publishing

_FEED_COLUMN = "_feed"
_STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LostCheckpointError(RuntimeError):
    """Raised when the checkpoint was replaced, so the stream would replay already committed rows."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, the transaction for its writes and a materializer for intermediate results."""

    rows: DataFrame
    draft: Transaction
    keep: Materializer

    def feed(self, name: str, schema: StructType) -> DataFrame:
        """Return the rows from one of the feeds passed to ``union_feeds``."""
        return self.rows.where(F.col(_FEED_COLUMN) == name).select(*schema.names)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams, tagged by feed name, so they advance together under a single checkpoint."""
    return union_all(
        feed.withColumn(_FEED_COLUMN, F.lit(name)) for name, feed in feeds.items()
    )


def run_available_now(
    stream: DataFrame,
    location: str,
    name: str,
    process_batch: Callable[[MicroBatch], None],
) -> int:
    """Process all available data in a stream, stop, and return the number of micro-batches applied.

    Spark replays a micro-batch if the query stopped before committing it to the checkpoint. The
    batch ID is therefore committed with the batch's writes, and already committed IDs are skipped.
    """
    spark = stream.sparkSession
    applied_batch_ids = []
    errors = []

    def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark) as materialize, publishing(spark, location) as txn:
            # Materializing the batch runs the stream's state updates once, even for a replayed batch,
            # and provides size statistics, so joins can avoid shuffling the large tables.
            batch_df = materialize(batch_df)
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if (
                not _is_replayed_batch(txn.progress(name), query_id, batch_id)
                and not batch_df.isEmpty()
            ):
                process_batch(MicroBatch(batch_df, txn, materialize))
                txn.record_progress(name, query_id=query_id, batch_id=batch_id)
                applied_batch_ids.append(batch_id)

    def apply_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            apply_idempotently(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = (
        stream.writeStream.foreachBatch(apply_and_capture_error)
        .outputMode("update")
        .option("checkpointLocation", files.join(location, "_checkpoints", name))
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark embeds a batch's error in its own message, but callers need the original exception.
        if errors:
            raise errors[-1] from None
        raise
    finally:
        query.stop()
    return len(applied_batch_ids)


def _is_replayed_batch(progress: dict | None, query_id: str, batch_id: int) -> bool:
    if progress and progress["query_id"] != query_id:
        raise LostCheckpointError(
            f"the tables follow query {progress['query_id']}, not {query_id}"
        )
    return bool(progress) and batch_id <= progress["batch_id"]


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store, unless a provider is already configured."""
    if spark.conf.get(_STATE_PROVIDER_CONF, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER_CONF)
