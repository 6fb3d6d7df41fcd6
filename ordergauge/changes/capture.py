"""Derive order changes from snapshots, stored table versions or a change feed."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import is_delete
from ordergauge.functions.times import time_literal
from ordergauge.operators.copies import repeat_rows
from ordergauge.operators.frames import create_empty_df, explode_rows
from ordergauge.operators.joins import skew_join
from ordergauge.operators.ordered import OrderedRows
from ordergauge.schemas import ORDER_CHANGES, ORDERS, ORDERS_TABLE
from ordergauge.sources import files
from ordergauge.sources.feeds import read_feed_batch
from ordergauge.sources.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    workspace,
)
from ordergauge.sources.store import Store
from ordergauge.sources.tables import InputTables

_VERSION_PREFIX = "version-"
_LAST_ID = "_last_change_id"


def change_type(is_deletion: Column, is_update: Column) -> Column:
    """Classify a change as ``insert``, ``delete``, ``update_before`` or ``update_after``."""
    return (
        F.when(
            is_update, F.when(is_deletion, "update_before").otherwise("update_after")
        )
        .otherwise(F.when(is_deletion, "delete").otherwise("insert"))
        .alias("change_type")
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return each distinct row whose count differs between two snapshots, with the difference.

    An order with both deleted and inserted rows is an update. Rows with a null id never are.
    """
    signed = old.withColumn("surplus", F.lit(-1)).unionByName(
        new.withColumn("surplus", F.lit(1))
    )
    delta = F.col("surplus")
    net_counts = signed.groupBy(*ORDERS.names).agg(F.sum(delta).alias("surplus"))
    changed_rows = materializer(net_counts.where(delta != 0))
    is_update = (F.min(delta) < 0) & (F.max(delta) > 0)
    update_flags = changed_rows.groupBy("order_id").agg(is_update.alias("is_update"))
    return skew_join(changed_rows, update_flags, "order_id", "left").select(
        F.when(delta < 0, "DELETE").otherwise("INSERT").alias("change_action"),
        F.coalesce("is_update", F.lit(False)).alias("is_update"),
        *ORDERS.names,
        F.abs(delta).alias("copies"),
    )


def publish_snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    feed_dir: str,
    batch_name: str | None = None,
    changed_at: datetime | None = None,
) -> DataFrame:
    """Append the diff of two snapshots to a change feed and return the written changes.

    Change ids continue from the feed's last id, deletes first. The batch is published atomically as
    a new subdirectory, ``batch_name``. The commit timestamp is ``changed_at``, defaulting to now.
    """
    spark = new.sparkSession
    attempt_id = f"diff-{uuid.uuid4().hex}"
    fs = files.FileSystem(spark, feed_dir)
    last_id = _last_change_id(spark, str(feed_dir))
    # Readers ignore names that start with an underscore.
    staging_dir = files.join(feed_dir, f"_{attempt_id}")
    batch_dir = files.join(feed_dir, batch_name or attempt_id)
    with workspace(spark) as materializer:
        changes = _assign_change_ids(
            diff_snapshots(old, new, materializer), last_id, materializer
        )
        commit_time = F.coalesce(time_literal(changed_at), F.localtimestamp())
        timestamped = changes.withColumn("changed_at", commit_time)
        timestamped.select(*ORDER_CHANGES.names).write.parquet(staging_dir)
    row_count = read_feed_batch(spark, staging_dir, ORDER_CHANGES).count()
    fs.write_text(files.join(staging_dir, _LAST_ID), str(last_id + row_count))
    fs.move(staging_dir, batch_dir)
    return read_feed_batch(spark, batch_dir, ORDER_CHANGES)


def capture_orders(
    spark: SparkSession,
    raw_dir: str,
    changes_feed: str,
    since_version: int = 0,
    scheduled_time: datetime | None = None,
) -> DataFrame:
    """Append changes from loads, merges and truncations of the orders table to a change feed.

    The feed's last subdirectory is named after the last captured version, so nothing is captured
    twice. Only data added or removed since that version is read, avoiding a full table scan.
    ``since_version`` skips earlier history already covered by a full build. If given,
    ``scheduled_time`` is used as the commit timestamp, so the changes belong to the current run.
    """
    fs = files.FileSystem(spark, changes_feed)
    fs.make_folder(str(changes_feed))
    last_batch = (
        fs.last_match(changes_feed, f"{_VERSION_PREFIX}*") or f"{_VERSION_PREFIX}0"
    )
    current = Store(spark, raw_dir)
    previous = Store(
        spark,
        raw_dir,
        max(since_version, int(last_batch.removeprefix(_VERSION_PREFIX))),
    )
    if not current.differs(ORDERS_TABLE, previous):
        return create_empty_df(spark, ORDER_CHANGES)
    old = create_empty_df(spark, ORDERS)
    new = current.read_unshared(ORDERS_TABLE, previous)
    if ORDERS_TABLE in previous:
        old = previous.read_unshared(ORDERS_TABLE, current)
    batch_name = f"{_VERSION_PREFIX}{current.version:012d}"
    return publish_snapshot_diff(old, new, changes_feed, batch_name, scheduled_time)


def _last_change_id(spark: SparkSession, feed_dir: str) -> int:
    """Return the feed's highest change id, scanning only data without a last-id marker file."""
    fs = files.FileSystem(spark, feed_dir)
    ids = [0]
    paths_to_scan = []
    for name in fs.names(feed_dir) if fs.exists(feed_dir) else ():
        if name.startswith(("_", ".")):
            continue
        if fs.exists(marker_path := files.join(feed_dir, name, _LAST_ID)):
            ids.append(int(fs.read_text(marker_path)))
        else:
            paths_to_scan.append(files.literal_glob(files.join(feed_dir, name)))
    if paths_to_scan:
        changes = spark.read.load(
            paths_to_scan, "parquet", ORDER_CHANGES, recursiveFileLookup=True
        )
        ids.append(changes.agg(F.max("change_id")).first()[0] or 0)
    return max(ids)


def _assign_change_ids(
    diff: DataFrame, last_id: int, materializer: Materializer
) -> DataFrame:
    ordered = OrderedRows.of(diff, [], ["change_action", *ORDERS.names], materializer)
    expanded = repeat_rows(
        ordered.with_running_totals(reached=F.col("copies")).frame, "copies"
    )
    change_id = last_id + F.col("reached") - F.col("copies") + F.col("copy_no")
    return expanded.withColumn("change_id", change_id)


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return the net change per order, skipping intermediate states.

    A leading delete provides the order's before image, and a trailing insert its after image.
    Orders that were inserted and then deleted, or that end in their initial state, are omitted.
    """
    row = F.struct(*ORDERS.names)
    old, new = F.col("old"), F.col("new")
    changed_orders = (
        changes.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min_by(F.when(is_delete(), row), "change_id").alias("old"),
            F.max_by(F.when(~is_delete(), row), "change_id").alias("new"),
        )
        .where(~old.eqNullSafe(new))
    )
    images = explode_rows(
        [
            {"change_type": change_type(F.lit(True), new.isNotNull()), "row": old},
            {"change_type": change_type(F.lit(False), old.isNotNull()), "row": new},
        ]
    )
    return (
        changed_orders.select(images)
        .where(F.col("row").isNotNull())
        .select("change_type", "row.*")
    )


def orders_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diff between the prior and current orders to a change feed and return its rows."""
    raw = InputTables(spark, data_dir)
    changes = publish_snapshot_diff(
        raw.table("prior_orders"), raw.orders, new_scratch_path(spark, "feed")
    )
    return changes.select(change_type(is_delete(), F.col("is_update")), *ORDERS.names)


def orders_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse pending changes to at most one insert, delete or update per order."""
    return compute_net_changes(InputTables(spark, data_dir).changes)
