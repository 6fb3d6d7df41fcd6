"""Order status history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import is_delete
from ordergauge.operators.ordered import OrderedRows
from ordergauge.sources.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    workspace,
)
from ordergauge.sources.store import Store, publishing
from ordergauge.sources.tables import InputTables

STATUS_TABLE = "order_status_history"


def compute_status_periods(
    changes: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return one row per order and status period; ``valid_to`` is null for the current period.

    A hard delete closes a period without opening another. Update before images and changes that
    leave the status unchanged are redundant and are ignored.
    """
    events = changes.where(
        F.col("order_id").isNotNull() & ~(is_delete() & F.col("is_update"))
    )
    # The struct distinguishes an order with a null status from a deleted order.
    state = F.when(~is_delete(), F.struct("order_status"))
    order_states = events.select(
        "order_id", "change_id", "changed_at", state.alias("state")
    )
    transitions = (
        OrderedRows.of(order_states, ["order_id"], ["change_id"], materializer)
        .with_previous("before", F.col("state"))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .with_next("valid_to", F.col("changed_at"))
    )
    return transitions.frame.where(F.col("state").isNotNull()).select(
        "change_id",
        "order_id",
        "state.order_status",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def build_status_history(
    spark: SparkSession, changes: DataFrame, analytics_dir: str
) -> Store:
    """Create or replace the history table."""
    with workspace(spark) as materializer, publishing(spark, analytics_dir) as txn:
        txn.replace(STATUS_TABLE, compute_status_periods(changes, materializer))
    return Store(spark, analytics_dir)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD2 status history of each changed order."""
    changes = InputTables(spark, data_dir).changes
    return build_status_history(
        spark, changes, new_scratch_path(spark, "analytics")
    ).read(STATUS_TABLE)
