"""Compact the small files that appends leave in a stored table."""

from collections import defaultdict
from collections.abc import Iterable
from heapq import nsmallest
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.sources import files
from ordergauge.sources.store import (
    Transaction,
    Partition,
    Store,
    partition_of,
    publishing,
)

TARGET_FILE_BYTES = 128 * 1024**2


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the original rows. Nothing is committed."""


def get_file_sizes(store: Store, table: str) -> dict[Partition, dict[str, list[int]]]:
    """Return the sizes of a table's data files in bytes, grouped by partition and folder."""
    fs = files.FileSystem(store.spark, store.location)
    sizes = defaultdict(dict)
    for folder in store.folders(table):
        sizes[partition_of(folder)][folder] = [
            f["length"] for f in fs.visible_files(folder)
        ]
    return sizes


def compact_table(
    spark: SparkSession,
    location: str,
    stored_table: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> Store:
    """Compact a table until no two files in a partition together fit in half the target size.

    Only folders containing a small file are rewritten, and only in partitions that need it. The
    new files are validated by row count and checksum, then replace the old ones atomically. The
    table's feed progress is unchanged.
    """
    with publishing(spark, location) as txn:
        # Compacted files are smaller than their combined inputs, so another pass may be needed.
        while plan := _plan_compaction(get_file_sizes(txn, stored_table), target_bytes):
            _rewrite_partitions(txn, stored_table, plan)
    return Store(spark, location)


def _plan_compaction(
    file_sizes: dict[Partition, dict[str, list[int]]], target_bytes: int
) -> dict[Partition, tuple[list[str], int]]:
    """Map each partition that needs compaction to its input folders and output file count."""
    plan = {}
    for partition, folders in file_sizes.items():
        candidates = [
            name
            for name, sizes in folders.items()
            if min(sizes, default=0) <= target_bytes / 2
        ]
        input_sizes = [size for name in candidates for size in folders[name]]
        if len(input_sizes) > 1 and sum(nsmallest(2, input_sizes)) <= target_bytes / 2:
            plan[partition] = candidates, min(
                -(-sum(input_sizes) // target_bytes), len(input_sizes) - 1
            )
    return plan


def _rewrite_partitions(
    txn: Transaction, table: str, plan: dict[Partition, tuple[list[str], int]]
) -> None:
    folders = [folder for input_folders, _ in plan.values() for folder in input_folders]
    file_counts = [count for _, count in plan.values()]
    partition = F.coalesce(txn.partitioning(table).cast("string"), F.lit(str(None)))
    # Use one task per output file, and assign each row to one of its table partition's tasks.
    partition_index = F.array_position(F.lit([*map(str, plan)]), partition) - 1
    first_task_id, num_tasks = (
        F.get(F.lit(values), partition_index)
        for values in ([0, *accumulate(file_counts)], file_counts)
    )
    task_id = first_task_id + F.pmod(F.hash(F.monotonically_increasing_id()), num_tasks)

    source_df = files.read_parquet(txn.spark, txn.schema(table), *folders)
    repartitioned_df = (
        source_df.withColumn("_task", task_id)
        .repartitionById(sum(file_counts), "_task")
        .drop("_task")
    )
    compacted_df = txn.replace_folders(table, repartitioned_df, folders)
    if set(_compute_checksums(source_df, partition)) != set(
        _compute_checksums(compacted_df, partition)
    ):
        raise CompactionError(f"the rows of {table} would have changed")


def _compute_checksums(df: DataFrame, partition: Column) -> Iterable[tuple]:
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    return map(tuple, df.groupBy(partition).agg(F.count("*"), checksum).collect())
