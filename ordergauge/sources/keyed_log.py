"""Persistent state for incremental jobs, bucketed by key to limit how much each batch reads."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordergauge.operators.joins import semi_join
from ordergauge.sources.store import Transaction, hash_bucket, partition_of

# A bucket with at least this many folders is compacted into one before the next append.
MOST_FOLDERS = 16


@dataclass(frozen=True)
class BucketedLog:
    """An append-only table, hash-partitioned by ``key``.

    ``condense`` drops obsolete rows whenever a bucket is compacted.
    """

    table: str
    key: str = "order_id"
    condense: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, txn: Transaction, df: DataFrame) -> None:
        txn.declare(self.table, df.schema, by_key=self.key)
        folder_counts = Counter(map(partition_of, txn.folders(self.table)))
        if buckets_to_compact := [
            bucket for bucket, count in folder_counts.items() if count >= MOST_FOLDERS
        ]:
            compacted_df = self.condense(txn.read(self.table, buckets_to_compact))
            txn.replace_partitions(self.table, compacted_df, buckets_to_compact)
        txn.append(self.table, df)

    def rows_of(self, txn: Transaction, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the given distinct keys, reading only their buckets."""
        buckets = []
        if txn.folders(self.table):
            buckets = [
                row[0]
                for row in keys_df.select(hash_bucket(self.key)).distinct().collect()
            ]
        return semi_join(txn.read(self.table, buckets), keys_df, self.key)

    def exchange(
        self, txn: Transaction, df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Append ``df`` and return the rows that existed for ``keys_df`` before the append."""
        txn.declare(self.table, df.schema, by_key=self.key)
        existing_df = self.rows_of(txn, keys_df)
        self.add(txn, df)
        return existing_df
