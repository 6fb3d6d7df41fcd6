"""Detect and salt hot join keys that would overload a single task.

Adaptive query execution (AQE) measures skew by a join's input bytes. A key with ten thousand rows
on both sides looks small but produces a hundred million rows, so such keys are detected by
sampling. The sample only affects partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergauge.operators.frames import create_literal_df, union_all
from ordergauge.operators.joins import skew_join
from ordergauge.sources.scratch import materialize

Plan = Callable[..., DataFrame]

CELL = "_cell"
DEALT_SIDE = "_dealt_side"
DRAWN = "_drawn"

_CELLS, _SALT = "_cells", "_salt"
_SAMPLED_SHARE = 0.01
_HOT_ROWS = 5_000
_LEAST_ROWS_PER_CELL = 1_000
_SALT_CELLS_PER_TASK = 4
_MAX_LISTED_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """The hot ``values`` of a join ``key``. ``None`` means that there are too many to collect.

    If there are hot values, ``splits`` has one row for each, giving the join side to salt and the
    number of salt buckets.
    """

    key: str
    values: Sequence[str] | None = None
    splits: DataFrame | None = None

    @classmethod
    def sampled(
        cls, key: str, *tables: DataFrame, most: int = _MAX_LISTED_KEYS
    ) -> "HotKeys":
        """Sample the tables to find key values whose join would produce thousands of rows.

        Only the key column is read. Up to ``most`` values are collected to the driver; larger sets
        are materialized. A table stored with ``add_sample_flag`` is not resampled.
        """
        samples = union_all(
            _sample_table(table, key, side) for side, table in enumerate(tables)
        )
        counts = [F.count_if(F.col("side") == side) for side in range(len(tables))]
        # Among billions of non-hot keys, many are sampled once or twice by chance.
        estimated_rows = reduce(
            mul, [F.greatest((n - 2) / _SAMPLED_SHARE, F.lit(1.0)) for n in counts]
        )
        largest_side = (
            F.array_position(F.array(*counts), F.array_max(F.array(*counts))) - 1
        )
        num_buckets = F.least(
            estimated_rows / _LEAST_ROWS_PER_CELL,
            F.lit(_SALT_CELLS_PER_TASK * _get_shuffle_partitions(samples)),
        )
        key_stats = (
            samples.dropna(subset=key)
            .groupBy(key)
            .agg(
                estimated_rows.alias("rows"),
                largest_side.alias(DEALT_SIDE),
                F.ceil(num_buckets).alias(_CELLS),
            )
        )
        splits = key_stats.where(F.col("rows") > _HOT_ROWS).drop("rows")

        collected = [
            row.asDict() for row in splits.orderBy(key).limit(most + 1).collect()
        ]
        if not collected:
            return cls(key, [])
        if len(collected) > most:
            return cls(key, None, materialize(splits))
        literal_splits = create_literal_df(
            splits.sparkSession, collected, splits.schema.toDDL()
        )
        return cls(key, [row[key] for row in collected], F.broadcast(literal_splits))

    def apart(
        self, default_plan: Plan, skew_plan: Plan, *tables: DataFrame
    ) -> DataFrame:
        """Apply ``skew_plan`` to rows with hot keys and ``default_plan`` to the rest.

        Both plans must process each key independently and drop rows with a null key.
        """
        if self.values is None:
            return skew_plan(*tables)
        if not self.values:
            return default_plan(*tables)
        is_hot = F.col(self.key).isin(*self.values)
        non_hot_df = default_plan(*[table.where(~is_hot) for table in tables])
        return non_hot_df.unionByName(
            skew_plan(*[table.where(is_hot) for table in tables])
        )

    def salted(self, table: DataFrame) -> DataFrame:
        """Add the salt column for ``in_cells`` to a materialized table, unless already present.

        Call this before any shuffle: on a task retry, row ids are reproducible for a scan but not
        for shuffle output.
        """
        if self.splits is None or _SALT in table.columns:
            return table
        non_null_df = table.where(F.col(self.key).isNotNull())
        return non_null_df.withColumn(
            _SALT, F.xxhash64(F.monotonically_increasing_id())
        )

    def in_cells(self, *tables: DataFrame) -> list[DataFrame]:
        """Add the salt bucket column ``CELL`` to the sampled tables as an extra join key.

        For each hot key, rows from its largest table are distributed across the buckets and rows
        from the other tables are replicated to every bucket. All other keys use a single bucket.
        """
        salted_tables = []
        for side, table in enumerate(tables):
            assigned_bucket = F.array(F.pmod(_SALT, _CELLS))
            all_buckets = F.sequence(F.lit(0), F.coalesce(_CELLS, F.lit(1)) - 1)
            buckets = F.when(F.col(DEALT_SIDE) == side, assigned_bucket).otherwise(
                all_buckets
            )
            df = skew_join(self.salted(table), self.splits, self.key, "left")
            df = df.withColumn(CELL, F.explode(buckets)).drop(_SALT, _CELLS)
            # Pin the partition count: buckets are tiny in bytes, so AQE would coalesce them.
            salted_tables.append(
                df.repartition(_get_shuffle_partitions(df), self.key, CELL)
            )
        return salted_tables


def add_sample_flag(df: DataFrame) -> DataFrame:
    """Flag a random sample in ``DRAWN``. Partition by it to read the sample without a full scan."""
    return df.withColumn(DRAWN, F.rand(seed=0) < _SAMPLED_SHARE)


def _sample_table(table: DataFrame, key: str, side: int) -> DataFrame:
    columns = key, F.lit(side).alias("side")
    if DRAWN in table.columns:
        return table.where(F.col(DRAWN)).select(*columns)
    return table.select(*columns).sample(_SAMPLED_SHARE, seed=side)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


ANY_ORDER = HotKeys("order_id")
NO_ORDER = HotKeys("order_id", [])
