"""Running totals, lag and lead over groups of any size.

A window function sorts each group in a single task. ``OrderedRows`` instead range-partitions the
rows into slices of roughly equal size, so a large group spans several of them. Each slice is
processed independently, and per-slice summaries carry results across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordergauge.sources.scratch import Materializer, materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` and sorted by ``order``. Without keys, all rows form one group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        materializer: Materializer = materialize,
    ) -> "OrderedRows":
        """Range-partition ``df``. ``order`` should have few ties, since tied rows share a slice."""
        # Range boundaries come from sampling, so materialize before anything depends on them.
        sliced = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materializer(sliced), keys, order)

    @property
    def frame(self) -> DataFrame:
        return self.rows.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedRows":
        return replace(self, rows=self.rows.where(condition))

    def with_running_totals(self, **measures: Column) -> "OrderedRows":
        """Add a per-group running total of each non-null measure, including the current row."""
        prior_slices = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        cumulative = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summaries = self.rows.groupBy(_SLICE, *self.keys).agg(
            *[F.sum(measure).alias(name) for name, measure in measures.items()]
        )
        carry = F.when(
            F.count("*").over(prior_slices) > 0,
            F.struct(
                *[F.sum(name).over(prior_slices).alias(name) for name in measures]
            ),
        )
        totals = {
            name: F.sum(measure).over(cumulative)
            + F.coalesce(F.col("_carried")[name], F.lit(0))
            for name, measure in measures.items()
        }
        return self._with_columns(summaries, carry, totals)

    def with_previous(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` from the group's previous row (lag). The sort order must be ascending."""
        boundary = F.max_by(value, F.struct(*self.order))
        return self._with_neighbour(name, value, boundary, offset=1)

    def with_next(self, name: str, value: Column) -> "OrderedRows":
        """Add ``value`` from the group's next row (lead). The sort order must be ascending."""
        boundary = F.min_by(value, F.struct(*self.order))
        return self._with_neighbour(name, value, boundary, offset=-1)

    def _with_neighbour(
        self, name: str, value: Column, boundary: Column, offset: int
    ) -> "OrderedRows":
        summaries = self.rows.groupBy(_SLICE, *self.keys).agg(boundary.alias(name))
        carry = F.lag(name, offset).over(self._across_slices())
        # The struct distinguishes a neighbour with a null value from no neighbour in this slice.
        lagged = F.lag(F.struct(value.alias("value")), offset).over(
            self._within_slice()
        )
        neighbour = F.when(lagged.isNull(), F.col("_carried")).otherwise(
            lagged["value"]
        )
        return self._with_columns(summaries, carry, {name: neighbour})

    def _with_columns(
        self, summaries: DataFrame, carry: Column, columns: dict[str, Column]
    ) -> "OrderedRows":
        join_keys = [_SLICE, *self.keys]
        carry_df = summaries.select(
            *[F.col(key).alias(f"_at{key}") for key in join_keys],
            carry.alias("_carried"),
        ).where(F.col("_carried").isNotNull())
        keys_match = reduce(
            and_, [F.col(key).eqNullSafe(F.col(f"_at{key}")) for key in join_keys]
        )
        # Safe to broadcast: only one group can span a boundary, so it has fewer rows than slices.
        joined = self.rows.join(F.broadcast(carry_df), keys_match, "left")
        return replace(self, rows=joined.withColumns(columns).drop(*carry_df.columns))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
