"""Exact percentiles of groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergauge.operators.frames import explode_rows
from ordergauge.operators.joins import skew_join
from ordergauge.operators.ordered import OrderedRows
from ordergauge.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Compute ``count``, ``mean`` and the named nearest-rank percentiles of each group's non-null
    values.

    Spark's built-in exact percentile gathers a group's values in one task. Here a histogram first
    locates the bin containing each rank. Only that bin's distinct values are sorted, across
    multiple tasks if the bin is large.
    """
    binned = df.where(F.col(value_col).isNotNull()).select(
        F.struct(*keys).alias("group"),
        F.floor(F.col(value_col) / bin_width).cast("long").alias("bin"),
        F.col(value_col).alias("value"),
    )
    target_bins = materialize(_find_target_bins(binned, percentiles))
    candidates = (
        skew_join(binned, target_bins, ["group", "bin"])
        .groupBy("group", "count", "mean", "name", "rank_in_bin", "value")
        .agg(F.count("*").alias("copies"))
    )
    ordered = OrderedRows.of(candidates, ["group", "name"], ["value"])
    return (
        ordered.with_running_totals(reached=F.col("copies"))
        .frame.where(F.col("reached") >= F.col("rank_in_bin"))
        .groupBy("group", "count", "mean")
        .agg(
            *[
                F.min(F.when(F.col("name") == p, F.col("value"))).alias(p)
                for p in percentiles
            ]
        )
        .select("group.*", "count", "mean", *percentiles)
    )


def _find_target_bins(binned: DataFrame, percentiles: Mapping[str, int]) -> DataFrame:
    """For each group and percentile, find the bin containing its rank and the rank in that bin."""
    group_window = Window.partitionBy("group")
    histogram = (
        binned.groupBy("group", "bin")
        .agg(F.count("*").alias("size"), F.sum("value").alias("amount"))
        .select(
            "group",
            "bin",
            "size",
            (F.sum("size").over(group_window.orderBy("bin")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("count"),
            F.sum("amount").over(group_window).cast("double").alias("amount"),
        )
    )
    ranks = explode_rows(
        {
            "name": F.lit(name),
            "rank_in_bin": F.expr(f"(`count` * {percentile} + 99) div 100 - below"),
        }
        for name, percentile in percentiles.items()
    )
    return (
        histogram.select("*", (F.col("amount") / F.col("count")).alias("mean"), ranks)
        .where(F.col("rank_in_bin").between(1, F.col("size")))
        .select("group", "bin", "count", "mean", "name", "rank_in_bin")
    )
