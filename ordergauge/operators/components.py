"""Connected components by alternating large-star and small-star passes.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of length n
needs about log n passes, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergauge.operators.frames import explode_rows
from ordergauge.operators.joins import skew_join
from ordergauge.sources.scratch import materialize, workspace


def find_connected_components(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group the members that are connected through shared non-null values of ``link_col``.

    Returns ``member_col`` and ``group_id``, the component's minimum member (its root), for every
    non-root member. Members that share a value are each linked to their minimum, so the number of
    edges is linear in the number of members rather than quadratic.
    """
    pairs = memberships.select(member_col, link_col).dropna()
    min_members = pairs.groupBy(link_col).agg(F.min(member_col).alias("low"))
    links = skew_join(pairs, min_members, link_col).select(
        F.col(member_col).alias("high"), "low"
    )
    with workspace(memberships.sparkSession) as materializer:
        edges = materializer(links.where(F.col("high") != F.col("low")).distinct())
        while not _is_star_forest(edges):
            edges = materializer(_small_star(_large_star(edges)))
        return materialize(edges.toDF(member_col, "group_id"))


def _lowest_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach the higher neighbours of each node to its lowest neighbour."""
    joined = skew_join(edges, _lowest_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its lower neighbours to the lowest of them."""
    joined = skew_join(edges, _lowest_neighbours(edges, "high"), "high")
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a lower node has no other edge."""
    endpoints = edges.select(
        explode_rows(
            {"node": F.col(end), "points": F.lit(end == "high")}
            for end in ("high", "low")
        )
    )
    unconverged = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
