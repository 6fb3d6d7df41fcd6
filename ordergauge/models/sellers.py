"""Compare sellers by adjusted rates, peer groups and segments, which are fairer than raw rates."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.concurrency import run_concurrently
from ordergauge.functions.flags import (
    flag,
    has_delivery_timestamps,
    arrived_by_estimate,
)
from ordergauge.functions.rates import percent, total
from ordergauge.operators.components import find_connected_components
from ordergauge.operators.effects import fit_crossed_effects
from ordergauge.operators.joins import skew_join
from ordergauge.operators.tallies import perfect_pct, roll_up_counts
from ordergauge.reports.seller_rankings import aggregate_handover_counts
from ordergauge.sources.scratch import materialize, workspace
from ordergauge.sources.star import open_star
from ordergauge.sources.tables import InputTables

PROFILE_METRICS = ("on_time", "satisfied", "late_handover")


def compute_adjusted_on_time_rates(
    orders: DataFrame, items: DataFrame, customers: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Compute each seller's raw and destination-adjusted on-time rates.

    On-time delivery is modelled as the overall rate plus a seller effect and a destination effect.
    ``penalty`` shrinks each effect towards zero, equivalent to adding that many average orders.
    """
    destination = F.struct("customer_state", "customer_city").alias("place")
    deliveries = orders.where(has_delivery_timestamps()).select(
        "order_id", "customer_id", flag(arrived_by_estimate()).alias("on_time")
    )
    destinations = customers.select("customer_id", destination).distinct()
    deliveries_with_destination = (
        skew_join(deliveries, destinations, "customer_id")
        .drop("customer_id")
        .distinct()
    )
    order_sellers = items.select("order_id", "seller_id").dropna().distinct()
    with workspace(orders.sparkSession) as materialize_temp:
        seller_destination_counts = materialize_temp(
            skew_join(order_sellers, deliveries_with_destination, "order_id")
            .groupBy("seller_id", "place")
            .agg(F.count("*").alias("n"), F.sum("on_time").alias("sum"))
        )
        seller_effects = fit_crossed_effects(
            seller_destination_counts, "seller_id", "place", penalty
        )
    return seller_effects.select(
        "seller_id",
        F.col("n").alias("observations"),
        (100.0 * F.col("sum") / F.col("n")).alias("on_time_pct"),
        (100.0 * (F.col("mean") + F.col("effect"))).alias("adjusted_on_time_pct"),
    )


def find_peer_groups(counts_df: DataFrame) -> DataFrame:
    """Group sellers connected by shared products; return seller and group perfect-order rates."""
    seller_products = materialize(
        roll_up_counts(counts_df.dropna(subset="seller_id"), "seller_id", "product_id")
    )
    sellers = (
        roll_up_counts(seller_products, "seller_id")
        .join(
            find_connected_components(seller_products, "seller_id", "product_id"),
            "seller_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "seller_id"))
    )
    group_stats = sellers.groupBy("group_id").agg(
        F.count("*").alias("group_sellers"),
        percent(total("perfect_rows"), total("fact_rows")).alias("group_perfect_pct"),
    )
    return skew_join(sellers, group_stats, "group_id").select(
        "seller_id", "group_id", "group_sellers", perfect_pct(), "group_perfect_pct"
    )


def cluster_sellers_by_service(
    counts_df: DataFrame, num_segments: int = 4, min_rows: int = 20, num_starts: int = 4
) -> DataFrame:
    """Cluster sellers by their on-time, satisfaction and late-handover rates.

    Sellers with fewer than ``min_rows`` fact rows are excluded. k-means finds only a local optimum,
    so it runs with ``num_starts`` seeds and the model with the lowest training cost is selected.
    Segments are numbered in descending order of on-time rate.
    """
    rate_exprs = [
        (F.sum(f"{metric}_rows") / F.sum("fact_rows")).alias(f"{metric}_share")
        for metric in PROFILE_METRICS
    ]
    profiles = materialize(
        counts_df.groupBy("seller_id")
        .agg(*rate_exprs, F.sum("fact_rows").alias("rows"))
        .where(F.col("rows") >= min_rows)
        .drop("rows")
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*profiles.columns[1:]))
    )
    # The default solver fails if there are fewer distinct points than segments.
    make_kmeans = partial(KMeans, k=num_segments, maxIter=60, solver="row")
    fit_jobs = [
        partial(make_kmeans(seed=seed).fit, features_df) for seed in range(num_starts)
    ]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = best_model.clusterCenters()
    ranked_clusters = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][0]
    )
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def seller_adjusted_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seller on-time rates, controlling for shipping destination."""
    inputs = InputTables(spark, data_dir)
    return compute_adjusted_on_time_rates(inputs.orders, inputs.items, inputs.customers)


def seller_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's perfect-order rate with that of its peer group."""
    return find_peer_groups(
        open_star(spark, data_dir).tallies("seller_id", "product_id")
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments to distinguish shipping issues from product issues."""
    return cluster_sellers_by_service(
        aggregate_handover_counts(InputTables(spark, data_dir))
    )
