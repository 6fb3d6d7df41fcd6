"""Test the distributed operators against simple reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordergauge.operators.components import find_connected_components
from ordergauge.operators.copies import repeat_rows
from ordergauge.operators.joins import find_new_rows, skew_join
from ordergauge.operators.ordered import OrderedRows
from ordergauge.operators.quantiles import exact_percentiles
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plain import lowest_connected


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: about half the keys are ``hot`` and a quarter are null."""
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    rows = [
        (rng.choice(keys), position, rng.randint(-3, 40), rng.choice(["x", "y", None]))
        for position in rng.sample(range(10_000), 600)
    ]
    return spark.createDataFrame(
        rows, "key string, position long, amount long, label string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_builtin_join(spark, lopsided, how):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("z", 4)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, n int")
    assert_same_rows(
        skew_join(lopsided, lookup_df, "key", how), lopsided.join(lookup_df, "key", how)
    )


def test_find_new_rows_matches_set_difference(lopsided):
    batch_df, existing_df = (
        lopsided.where(c).select("key", "label") for c in ("amount > 0", "amount = 0")
    )
    assert_same_rows(
        find_new_rows(batch_df, existing_df), batch_df.subtract(existing_df)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_rows_match_window_functions_across_partitions(
    lopsided, settings, keys
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ordered = OrderedRows.of(lopsided, keys, ["position"])
    assert (
        max(count for _, count in ordered.rows.groupBy("_slice").count().collect())
        < 150
    )

    window = Window.partitionBy(*keys).orderBy("position")
    label = F.col("label")
    assert_same_rows(
        ordered.with_running_totals(so_far=F.col("amount"))
        .with_previous("before", label)
        .where(F.col("amount") > 35)
        .with_next("after", label)
        .frame,
        lopsided.select("*", F.sum("amount").over(window), F.lag(label).over(window))
        .where(F.col("amount") > 35)
        .select("*", F.lead(label).over(window)),
    )


@pytest.mark.parametrize("bin_width", [1, 7, 1000])
def test_percentiles_are_exact_for_any_bin_width(lopsided, bin_width):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    amounts_by_key = defaultdict(list)
    for key, amount in rows_of(lopsided.select("key", "amount").orderBy("amount")):
        amounts_by_key[key].append(amount)
    expected = []
    for key, values in amounts_by_key.items():
        percentile_values = [
            values[math.ceil(len(values) * pct / 100) - 1]
            for pct in percentiles.values()
        ]
        expected.append(
            (key, len(values), sum(values) / len(values), *percentile_values)
        )
    assert_same_rows(
        exact_percentiles(lopsided, ["key"], "amount", percentiles, bin_width), expected
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("a", 1), (None, 10), ("c", 1001)], "name string, n long"
    )
    copies = rows_of(
        repeat_rows(counts_df, "n", run_length=10).select("*", F.spark_partition_id())
    )
    assert_same_rows(
        [row[:3] for row in copies],
        [
            (name, n, copy_no)
            for name, n in rows_of(counts_df)
            for copy_no in range(1, n + 1)
        ],
    )
    assert max(Counter(row[3] for row in copies).values()) < 300


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(5)
    members = rng.sample(range(900), 900)
    chain_edges = [(members[n + step], n) for n in range(300) for step in (0, 1)]
    hub_edges = [(member, 1000) for member in members[400:600]]
    random_edges = [
        (rng.choice(members[600:]), rng.randrange(2000, 2250)) for _ in range(300)
    ]
    edges = (
        chain_edges
        + hub_edges
        + random_edges
        + [(members[0], None), (members[400], None), (None, 0)]
    )

    edges_df = spark.createDataFrame(edges, "member int, shared int")
    components_df = find_connected_components(edges_df, "member", "shared")
    expected = [
        (member, root)
        for member, root in lowest_connected(edges).items()
        if member != root
    ]
    assert_same_rows(components_df, expected)
