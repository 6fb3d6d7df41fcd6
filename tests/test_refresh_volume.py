"""Test that an incremental refresh avoids shuffling or rewriting unaffected data."""

from datetime import date

import pytest

from ordergauge.changes.merge import upsert
from ordergauge.ingest.loader import LoadOptions, load_pending
from ordergauge.operators.joins import bloom_semi_join, find_new_rows
from ordergauge.sources.landing import resolve_landing_path
from ordergauge.sources.scratch import materialize
from ordergauge.sources.store import Transaction
from tests.support.compare import assert_same_rows
from tests.support.plans import most_rows_shuffled
from tests.support.tables import at, write_input_tables

JANUARY = date(2018, 1, 1)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def sales(spark, day, **amounts):
    rows = [(name, day, amount) for name, amount in amounts.items()]
    return spark.createDataFrame(rows, "name string, day date, amount int")


@pytest.mark.parametrize("day", [JANUARY, None])
def test_upsert_rewrites_only_folders_with_matching_keys(spark, tmp_path, day):
    txn = Transaction(spark, tmp_path / "a [store]")
    for df in (sales(spark, day, a=1), sales(spark, day, b=1, c=1)):
        txn.append("sales", df, by_month="day")
    unaffected_folder, affected_folder = txn.folders("sales")
    updates_df = sales(spark, day, b=2, d=2)
    upsert(txn, "sales", "name", updates_df, updates_df, [day])
    assert unaffected_folder in txn.folders(
        "sales"
    ) and affected_folder not in txn.folders("sales")
    assert_same_rows(txn.read("sales"), sales(spark, day, a=1, b=2, c=1, d=2))


def test_upsert_by_month_rejects_unpartitioned_table(spark, tmp_path):
    txn = Transaction(spark, tmp_path)
    df = sales(spark, JANUARY, a=1)
    txn.append("sales", df)
    with pytest.raises(ValueError, match="not partitioned"):
        upsert(txn, "sales", "name", df, df, [JANUARY])


def test_upsert_of_new_keys_compacts_at_folder_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ordergauge.changes.merge.MOST_FOLDERS", 2)
    txn = Transaction(spark, tmp_path)
    txn.append("sales", sales(spark, JANUARY, a=1), by_month="day")
    for df, expected_folder_count in (
        (sales(spark, JANUARY, b=1), 2),
        (sales(spark, JANUARY, c=1), 1),
    ):
        upsert(txn, "sales", "name", df, df, [JANUARY])
        assert len(txn.folders("sales")) == expected_folder_count
    assert_same_rows(txn.read("sales"), sales(spark, JANUARY, a=1, b=1, c=1))


def test_bloom_semi_join_is_exact_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr("ordergauge.operators.joins._SIEVE_WORDS", 2)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 0) AS key")
    keys_df = df.where("key % 3 = 0 OR key IS NULL").distinct()
    assert_same_rows(bloom_semi_join(df, keys_df, "key"), df.where("key % 3 = 0"))


def test_find_new_rows_avoids_shuffling_existing_table(spark, settings):
    settings(NO_BROADCAST_CONF)
    batch_df = materialize(spark.range(19_950, 20_050))
    existing_df = materialize(spark.range(20_000))
    assert 0 < most_rows_shuffled(find_new_rows(batch_df, existing_df)) < 200
    assert_same_rows(find_new_rows(batch_df, existing_df), spark.range(20_000, 20_050))


def test_daily_load_avoids_shuffling_archive(spark, settings, tmp_path, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    # Two synthetic seller files.
    records = [
        {
            "file_path": f"sellers/{day}.csv",
            "landed_at": at(f"2018-10-0{day}"),
            "record_no": record_no,
            "record_text": f"s{day}-{record_no},01000,town,NA",
        }
        for day in (1, 3)
        for record_no in range(1, 5_001)
    ]
    landing = resolve_landing_path(
        spark, write_input_tables(tmp_path / "data", landing_records=records)
    )
    txn = Transaction(spark, tmp_path / "raw")
    options = LoadOptions(["sellers"])
    shuffled_row_counts = []

    def append_spy(table, rows):
        shuffled_row_counts.append(most_rows_shuffled(rows))
        return Transaction.append(txn, table, rows)

    monkeypatch.setattr(txn, "append", append_spy)
    load_pending(txn, options.zone(spark, landing), options, at("2018-10-02"))
    assert txn.read("raw_sellers").count() == 4_999
    assert 0 < max(shuffled_row_counts) < 100
