"""Tests for table publishing, compaction and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordergauge.sources import scratch
from ordergauge.sources.compaction import CompactionError, compact_table, get_file_sizes
from ordergauge.sources.store import (
    Transaction,
    Store,
    TableExistsError,
    TableNotFoundError,
    publishing,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_at_publication

JANUARY = date(2018, 1, 1)
FEBRUARY = date(2018, 2, 1)
ROWS = [("a", date(2018, 1, 31)), ("b", date(2018, 2, 2)), ("c", None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "name string, day date")


@pytest.fixture
def location(spark, tmp_path):
    with publishing(spark, tmp_path) as txn:
        txn.create("sales", frame(spark, ROWS), by_month="day")
    return tmp_path


def test_creating_existing_table_requires_overwrite(spark, location):
    with pytest.raises(TableExistsError), publishing(spark, location) as txn:
        txn.create("sales", frame(spark, ROWS[:1]))
    with publishing(spark, location) as txn:
        txn.create("sales", frame(spark, ROWS[:1]), overwrite=True)
    assert_same_rows(Store(spark, location).read("sales"), ROWS[:1])


def test_failed_transaction_publishes_no_writes(spark, location):
    failing_df = frame(spark, ROWS).withColumn(
        "name", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"), publishing(
        spark, location
    ) as txn:
        txn.create("other", frame(spark, ROWS))
        txn.replace("sales", failing_df)
    assert_same_rows(Store(spark, location).read("sales"), ROWS)
    with pytest.raises(TableNotFoundError):
        Store(spark, location).read("other")


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, location):
    reader = Store(spark, location)
    with publishing(spark, location) as txn:
        txn.replace("sales", txn.read("sales").where("name = 'b'"))
    assert_same_rows(reader.read("sales"), ROWS)
    assert_same_rows(Store(spark, location).read("sales"), ROWS[1:2])
    assert Store(spark, location).unused_folders() == [
        str(Path(reader.folders("sales")[0]).parent)
    ]


def test_append_matches_columns_by_name_and_type(spark, location):
    with publishing(spark, location) as txn:
        txn.append("sales", frame(spark, ROWS[:1]).select("day", "name"))
        with pytest.raises(ValueError, match="has the columns"):
            txn.append("sales", frame(spark, ROWS).toDF("day", "name"))
    assert_same_rows(Store(spark, location).read("sales"), ROWS + ROWS[:1])


def test_replace_partitions_overwrites_or_clears_only_listed_months(spark, location):
    february_files = Store(spark, location).read("sales", [FEBRUARY]).inputFiles()
    with publishing(spark, location) as txn:
        txn.replace_partitions("sales", frame(spark, [("d", None)]), [JANUARY, None])
    assert_same_rows(Store(spark, location).read("sales"), [ROWS[1], ("d", None)])
    assert (
        Store(spark, location).read("sales", [FEBRUARY]).inputFiles() == february_files
    )
    replaced_df = spark.read.parquet(*Store(spark, location).unused_folders())
    assert_same_rows(replaced_df, ROWS[::2])


def test_compaction_rewrites_only_partitions_with_multiple_directories(spark, location):
    with publishing(spark, location) as txn:
        txn.append("sales", frame(spark, ROWS[::2]))
    before = Store(spark, location)
    with stopped_at_publication():
        compact_table(spark, location, "sales")
    assert Store(spark, location).version == before.version
    for _ in range(2):
        compact_table(spark, location, "sales")
    after = Store(spark, location)
    assert (after.version, len(after.folders("sales"))) == (before.version + 1, 3)
    assert_same_rows(after.read("sales"), ROWS + ROWS[::2])
    assert_same_rows(after.read_unshared("sales", before), ROWS[::2] * 2)
    assert_same_rows(Store(spark, location, version=1).read("sales"), ROWS)


def test_compaction_merges_to_target_size_and_skips_large_files(spark, tmp_path):
    with publishing(spark, tmp_path) as before:
        before.record_progress("feed", batch_id=7)
        for row_count, file_count in ((3_000, 1), (3_000, 40)):
            ids_df = spark.range(row_count, numPartitions=file_count)
            sales_df = ids_df.selectExpr(
                "md5(string(id)) name", "date '2018-01-05' day"
            )
            before.append("sales", sales_df)
    after = compact_table(spark, tmp_path, "sales", target_bytes=40_000)
    large, merged = get_file_sizes(after, "sales")[None].items()
    assert large[0] == before.folders("sales")[0]
    assert 2 <= len(merged[1]) <= 5 and all(
        10_000 < size < 50_000 for size in merged[1]
    )
    assert_same_rows(after.read("sales"), before.read("sales"))
    assert after.progress("feed") == {"batch_id": 7}


def test_compaction_aborts_if_rows_would_change(spark, location, monkeypatch):
    with publishing(spark, location) as txn:
        txn.append("sales", frame(spark, ROWS))
    replace = Transaction.replace_folders
    monkeypatch.setattr(
        Transaction,
        "replace_folders",
        lambda self, table, df, dirs: replace(self, table, df.distinct(), dirs),
    )
    with pytest.raises(CompactionError):
        compact_table(spark, location, "sales")
    assert_same_rows(Store(spark, location).read("sales"), ROWS * 2)


def test_stale_transaction_fails_after_concurrent_commit(spark, location):
    stale_txn = Transaction(spark, location)
    stale_txn.truncate("sales")
    with publishing(spark, location) as concurrent_txn:
        concurrent_txn.append("sales", frame(spark, ROWS))
    with pytest.raises(FileExistsError):
        stale_txn.publish()
    assert_same_rows(Store(spark, location).read("sales"), ROWS * 2)


def test_workspace_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    outside_df = scratch.materialize(spark.range(3))
    with scratch.workspace(spark) as materialize:
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert outside_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )
