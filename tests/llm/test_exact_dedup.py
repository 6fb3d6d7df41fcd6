"""Tests for exact deduplication within a batch and against the persisted digest index."""

import re

import pyarrow.parquet as pq

from ordergauge.llm.exact_dedup import (
    DigestIndex,
    deduplicate,
    compute_digests,
    drop_exact_duplicates,
)
from ordergauge.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.llm.corpora import UNIQUE_ID_ROWS, documents, get_executed_plan
from tests.support.compare import assert_same_rows, fetch_sql_rows


def select_dedup_results(df):
    return df.select("doc_id", "keep_id", "group_size", "kept")


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir),
        fetch_sql_rows(sample_dir, EXACT_DUPLICATES_SQL),
    )


def test_matches_reference_sql_on_edge_cases_and_whitespace_variants(spark, tmp_path):
    variants = [
        (1000 + doc_id, (text or "").replace(" ", " \n"))
        for doc_id, text in UNIQUE_ID_ROWS
    ]
    documents(spark, UNIQUE_ID_ROWS + variants).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        exact_copies(spark, str(tmp_path)),
        fetch_sql_rows(tmp_path, EXACT_DUPLICATES_SQL),
    )


def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "a  b"),
        (None, "c"),
        (None, "c"),
        (5, "A b"),
        (6, None),
    ]
    expected = [
        (5, 5, 3, True),
        (5, 5, 3, False),
        (None, 5, 3, False),
        (None, None, 2, True),
    ]
    expected += [(None, None, 2, False), (5, 5, 1, True), (6, 6, 1, True)]
    assert_same_rows(
        select_dedup_results(deduplicate(documents(spark, rows))), expected
    )
    expected_df = documents(spark, [(5, "a b"), (None, "c"), (5, "A b"), (6, None)])
    assert_same_rows(drop_exact_duplicates(documents(spark, rows)), expected_df)


def test_documents_with_unique_ids_are_not_rehashed(spark):
    rows = [(1, "a b"), (2, "a\tb"), (3, "c")]
    deduplicated_df = drop_exact_duplicates(documents(spark, rows).repartition(2))
    assert "sha2" not in get_executed_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, documents(spark, [rows[0], rows[2]]))


def test_deduplicates_later_batch_against_index(spark, tmp_path):
    location = str(tmp_path / "it's an index")
    first_batch = [(10, "old"), (11, "other")]
    second_batch = [(1, "old"), (3, "new"), (2, "new")]
    deduplicate(documents(spark, first_batch), DigestIndex(spark, location, buckets=4))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened = DigestIndex(spark, location, buckets=9)
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    for _ in range(2):
        assert_same_rows(
            select_dedup_results(deduplicate(documents(spark, second_batch), reopened)),
            expected,
        )
    assert_same_rows(
        drop_exact_duplicates(documents(spark, second_batch), reopened),
        documents(spark, second_batch[2:]),
    )
    assert (reopened.buckets, reopened.entries().count()) == (4, 3)


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    digests = compute_digests(documents(spark, [(n, f"text {n}") for n in range(200)]))
    index.add(digests)
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(buckets) == 4 and all(bucket == sorted(bucket) for bucket in buckets)

    plan = get_executed_plan(index.unseen(digests))
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert not re.search("Exchange|Python|Arrow", plan[plan.rindex("+- Sort") :])
    assert "Aggregate" not in plan[: plan.index("SortMergeJoin")]


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert exact_copies(spark, str(tmp_path)).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
