"""Incremental exact deduplication using a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct
digests and anti-joined against the index without shuffling the index, then new digests are
appended. Only digests are shuffled, never texts, and duplicates are combined before the shuffle.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.llm.corpus import broadcast_if_small, text_or_empty
from ordergauge.operators.joins import skew_join
from ordergauge.sources import files
from ordergauge.sources.scratch import (
    Materializer,
    materialize,
    new_scratch_path,
    workspace,
)


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing each ASCII whitespace run to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " "), 256)
    )


def compute_digests(docs: DataFrame) -> DataFrame:
    """Hash each row once and materialize ``doc_id``, ``digest`` and a unique row ID, ``serial``."""
    serial = F.monotonically_increasing_id().alias("serial")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return materialize(docs.select(doc_id, text_digest().alias("digest"), serial))


class DigestIndex:
    """A digest index at ``location``, created if missing. Concurrent writers are not supported.

    The number of ``buckets`` is fixed at creation and defaults to the session's shuffle partitions.
    If no location is given, the index is stored in the checkpoint directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        buckets: int | None = None,
    ):
        location = str(location or new_scratch_path(spark, "digests"))
        fs = files.FileSystem(spark, location)
        layout_path = files.join(location, "layout.json")
        data_path = files.join(location, "digests")
        if not fs.exists(layout_path):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            fs.make_folder(data_path)
            fs.write_text(layout_path, json.dumps({"buckets": buckets}))
        self.buckets = json.loads(fs.read_text(layout_path))["buckets"]

        # Spark reads bucketing metadata only from a catalog, so each session registers the table.
        data_path = fs.absolute(data_path)
        table_suffix = hashlib.sha256(
            f"{data_path} {self.buckets}".encode()
        ).hexdigest()[:16]
        self._spark = spark
        self._table = f"digest_index_{table_suffix}"
        escaped_path = data_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT)"
            f" USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_path}'"
        )

    def entries(self) -> DataFrame:
        """Return each indexed ``digest`` with ``keep_id``, the ID of its retained document."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(
        self, digests: DataFrame, checkpoint: Materializer = materialize
    ) -> DataFrame:
        """Return the entries a batch would add, using a bucketed sort-merge anti-join."""
        # Materialize the aggregate. Otherwise the optimizer pushes the anti-join below the
        # aggregation, and all duplicates of a text end up in a single task.
        distinct_digests = checkpoint(
            digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        )
        return distinct_digests.join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, digests: DataFrame) -> None:
        """Append new digests to the index. Idempotent, even when retrying after a failure."""
        with workspace(self._spark) as checkpoint:
            new_entries = self.unseen(digests, checkpoint).repartition(
                self.buckets, "digest"
            )
            new_entries.write.insertInto(self._table)

    def decisions(self, digests: DataFrame) -> DataFrame:
        """Return the ``deduplicate`` result for digests already added to the index."""
        first_serial = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "serial"))[
            "serial"
        ]
        groups = digests.groupBy("digest").agg(
            F.count("*").alias("group_size"), first_serial.alias("first")
        )
        bucketed_groups = groups.repartition(self.buckets, "digest")
        indexed_groups = bucketed_groups.join(self.entries().hint("merge"), "digest")
        is_kept = (F.col("serial") == F.col("first")) & F.col("doc_id").eqNullSafe(
            F.col("keep_id")
        )
        return skew_join(digests, indexed_groups, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def deduplicate(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Add a batch to the index (a new one by default) and flag which rows to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (number of equal texts in this batch), ``kept``
    and ``text_sha256`` for every row. For each text, the row with the smallest ID in the earliest
    batch is kept, with null IDs sorted last. Only one copy of a duplicate row is kept. Null and
    empty texts are treated as equal. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    index = index or DigestIndex(docs.sparkSession)
    digests = compute_digests(docs)
    index.add(digests)
    return index.decisions(digests)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the rows that ``deduplicate`` keeps, with all their columns.

    Rows are filtered by ID. Texts are rehashed only for IDs that have both kept and dropped rows,
    as can happen with duplicate rows and null IDs.
    """
    digest = F.unhex("text_sha256").alias("digest")
    decisions = materialize(deduplicate(docs, index).select("doc_id", "kept", digest))
    decisions_by_id = decisions.groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("some_stay")
    )
    affected_ids = materialize(decisions_by_id.where(~F.col("all_stay")))
    join_condition = docs["doc_id"].eqNullSafe(affected_ids["id"])
    unaffected_docs = docs.join(
        broadcast_if_small(affected_ids), join_condition, "left_anti"
    )
    ambiguous_ids = affected_ids.where("some_stay")
    if ambiguous_ids.isEmpty():
        return unaffected_docs
    ambiguous_docs = docs.join(
        broadcast_if_small(ambiguous_ids), join_condition, "left_semi"
    )
    return unaffected_docs.union(
        _select_one_row_per_key(ambiguous_docs, decisions.where("kept"))
    )


def _select_one_row_per_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row for each (``doc_id``, ``digest``) pair in ``keys_to_keep``."""
    hashed_rows = docs.select(
        F.struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    distinct_rows = hashed_rows.dropDuplicates(["doc_id", "digest"])
    matched_rows = distinct_rows.join(
        keys_to_keep.withColumnRenamed("doc_id", "keep_id"), "digest"
    )
    return matched_rows.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(
        "row.*"
    )
