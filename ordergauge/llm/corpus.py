"""Helpers to read the documents table and select documents without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.sources.files import literal_glob
from ordergauge.sources.scratch import materialize
from ordergauge.sources.tables import table_path

# Broadcasting this many narrow rows builds a hash table of about 200 MB.
MOST_BROADCAST_ROWS = 4_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(literal_glob(table_path(data_dir, "documents")))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions in operators."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for operators whose results use it as a unique key.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    """
    docs = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    duplicate_count = duplicate_ids.count()
    if not duplicate_count:
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids), duplicate_count)
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit; larger inputs shuffle as usual.

    ``df`` must consist of ``row_count`` fixed-width values. The count defaults to ``df.count()``.
    """
    effective_count = df.count() if row_count is None else row_count
    return F.broadcast(df) if effective_count <= MOST_BROADCAST_ROWS else df
