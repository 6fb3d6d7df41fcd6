"""Inspect and profile the landing zone before loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.delimited import split_fields
from ordergauge.operators.frames import union_all
from ordergauge.operators.joins import skew_join
from ordergauge.schemas import RAW_SCHEMAS
from ordergauge.sources.landing import (
    LandingZone,
    declared_columns,
    folder_name,
    in_table_folders,
    is_continuation,
    is_header,
    resolve_landing_path,
    open_landing,
)
from ordergauge.sources.scratch import materialize

# Tokens that look like null but load as text. Fields are trimmed and lowercased before matching.
NULL_LIKE_TOKENS = ("", "null", "none", "n/a", "nan", "\\n")


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    """List the files in a landing zone with size and modification time, without opening them."""
    return (
        open_landing(spark, landing)
        .listing()
        .select("file_path", "size_bytes", "landed_at")
    )


def build_manifest(zone: LandingZone) -> DataFrame:
    """Return each file's size, arrival time and data record count. Counting reads every file."""
    data_records = (
        zone.records()
        .where(~is_header() & ~is_continuation())
        .select("file_path", "record_no")
    )
    by_file = union_all([zone.listing(), data_records]).groupBy("file_path")
    return by_file.agg(
        folder_name().alias("folder"),
        F.max("size_bytes").alias("size_bytes"),
        F.count("record_no").alias("data_records"),
        F.max("landed_at").alias("last_modified"),
    )


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Return files whose header differs from the schema, with their missing and extra columns.

    Both lists are empty if the columns are only reordered. Such files are risky because a
    positional load silently accepts them when the swapped columns have the same type.
    """
    normalized_header = F.lower(F.replace("record_text", F.lit('"')))
    headers = _with_declared_columns(records.where(is_header())).withColumn(
        "found", F.split(normalized_header, ",")
    )
    extra_columns = F.filter("found", lambda name: ~F.array_contains("declared", name))
    return headers.where(F.col("found") != F.col("declared")).select(
        "file_path",
        "tbl",
        F.array_join(F.array_except("declared", "found"), ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
    )


def find_duplicate_files(records: DataFrame) -> DataFrame:
    """Return files whose data records duplicate those of an earlier file in the same folder.

    Loads track files by path, so a resent file produces duplicate rows. Files are compared by a
    120-bit fingerprint, the XOR of their record digests, which avoids collecting or sorting them.
    """
    digest = F.sha2(F.concat_ws(":", "record_no", "record_text"), 256)
    digest_parts = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("long")
        for start in (1, 16)
    ]
    fingerprints = materialize(
        records.where(~is_header())
        .withColumn("digest", digest)
        .groupBy("file_path")
        .agg(
            folder_name().alias("folder"),
            F.count("*").alias("data_records"),
            F.array(*[F.bit_xor(part) for part in digest_parts]).alias("fingerprint"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    dedup_keys = ["folder", "data_records", "fingerprint"]
    earliest_path = F.min(F.struct("landed_at", "file_path"))["file_path"]
    original_files = fingerprints.groupBy(*dedup_keys).agg(
        earliest_path.alias("first_sent_as")
    )
    return (
        skew_join(fingerprints, original_files, dedup_keys)
        .where(F.col("file_path") != F.col("first_sent_as"))
        .select("file_path", "first_sent_as", "data_records")
    )


def count_null_tokens(records: DataFrame) -> DataFrame:
    """Count null and null-like tokens in well-formed records, per table and column.

    Empty fields and ``NULL`` load as null. Null-like tokens such as ``null`` or a space load as
    text, and would be treated as a real city, category or comment.
    """
    split_records = _with_declared_columns(records.where(~is_header())).withColumn(
        "fields", F.explode(F.array(split_fields(F.col("record_text"))))
    )
    field_values = split_records.where(
        F.array_size("fields") == F.array_size("declared")
    ).select(
        "tbl",
        F.inline(F.arrays_zip("declared", "fields")).alias("column_name", "field"),
    )
    field = F.col("field")
    is_empty = field == ""
    is_null_literal = field == "NULL"
    is_null_like = (
        ~is_empty & ~is_null_literal & F.lower(F.trim(field)).isin(*NULL_LIKE_TOKENS)
    )
    return field_values.groupBy("tbl", "column_name").agg(
        F.count("*").alias("fields"),
        F.count_if(is_empty).alias("empty_fields"),
        F.count_if(is_null_literal).alias("null_words"),
        F.count_if(is_null_like).alias("lookalikes"),
    )


def _with_declared_columns(records: DataFrame) -> DataFrame:
    table_records = records.where(in_table_folders(RAW_SCHEMAS))
    return table_records.withColumns(
        {"tbl": folder_name(), "declared": declared_columns(RAW_SCHEMAS)}
    )


def _read_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        open_landing(spark, resolve_landing_path(spark, data_dir))
        .records()
        .where(~is_continuation())
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file in the landing zone with its size, record count and arrival time."""
    return build_manifest(open_landing(spark, resolve_landing_path(spark, data_dir)))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files whose header does not match their table's declared columns."""
    return detect_header_drift(_read_landing_records(spark, data_dir))


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed files that duplicate an earlier file under a new name."""
    return find_duplicate_files(_read_landing_records(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and null-like tokens in each column of the landed files."""
    return count_null_tokens(_read_landing_records(spark, data_dir))
