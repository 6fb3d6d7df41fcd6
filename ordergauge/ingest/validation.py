"""Validate landed records against the declared schemas and parse valid ones into typed rows.

The field-to-column mapping is stored as data: each record has a ``layout`` array that lists its
column names in field order. One expression can therefore validate all tables in a single scan.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergauge.functions.delimited import (
    CSV,
    FileFormat,
    decode_field,
    misfits,
    split_fields,
    split_well_formed_record,
    passes_fast_validation,
)
from ordergauge.functions.rates import total
from ordergauge.operators.joins import anti_join, skew_join
from ordergauge.schemas import RAW_SCHEMAS, STRING
from ordergauge.sources.landing import (
    declared_columns,
    in_table_folders,
    is_continuation,
    is_header,
    lookup_by_table,
)
from ordergauge.sources.scratch import Materializer


def bind_by_position(records: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Add a ``layout`` that maps fields to columns in schema order, ignoring the header."""
    return records.withColumns(
        {"layout": declared_columns(tables), "as_declared": F.lit(True)}
    )


def bind_by_header(
    records: DataFrame,
    tables: Sequence[str],
    keep: Materializer,
    form: FileFormat = CSV,
) -> DataFrame:
    """Add a ``layout`` parsed from each file's first line, or null if that line is malformed.

    Names are matched case-insensitively, and the first occurrence of a duplicate is used. Columns
    missing from the header load as null, and fields missing from the schema are ignored.
    """

    def resolve_column(name: Column, index: Column) -> Column:
        is_first = F.array_position("names", name) == index + 1
        return F.when(is_first & F.array_contains("declared", name), name)

    fields = split_fields(F.col("record_text"), form)
    header_names = F.transform(fields, lambda field: F.lower(decode_field(field, form)))
    layouts = (
        records.where((F.col("record_no") == 1) & ~is_continuation())
        .withColumns({"names": header_names, "declared": declared_columns(tables)})
        .withColumn("layout", F.transform("names", resolve_column))
        .select(
            "file_path",
            "layout",
            (F.col("layout") == F.col("declared")).alias("as_declared"),
        )
    )
    return skew_join(records, keep(layouts), "file_path", "left")


def with_validation_errors(
    bound: DataFrame, tables: Sequence[str], form: FileFormat = CSV
) -> DataFrame:
    """Add ``is_data``, plus ``reason`` and ``bad_column``, which are null for valid records.

    The reason is ``shape`` for malformed quoting, a wrong field count or a fragmented record, and
    ``type`` for a type mismatch, in which case ``bad_column`` names the first invalid column.
    """
    record = F.when(F.col("piece_no").isNull(), F.col("record_text"))
    passes_fast_check = lookup_by_table(
        {
            table: passes_fast_validation(record, RAW_SCHEMAS[table], form)
            for table in tables
        }
    )
    # Only the few records that miss the fast path are split and cast.
    needs_full_check = ~is_header(form) & ~F.coalesce(
        F.col("as_declared") & passes_fast_check, F.lit(False)
    )
    is_well_formed = F.array_size("fields") == F.array_size("layout")
    type_error = F.when(F.col("bad_column").isNotNull(), "type")
    return (
        bound.withColumns({"is_data": ~is_header(form), "doubtful": needs_full_check})
        .withColumn("fields", F.when(F.col("doubtful"), split_fields(record, form)))
        .withColumn(
            "bad_column", F.when(is_well_formed, _first_invalid_column(tables, form))
        )
        .withColumn(
            "reason",
            F.when(is_well_formed, type_error).when(F.col("doubtful"), "shape"),
        )
        .drop("doubtful", "fields")
    )


def summarize_file_validation(checked: DataFrame) -> DataFrame:
    """Return each file's ``data_records`` and ``bad_records`` counts and first invalid record."""
    is_invalid = F.col("reason").isNotNull()
    # Group by error type first so that map-side aggregation only has to combine numeric values.
    counts_by_error = checked.groupBy("file_path", "reason", "bad_column").agg(
        F.count_if(F.col("is_data") & ~is_continuation()).alias("records"),
        F.min("record_no").alias("first_bad_record"),
    )
    first_error = F.min(
        F.when(is_invalid, F.struct("first_bad_record", "reason", "bad_column"))
    )
    return (
        counts_by_error.groupBy("file_path")
        .agg(
            total("records").alias("data_records"),
            total("records", is_invalid).alias("bad_records"),
            first_error.alias("first"),
        )
        .select("file_path", "data_records", "bad_records", "first.*")
    )


def records_of_clean_files(checked: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the data records from files that have no invalid records."""
    invalid_files = verdicts.where(F.col("bad_records") > 0)
    return anti_join(checked.where("is_data"), invalid_files, "file_path")


def split_valid_invalid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the data records into valid and invalid DataFrames."""
    # The explode blocks predicate pushdown. Without it, the optimizer would inline the whole
    # validation expression into the filter several times.
    data_records = checked.where("is_data").withColumn(
        "reason", F.explode(F.array("reason"))
    )
    return data_records.where(F.col("reason").isNull()), data_records.where(
        F.col("reason").isNotNull()
    )


def parse_typed_rows(
    good: DataFrame, table: str, *extra_columns: str, form: FileFormat = CSV
) -> DataFrame:
    """Parse known-valid records into one table's typed rows, passing ``extra_columns`` through."""
    schema = RAW_SCHEMAS[table]
    split_records = good.where(in_table_folders([table])).withColumn(
        "fields", split_well_formed_record(F.col("record_text"), form)
    )
    field_exprs = [
        f"get(fields, if(as_declared, {index}, int(array_position(layout, '{name}')) - 1)) {name}"
        for index, name in enumerate(schema.names)
    ]
    typed_columns = [
        decode_field(F.col(f.name), form).cast(f.dataType).alias(f.name) for f in schema
    ]
    return split_records.selectExpr(*field_exprs, *extra_columns).select(
        *typed_columns, *extra_columns
    )


def _first_invalid_column(tables: Sequence[str], form: FileFormat) -> Column:
    columns_by_type = defaultdict(list)
    for table in tables:
        for schema_field in RAW_SCHEMAS[table]:
            if schema_field.dataType != STRING:
                columns_by_type[schema_field.dataType].append(schema_field.name)

    def has_type_mismatch(field: Column, name: Column) -> Column:
        text = decode_field(field, form)
        checks = [
            F.when(name.isin(names), misfits(text, data_type, form))
            for data_type, names in columns_by_type.items()
        ]
        return F.coalesce(*checks, F.lit(False))

    position = F.array_position(F.zip_with("fields", "layout", has_type_mismatch), True)
    return F.get("layout", position.cast("int") - 1)
