"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(*alias_columns(columns))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers without starting a Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer can identify as empty."""
    nulls = {field.name: F.lit(None).cast(field.dataType) for field in schema}
    return create_single_row_df(spark, **nulls).limit(0)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each input row into one row per mapping."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))
