"""Catalog views over the Parquet folders of stored tables."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ordergauge.sources import files


def create_or_update_view(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    root: str,
    folders: Sequence[str],
) -> None:
    """Create or replace a view over ``folders`` under ``root``, unless it is already up to date."""
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    query = _build_select_sql(schema, root, folders)
    query_hash = hashlib.sha256(query.encode()).hexdigest()
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == query_hash
    ):
        return
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{query_hash}' AS {query}")


def _build_select_sql(schema: StructType, root: str, folders: Sequence[str]) -> str:
    if not folders:
        null_columns = [
            f"CAST(NULL AS {c.dataType.simpleString()}) AS {_quote_identifier(c.name)}"
            for c in schema
        ]
        return f"SELECT {', '.join(null_columns)} WHERE false"
    source = _quote_identifier(
        files.join(files.literal_glob(root), "{" + ",".join(folders) + "}")
    )
    return f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM parquet.{source}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
