"""Parquet tables with atomic, manifest-based commits.

Overwriting a Parquet folder in place destroys the table if the job fails halfway. Instead, every
write goes to a new folder, and a small manifest then lists the folders that make up each table:

    <location>/<table>/<write id>/[month=<first day>/ or bucket=<number>/]part-*.parquet
    <location>/_manifests/<version>.json

Readers therefore see all of a job's writes or none. Nothing is ever deleted; ``unused_folders``
lists what a retention policy may remove. Each location supports a single writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordergauge.functions.times import month_of
from ordergauge.operators.frames import create_empty_df
from ordergauge.sources import files
from ordergauge.sources.view_sql import create_or_update_view

Months = Collection[date | None]
Partition = date | int | None

NUM_KEY_BUCKETS = 32

# Progress key that records which catalog database holds the views for a location's tables.
VIEWS = "views"

_MANIFESTS_DIR = "_manifests"
_MONTH, _BUCKET = "month", "bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


class TableExistsError(FileExistsError):
    """Raised when a table already exists and overwriting was not requested."""


class TableNotFoundError(FileNotFoundError):
    """Raised when the requested table does not exist at the location."""


def hash_bucket(key: str) -> Column:
    """Return the bucket expression for a table that is hash-partitioned by ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_KEY_BUCKETS))


def partition_of(folder: str) -> Partition:
    """Parse the partition value (month or bucket) from a folder path."""
    partition_column, _, value = files.basename(folder).partition("=")
    if value in ("", _NULL_PARTITION):
        return None
    return int(value) if partition_column == _BUCKET else date.fromisoformat(value)


class Store:
    """A snapshot of the tables at a location, pinned to ``version`` (the latest by default)."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = str(location)
        self._files = files.FileSystem(spark, self.location)
        if version is None:
            latest = self._files.last_match(self._path(_MANIFESTS_DIR), "[0-9]*.json")
            version = int(latest.removesuffix(".json")) if latest else 0
        self._manifest = {"version": 0, "tables": {}, "progress": {}}
        if version:
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def version(self) -> int:
        """The manifest version, which each commit increments."""
        return self._manifest["version"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def month_column(self, table: str) -> str | None:
        """Return the source column of the table's monthly partitioning, if any."""
        return self._entry(table)["by_month"]

    def partitioning(self, table: str) -> Column:
        """Return the partition expression (month or bucket), or null if unpartitioned."""
        by_month = self.month_column(table)
        by_key = self._entry(table).get("by_key")
        return (
            month_of(by_month)
            if by_month
            else hash_bucket(by_key) if by_key else F.lit(None)
        )

    def folders(self, table: str) -> list[str]:
        """Return the paths of the table's Parquet folders, for tools that read files directly."""
        return [self._path(table, folder) for folder in self._entry(table)["folders"]]

    def folders_in(self, table: str, partitions: Collection[Partition]) -> list[str]:
        """Return the paths of the folders that belong to the given partitions."""
        self._require_partitions(table)
        return [
            folder
            for folder in self.folders(table)
            if partition_of(folder) in partitions
        ]

    def read(
        self, table: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given ``partitions``."""
        folders = self._entry(table)["folders"]
        if partitions is not None:
            self._require_partitions(table)
            folders = [
                folder for folder in folders if partition_of(folder) in partitions
            ]
        return self._read(table, folders)

    def read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read only the given ``folders`` of a table."""
        names = self._entry(table)["folders"]
        selected = set(folders)
        return self._read(
            table, [name for name in names if self._path(table, name) in selected]
        )

    def show_as_views(self, database: str) -> list[str]:
        """Create or update a catalog view for each table in this snapshot; return the names."""
        view_names = {table: table.removeprefix("raw_") for table in self.tables}
        for table, name in view_names.items():
            root = self._files.absolute(self._path(table))
            folders = self._entry(table)["folders"]
            create_or_update_view(
                self.spark, database, name, self.schema(table), root, folders
            )
        return [f"{database}.{name}" for name in view_names.values()]

    def differs(self, table: str, other: "Store") -> bool:
        """Return whether the table was modified between this snapshot and ``other``."""
        return self._manifest["tables"].get(table) != other._manifest["tables"].get(
            table
        )

    def read_unshared(self, table: str, other: "Store") -> DataFrame:
        """Read the table's folders that are in this snapshot but not in ``other``.

        Folders are immutable, so all differences between two versions are in the unshared folders.
        """
        shared = set(other._entry(table)["folders"]) if table in other else set()
        return self._read(
            table, [f for f in self._entry(table)["folders"] if f not in shared]
        )

    def holds_row(self, table: str) -> Column:
        """Return a predicate that is true if a scanned row's source file is in this snapshot."""
        depth = 2 if self._partition_kind(table) else 1
        relative_path = F.substring_index("_metadata.file_path", "/", -depth - 1)
        return F.substring_index(relative_path, "/", depth).isin(
            self._entry(table)["folders"]
        )

    def progress(self, source: str) -> dict | None:
        """Return the checkpoint that ``record_progress`` saved for a source, if any."""
        return self._manifest["progress"].get(source)

    def unused_folders(self) -> list[str]:
        """List folders left by overwrites and failed jobs that this snapshot does not reference.

        Running jobs and pending change capture may still need them.
        """
        return [
            self._path(table, name)
            for table in self.tables
            for name in self._unused(table)
        ]

    def _unused(self, table: str) -> Iterator[str]:
        referenced = set(self._entry(table)["folders"])
        table_dir = self._path(table)
        referenced_write_ids = {folder.partition("/")[0] for folder in referenced}
        for write_id in (
            self._files.names(table_dir) if self._files.exists(table_dir) else ()
        ):
            if write_id not in referenced_write_ids:
                yield write_id
            elif self._partition_kind(table):
                yield from sorted(
                    set(self._partition_folders(table, write_id)) - referenced
                )

    def _partition_kind(self, table: str) -> str | None:
        entry = self._entry(table)
        return _MONTH if entry["by_month"] else _BUCKET if entry.get("by_key") else None

    def _partition_folders(self, table: str, write_id: str) -> list[str]:
        names = self._files.names(self._path(table, write_id))
        return [f"{write_id}/{name}" for name in names if "=" in name]

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise TableNotFoundError(f"{self.location} holds no table {table}")
        return self._manifest["tables"][table]

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema(table))
        paths = [self._path(table, folder) for folder in folders]
        return files.read_parquet(self.spark, self.schema(table), *paths)

    def _require_partitions(self, table: str) -> None:
        if not self._partition_kind(table):
            raise ValueError(f"{table} is not partitioned")

    def _manifest_path(self, version: int) -> str:
        return self._path(_MANIFESTS_DIR, f"{version:012d}.json")

    def _path(self, *names: str) -> str:
        return files.join(self.location, *names)


class Transaction(Store):
    """A store with uncommitted writes, visible only to this object until ``publish`` is called."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._published = copy.deepcopy(self._manifest)

    @property
    def changed(self) -> bool:
        """Whether there are uncommitted changes."""
        return self._manifest != self._published

    def refuse_existing(self, *tables: str) -> None:
        """Fail fast with ``TableExistsError`` if any of the tables already exists."""
        existing = [table for table in tables if table in self]
        if existing:
            raise TableExistsError(
                f"{self.location} already holds {', '.join(existing)}"
            )

    def create(
        self,
        table: str,
        rows: DataFrame,
        *,
        overwrite: bool = False,
        by_month: str | None = None,
    ) -> None:
        """Write a new table; an existing one is replaced only if ``overwrite`` is set."""
        if not overwrite:
            self.refuse_existing(table)
        self.replace(table, rows, by_month=by_month)

    def replace(
        self, table: str, rows: DataFrame, *, by_month: str | None = None
    ) -> None:
        """Create or replace a table, optionally partitioned by the month of a column."""
        self._manifest["tables"].pop(table, None)
        self.append(table, rows, by_month=by_month)

    def declare(
        self,
        table: str,
        schema: StructType,
        *,
        by_month: str | None = None,
        by_key: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        entry = {
            "schema": schema.toNullable().jsonValue(),
            "by_month": by_month,
            "by_key": by_key,
        }
        self._manifest["tables"].setdefault(table, entry | {"folders": []})

    def append(
        self, table: str, rows: DataFrame, *, by_month: str | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name, and return a DataFrame over the written files.

        The table is created if it does not exist; ``by_month`` applies only in that case.
        """
        self.declare(table, rows.schema, by_month=by_month)
        return self._write(table, self._by_name(table, rows), rebalance=True)

    def replace_partitions(
        self, table: str, rows: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the given partitions with ``rows``. Any that receive no rows become empty."""
        self._require_partitions(table)
        entry = self._entry(table)
        entry["folders"] = [
            name for name in entry["folders"] if partition_of(name) not in partitions
        ]
        if partitions:
            self.append(table, rows)

    def replace_folders(
        self, table: str, rows: DataFrame, folders: Collection[str]
    ) -> DataFrame:
        """Replace ``folders`` with ``rows``, without rebalancing, and return the written rows."""
        self._drop(table, folders)
        return self._write(table, rows, rebalance=False)

    def take_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        """Remove the given folders from the table's manifest entry and return their rows."""
        return self._read(table, self._drop(table, folders))

    def truncate(self, table: str) -> None:
        """Remove all rows from a table, keeping its schema."""
        self._entry(table)["folders"] = []

    def record_progress(self, source: str, **checkpoint: str | int | list[str]) -> None:
        """Record a checkpoint for a source. It is committed atomically with the writes."""
        self._manifest["progress"][source] = checkpoint

    def publish(self) -> None:
        """Commit the writes. Fails if another job has committed since the transaction began."""
        if self.changed:
            self._manifest["version"] += 1
            self._files.write_text(
                self._manifest_path(self.version), json.dumps(self._manifest)
            )
            self._published = copy.deepcopy(self._manifest)
        # Always refresh the views: the previous job may have stopped between commit and refresh.
        if view_config := self.progress(VIEWS):
            self.show_as_views(view_config["database"])

    def _drop(self, table: str, folders: Collection[str]) -> list[str]:
        entry, to_drop = self._entry(table), set(folders)
        dropped = [f for f in entry["folders"] if self._path(table, f) in to_drop]
        entry["folders"] = [
            f for f in entry["folders"] if self._path(table, f) not in to_drop
        ]
        return dropped

    def _by_name(self, table: str, rows: DataFrame) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{table} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return rows.select(*expected_dtypes)

    def _write(self, table: str, rows: DataFrame, *, rebalance: bool) -> DataFrame:
        write_id = uuid.uuid4().hex
        output_path = self._path(table, write_id)
        written_folders = [write_id]
        if partition_column := self._partition_kind(table):
            rows = rows.withColumn(partition_column, self.partitioning(table))
            # Rebalancing avoids small files and splits partitions that are too large for one task.
            rows = rows.hint("rebalance", partition_column) if rebalance else rows
            enable_concurrent_writers(rows.sparkSession)
            rows.write.partitionBy(partition_column).parquet(output_path)
            written_folders = self._partition_folders(table, write_id)
        else:
            rows.write.parquet(output_path)
        self._entry(table)["folders"].extend(written_folders)
        return self._read(table, written_folders)


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[Transaction]:
    """Yield a transaction and commit it if the block exits without an error."""
    txn = Transaction(spark, location)
    yield txn
    txn.publish()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    Without them, a task sorts all its rows before writing, and a large month needs many times more
    memory than the compressed bytes used to size tasks. A task that exceeds the writer limit still
    sorts its remaining rows. The setting is never restored: writes run concurrently, and a write
    planned with it must also execute with it.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
