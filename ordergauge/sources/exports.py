"""Export tables for external tools as plain Parquet folders containing only the current files."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordergauge.concurrency import run_concurrently
from ordergauge.sources import files
from ordergauge.sources.store import Store, TableExistsError

BACKUP_DIR = "_replaced"


@dataclass(frozen=True)
class Export:
    """A set of tables exported to a location."""

    spark: SparkSession
    location: str
    schemas: Mapping[str, StructType]

    def folder(self, table: str) -> str:
        return files.join(self.location, table)

    def read(self, table: str) -> DataFrame:
        return files.read_parquet(self.spark, self.schemas[table], self.folder(table))


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str
) -> Export:
    """Write all tables to a staging folder, then rename them to replace the previous export.

    A failure leaves the previous export intact. Replaced folders are backed up under
    ``_replaced``, which readers ignore and a retention policy may clean up.
    """
    if Store(spark, location).tables:
        raise TableExistsError(
            f"{location} holds stored tables; export to a folder of its own"
        )
    export = Export(
        spark, str(location), {name: df.schema for name, df in tables.items()}
    )
    fs = files.FileSystem(spark, files.join(location, "_staging"))
    with fs.temporary_folder() as staging_dir:
        staging_paths = {name: files.join(staging_dir, name) for name in tables}
        run_concurrently(
            spark,
            [
                partial(tables[name].write.parquet, staging_paths[name])
                for name in tables
            ],
        )

        backup_dir = files.join(location, BACKUP_DIR, files.basename(staging_dir))
        moves = []
        for name in tables:
            if fs.exists(export.folder(name)):
                fs.make_folder(backup_dir)
                moves.append((export.folder(name), files.join(backup_dir, name)))
            moves.append((staging_paths[name], export.folder(name)))
        _move_with_rollback(fs, moves)
    return export


def _move_with_rollback(fs: files.FileSystem, moves: list[tuple[str, str]]) -> None:
    completed_moves = []
    try:
        for source, target in moves:
            fs.move(source, target)
            completed_moves.append((source, target))
    except BaseException:
        for source, target in reversed(completed_moves):
            fs.move(target, source)
        raise
