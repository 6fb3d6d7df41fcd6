"""Read the landing zone: delimited files in one subfolder per table, or in a single flat folder.

Every job accepts either a folder of raw files or a Parquet archive of them with one row per
record. Both yield ``FRAMED_RECORDS`` rows, in which the header comes first and ``file_path`` is
prefixed with the name of the file's table.
"""

import copy
import fnmatch
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.delimited import CSV, FileFormat
from ordergauge.operators.frames import create_empty_df, create_literal_df, union_all
from ordergauge.schemas import FRAMED_RECORDS, LANDING_RECORDS, RAW_SCHEMAS
from ordergauge.sources import files
from ordergauge.sources.feeds import read_feed_stream, stream_options
from ordergauge.sources.framing import frame_records, frame_whole_files
from ordergauge.sources.scratch import Materializer, materialize
from ordergauge.sources.tables import table_path

# Filters any DataFrame with file_path and landed_at columns to the files to process.
FileFilter = Callable[[DataFrame], DataFrame]

# Uncompressed files up to this size are split into records by one task, larger ones in parallel.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# Page size for listing files and passing them to Spark, regardless of the total file count.
FILES_PER_PAGE = 10_000

# In a flat folder, a file belongs by default to the table whose name appears in the file name.
TABLE_FILE_PATTERNS = {table: f"*{table}*" for table in RAW_SCHEMAS}

_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
_FILE_LISTING_SCHEMA = "path string, length long, modified long"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def folder_name() -> Column:
    """Return the file's top-level subfolder, which is its table name."""
    return F.substring_index("file_path", "/", 1)


def in_table_folders(tables: Iterable[str]) -> Column:
    """Return a predicate for files of the given tables. It allows Parquet row group skipping."""
    return reduce(or_, [F.col("file_path").startswith(f"{table}/") for table in tables])


def lookup_by_table(values: Mapping[str, Column]) -> Column:
    """Return the value mapped to the file's table, or null if there is none."""
    return F.coalesce(
        *[F.when(in_table_folders([table]), value) for table, value in values.items()]
    )


def declared_columns(tables: Iterable[str]) -> Column:
    """Return the column names of the file's table in schema order."""
    return lookup_by_table({table: F.lit(RAW_SCHEMAS[table].names) for table in tables})


def is_header(form: FileFormat = CSV) -> Column:
    """Return whether the record is part of its file's header."""
    return F.col("record_no").between(1, form.header_lines)


def is_continuation() -> Column:
    """Return whether the row continues an oversized record rather than starting a new one."""
    return F.coalesce(F.col("piece_no") > 1, F.lit(False))


def _keep_all_files(frame: DataFrame) -> DataFrame:
    return frame


class LandingFolder:
    """A folder of UTF-8 text files, optionally compressed, with LF or CRLF line endings.

    Any file name is accepted, but names starting with a dot or an underscore are skipped. Files
    must be written atomically, for example by renaming them into place. ``landed_at`` is the
    file's modification time in UTC.
    """

    times_in_utc = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
        form: FileFormat = CSV,
    ):
        self._spark = spark
        self._files = files.FileSystem(spark, folder)
        self._root = self._files.absolute(str(folder))
        self._whole_file_bytes = whole_file_bytes
        self._form = form
        self._listing: DataFrame | None = None

    def listing(self, materializer: Materializer = materialize) -> DataFrame:
        """List each file's ``file_path``, ``size_bytes`` and ``landed_at`` without opening it."""
        if self._listing is not None:
            return self._listing

        def create_listing_df(page: list[dict]) -> DataFrame:
            listing_df = create_literal_df(self._spark, page, _FILE_LISTING_SCHEMA)
            return self._described(listing_df, F.col("path"), F.col("modified"))

        return _materialize_in_pages(
            self._files.visible_files(self._root), create_listing_df, materializer
        )

    def records(
        self,
        file_filter: FileFilter = _keep_all_files,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Read records from the files that pass ``file_filter``. Other files are never opened."""
        is_large = F.col("size_bytes") > self._whole_file_bytes
        selected_df = file_filter(self.listing(materializer)).select(
            "full_path",
            (is_large | F.col("full_path").rlike(_COMPRESSED_FILE_PATTERN)).alias(
                "by_line"
            ),
        )
        return _materialize_in_pages(
            selected_df.toLocalIterator(),
            lambda page: self._framed(page, materializer),
            materializer,
        )

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that lists new files."""
        options = stream_options(files_per_batch)
        glob = files.literal_glob(self._root)
        stream_df = self._spark.readStream.load(
            glob, "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
        return self._described(
            stream_df, _decoded_file_path(), F.unix_millis("modificationTime")
        )

    def limited_to(self, batch_df: DataFrame) -> "LandingFolder":
        """Return a copy restricted to a file listing, such as a micro-batch of ``arrivals``."""
        zone = copy.copy(self)
        zone._listing = batch_df
        return zone

    def _described(
        self, listing_df: DataFrame, path: Column, modified_ms: Column
    ) -> DataFrame:
        size = F.col("length").alias("size_bytes")
        return listing_df.select(
            *self._origin(path, modified_ms), size, path.alias("full_path")
        )

    def _framed(self, page: list[Row], materializer: Materializer) -> DataFrame:
        metadata_cols = self._origin(
            _decoded_file_path(), F.unix_millis("_metadata.file_modification_time")
        )
        whole_file_paths = []
        by_line_paths = []
        record_dfs = [create_empty_df(self._spark, FRAMED_RECORDS)]
        for file in page:
            (by_line_paths if file.by_line else whole_file_paths).append(
                files.literal_glob(file.full_path)
            )
        if whole_file_paths:
            files_df = self._spark.read.text(whole_file_paths, wholetext=True)
            record_dfs.append(
                frame_whole_files(files_df.select(*metadata_cols, "value"), self._form)
            )
        if by_line_paths:
            lines_df = self._spark.read.text(by_line_paths, lineSep="\n").select(
                *metadata_cols,
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("position"),
                F.col("value").alias("line"),
            )
            record_dfs.append(frame_records(lines_df, materializer, form=self._form))
        return union_all(record_dfs)

    def _origin(self, path: Column, modified_ms: Column) -> tuple[Column, Column]:
        since_epoch = F.make_dt_interval(secs=modified_ms / 1000)
        landed_at = F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
        return self._file_path(path).alias("file_path"), landed_at.alias("landed_at")

    def _file_path(self, path: Column) -> Column:
        return _relative_path(path, self._root)


class FlatLandingFolder(LandingFolder):
    """A flat landing folder whose files are assigned to tables by file name pattern.

    Patterns support ``*`` and ``?`` and are case-insensitive. A file is assigned to a table only
    if its name matches exactly one pattern.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: Mapping[str, str],
        form: FileFormat = CSV,
    ):
        super().__init__(spark, folder, form=form)
        self._patterns = patterns

    def _file_path(self, path: Column) -> Column:
        name = _relative_path(path, self._root)
        matches = [
            F.when(name.rlike(rf"(?iu)\A{fnmatch.translate(pattern)}"), table)
            for table, pattern in self._patterns.items()
        ]
        tables = F.array_compact(F.array(*matches))
        return F.concat_ws("/", F.when(F.size(tables) == 1, tables[0]), name)


class LandedFile(LandingFolder):
    """A file or folder at an arbitrary path, treated as landing data for a single table."""

    def __init__(
        self, spark: SparkSession, path: str, table: str, form: FileFormat = CSV
    ):
        super().__init__(spark, path, form=form)
        self._table = table

    def _file_path(self, path: Column) -> Column:
        return F.concat(
            F.lit(f"{self._table}/"),
            _relative_path(path, self._root.rpartition("/")[0]),
        )


class LandingArchive:
    """Landed files archived as a Parquet table of records. A file's records are added together."""

    times_in_utc = False

    def __init__(self, spark: SparkSession, path: str, rows: DataFrame | None = None):
        self._spark = spark
        self._path = path
        self._rows = rows

    def listing(self, materializer: Materializer = materialize) -> DataFrame:
        """List each file's ``file_path``, ``landed_at`` and ``size_bytes``, assuming LF endings."""
        size = F.sum(F.octet_length("record_text") + 1).alias("size_bytes")
        return (
            self.records()
            .groupBy("file_path")
            .agg(F.max("landed_at").alias("landed_at"), size)
        )

    def records(
        self,
        file_filter: FileFilter = _keep_all_files,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Read records from the files that pass ``file_filter``.

        ``materializer`` is unused because the archive already stores one row per record.
        """
        records_df = self._rows
        if records_df is None:
            records_df = files.read_parquet(self._spark, LANDING_RECORDS, self._path)
        return file_filter(records_df).withColumn("piece_no", F.lit(None).cast("long"))

    def arrivals(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of the records in new files."""
        return read_feed_stream(
            self._spark, self._path, LANDING_RECORDS, files_per_batch
        )

    def limited_to(self, batch_df: DataFrame) -> "LandingArchive":
        """Return a copy restricted to the records in a micro-batch of ``arrivals``."""
        return LandingArchive(self._spark, self._path, batch_df)


LandingZone = LandingFolder | LandingArchive


def open_landing(
    spark: SparkSession,
    landing_path: str,
    form: FileFormat = CSV,
    file_patterns: Mapping[str, str] | None = None,
) -> LandingZone:
    """Open a ``.parquet`` path as an archive, and any other as a folder (flat if given patterns)."""
    landing_path = str(landing_path).rstrip("/")
    if landing_path.endswith(".parquet"):
        return LandingArchive(spark, landing_path)
    if file_patterns:
        return FlatLandingFolder(spark, landing_path, file_patterns, form)
    return LandingFolder(spark, landing_path, form=form)


def resolve_landing_path(spark: SparkSession, data_dir: str) -> str:
    """Return the ``landing`` subfolder of ``data_dir`` if it exists, else the archive path."""
    folder = files.join(data_dir, "landing")
    if files.FileSystem(spark, folder).exists(folder):
        return folder
    return table_path(data_dir, "landing_records")


def _materialize_in_pages(
    values: Iterator, to_df: Callable[[list], DataFrame], materializer: Materializer
) -> DataFrame:
    """Union all pages, materializing full ones so Python and the query plan hold at most one."""
    page_dfs = []
    while len(page := list(islice(values, FILES_PER_PAGE))) == FILES_PER_PAGE:
        page_dfs.append(materializer(to_df(page)))
    return union_all([*page_dfs, to_df(page)])


def _decoded_file_path() -> Column:
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def _relative_path(path: Column, folder: str) -> Column:
    return F.substr(path, F.lit(len(folder.rstrip("/")) + 2))
