"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def join(folder: str, *segments: str) -> str:
    """Join URI segments."""
    return "/".join([str(folder).rstrip("/"), *segments])


def basename(path: str) -> str:
    """Return the last segment of a URI."""
    return str(path).rstrip("/").rpartition("/")[2]


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet from literal paths. The explicit schema defers opening files until an action."""
    return spark.read.schema(schema).parquet(*map(literal_glob, paths))


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self._location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        statuses = self._fs.listStatus(self._path(folder))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def visible_files(self, path: str) -> Iterator[dict]:
        """Recursively yield each file's ``path``, ``length`` and ``modified`` time (epoch ms).

        Skips the same hidden files as Spark's own listing, but includes empty files.
        """
        statuses = self._fs.listStatusIterator(self._path(path))
        while statuses.hasNext():
            status = statuses.next()
            entry_path = status.getPath().toString()
            if basename(entry_path).startswith(("_", ".")) or entry_path.endswith(
                "._COPYING_"
            ):
                continue
            if status.isDirectory():
                yield from self.visible_files(entry_path)
            else:
                yield dict(
                    path=entry_path,
                    length=status.getLen(),
                    modified=status.getModificationTime(),
                )

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a folder that matches a glob, or None."""
        matches = self._fs.globStatus(self._path(join(literal_glob(folder), pattern)))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        folder, _, name = path.rpartition("/")
        temp_path = join(folder, f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named folder under the location and delete it on exit."""
        temp_dir = join(self._location, f"work-{uuid.uuid4().hex}")
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
