"""Helpers for inspecting Spark execution plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def most_rows_shuffled(frame: DataFrame) -> float:
    """Execute a DataFrame and return the row count of its largest shuffle."""
    frame.collect()
    with redirect_stdout(io.StringIO()) as plan:
        frame.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())
    return max(map(float, counts), default=0)


def get_scanned_columns(frame: DataFrame) -> list[set[str]]:
    """Execute a DataFrame and return the columns read by each Parquet scan."""
    frame.collect()
    with redirect_stdout(io.StringIO()) as plan:
        frame.explain()
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan.getvalue().split("Initial Plan")[0]
    )
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Yield a list that captures every DataFrame written to Parquet inside the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs
