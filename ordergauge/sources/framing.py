"""Detect record boundaries in delimited files.

Quoted fields may contain line breaks, so a record can span several lines, and a task that starts
mid-file cannot know whether it is inside quotes. Spark's ``multiLine`` reader avoids this by
reading each file in a single task. This module does so only for small files. Each block of a large
file is evaluated for both possible starting quote states, and a pass over one summary row per block
resolves the actual state, so even a very large file is processed in parallel across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordergauge.functions.delimited import CSV, QUOTED_TEXT, FileFormat
from ordergauge.operators.frames import union_all
from ordergauge.operators.joins import skew_join
from ordergauge.schemas import FRAMED_RECORDS
from ordergauge.sources.scratch import Materializer

# Records over this size, typically caused by an unclosed quote, are not merged into one value.
RUNAWAY_BYTES = 64 * 1024 * 1024

_BLOCK_KEYS = ["file_path", "block"]
_RECORD_KEYS = ["file_path", "record_no"]


def frame_whole_files(files_df: DataFrame, form: FileFormat = CSV) -> DataFrame:
    """Split small files into numbered records. ``files_df`` has file_path, landed_at and value."""
    # A record consists of its valid fields, an optional open quote, and the rest of the line.
    record_pattern = rf'\n({_valid_fields_pattern(form)}(?:"{QUOTED_TEXT})?+[^\n]*+)'
    # Move the trailing newline to the start, replacing any byte order mark.
    text = F.regexp_replace(_strip_suffix(F.col("value"), "\n"), r"\A\uFEFF?", "\n")
    records = F.when(
        F.col("value") != "", F.regexp_extract_all(text, F.lit(record_pattern), 1)
    )
    return files_df.select("*", F.posexplode(records).alias("index", "record")).select(
        "file_path",
        (F.col("index").cast("long") + 1).alias("record_no"),
        "landed_at",
        _strip_suffix(F.col("record"), "\r").alias("record_text"),
    )


def frame_records(
    lines_df: DataFrame, materializer: Materializer, form: FileFormat = CSV
) -> DataFrame:
    """Group lines into numbered records.

    ``lines_df`` has file_path, landed_at, line, block (increasing within a file) and position
    (consecutive within a block). Files with no multi-line records are numbered without a shuffle.
    """
    line = F.col("line")
    open_quote_pattern = f'{_valid_fields_pattern(form)}"{QUOTED_TEXT}'
    reopened_quote_pattern = f'"{form.separator}{open_quote_pattern}'
    opens_quote = line.contains('"') & line.rlike(rf"\A{open_quote_pattern}\z")
    stays_quoted = ~line.contains('"') | line.rlike(
        rf"\A{QUOTED_TEXT}(?:{reopened_quote_pattern})?\z"
    )
    lines_df = materializer(
        lines_df.withColumns({"opens": opens_quote, "stays": stays_quoted})
    )
    blocks_df = materializer(
        lines_df.groupBy(*_BLOCK_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.min("position").alias("first"),
            F.bool_or("opens").alias("opens"),
        )
        .select(
            *_BLOCK_KEYS,
            (_sum_preceding_blocks(F.col("size")) - F.col("first") + 1).alias("shift"),
            F.bool_or("opens")
            .over(Window.partitionBy("file_path"))
            .alias("multi_line"),
        )
    )
    single_line_df = skew_join(
        lines_df, blocks_df.where(~F.col("multi_line")), _BLOCK_KEYS
    )
    line_no = F.col("position") + F.col("shift")
    record_dfs = [
        single_line_df.withColumns(
            {"record_no": line_no, "piece_no": F.lit(None).cast("long")}
        )
    ]
    if not blocks_df.where("multi_line").isEmpty():
        multiline_df = skew_join(lines_df, blocks_df.where("multi_line"), _BLOCK_KEYS)
        numbered_df = materializer(
            _assign_record_numbers(
                multiline_df.withColumn("position", line_no), materializer
            )
        )
        merged_df = materializer(
            _merge_multiline_records(numbered_df.where(~F.col("whole")))
        )
        record_dfs += [numbered_df.where("whole"), merged_df]
    return (
        union_all(record_dfs)
        .withColumn("record_text", _strip_suffix(line, "\r"))
        .select(*FRAMED_RECORDS.names)
    )


def _valid_fields_pattern(form: FileFormat) -> str:
    return f"(?:{form.field}{form.separator})*+"


def _strip_suffix(text: Column, character: str) -> Column:
    return F.when(text.endswith(character), F.left(text, F.length(text) - 1)).otherwise(
        text
    )


def _assign_record_numbers(
    lines_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Assign a record number to each line and flag the lines that are complete records."""
    line_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("position")
    joined_df = skew_join(
        lines_df,
        materializer(_compute_block_start_states(lines_df, line_window)),
        _BLOCK_KEYS,
    )
    start_state = F.col("entered_inside")
    states_df = joined_df.withColumn(
        "inside", _ends_inside_quotes(line_window, start_state)
    )
    ends_record = (~F.col("inside")).cast("long")
    starts_in_quotes = F.coalesce(F.lag("inside").over(line_window), start_state)
    return states_df.select(
        *_BLOCK_KEYS,
        "position",
        "landed_at",
        "line",
        (
            F.col("records_before")
            + F.sum(ends_record).over(line_window)
            - ends_record
            + 1
        ).alias("record_no"),
        (~starts_in_quotes & ~F.col("inside")).alias("whole"),
    )


def _compute_block_start_states(
    lines_df: DataFrame, line_window: WindowSpec
) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records end before it."""
    candidate_states_df = lines_df.select(
        *_BLOCK_KEYS,
        _ends_inside_quotes(line_window, F.lit(False)).alias("from_outside"),
        _ends_inside_quotes(line_window, F.lit(True)).alias("from_inside"),
        F.lead("position").over(line_window).isNull().alias("last"),
    )
    summaries_df = candidate_states_df.groupBy(*_BLOCK_KEYS).agg(
        F.bool_or(F.col("last") & F.col("from_outside")).alias("opens"),
        F.bool_or(F.col("last") & F.col("from_inside")).alias("stays"),
        F.count_if(~F.col("from_outside")).alias("ends_from_outside"),
        F.count_if(~F.col("from_inside")).alias("ends_from_inside"),
    )
    end_states_df = summaries_df.withColumn(
        "inside", _ends_inside_quotes(_block_window(), F.lit(False))
    )
    start_states_df = end_states_df.withColumn(
        "entered_inside", F.lag("inside", default=False).over(_block_window())
    )
    record_count = F.when(F.col("entered_inside"), F.col("ends_from_inside")).otherwise(
        F.col("ends_from_outside")
    )
    return start_states_df.select(
        *_BLOCK_KEYS,
        "entered_inside",
        _sum_preceding_blocks(record_count).alias("records_before"),
    )


def _ends_inside_quotes(window: WindowSpec, start_state: Column) -> Column:
    """Return whether each segment of text (a line or a block) ends inside quotes.

    ``opens`` is true if a segment ends inside quotes when it starts outside them, and ``stays`` if
    it does when it starts inside them. If the two are equal, the end state is independent of the
    start state; otherwise the segment either preserves or toggles the state.
    """
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    toggle_count = F.sum((opens_quote & ~stays_quoted).cast("long")).over(window)
    last_reset = F.last(
        F.when(opens_quote == stays_quoted, opens_quote.cast("long") + toggle_count),
        ignorenulls=True,
    )
    return (
        F.coalesce(last_reset.over(window), start_state.cast("long")) + toggle_count
    ).bitwiseAND(1) == 1


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multi-line record.

    An unclosed quote extends a record to the end of its file. If the record is too large for one
    value, its lines are returned as numbered pieces of that record, which every load rejects.
    """
    record_sizes_df = lines_df.groupBy(*_RECORD_KEYS).agg(
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.min("position").alias("first"),
    )
    joined_df = skew_join(lines_df, record_sizes_df, _RECORD_KEYS)
    is_oversized = F.col("bytes") > RUNAWAY_BYTES
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
    merged_df = (
        joined_df.where(~is_oversized)
        .groupBy(*_RECORD_KEYS, "landed_at")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    piece_no = (F.col("position") - F.col("first") + 1).alias("piece_no")
    return union_all(
        [merged_df, joined_df.where(is_oversized).select(*merged_df.columns, piece_no)]
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("block")


def _sum_preceding_blocks(value: Column) -> Column:
    return F.sum(value).over(_block_window()) - value
