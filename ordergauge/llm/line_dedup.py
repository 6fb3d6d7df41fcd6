"""Remove spans of lines duplicated elsewhere in the corpus, such as licenses, menus and footers.

A sliding window over each text's lines produces overlapping chunks, usually two lines long. Chunk
boundaries are content-defined, so a passage yields the same chunks wherever it appears, and they
cover it completely. Chunks are first counted by hash; only those with a duplicate hash are read
and compared byte for byte. Overlapping matches are then merged into spans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergauge.llm.corpus import broadcast_if_small, deduplicate_by_doc_id
from ordergauge.operators.joins import semi_join, skew_join
from ordergauge.sources.scratch import materialize, workspace

_SPAN_COLUMNS = ("doc_id", "first_line", "n_lines")


def extract_line_chunks(docs: DataFrame, min_bytes: int = 32) -> DataFrame:
    """Return ``doc_id``, ``first_line`` (1-based), ``n_lines`` and the ``chunk`` text per chunk.

    Lines are split on LF. Among spans of at least two lines and ``min_bytes``, the chunks are the
    shortest span starting at each line and the shortest span ending at each line.
    """
    with_lines = docs.select("doc_id", F.split("text", "\n").alias("lines"))
    with_sizes = with_lines.withColumn(
        "sizes", F.transform("lines", lambda line: F.octet_length(line))
    )

    def extend_span(span: Column, line_size: Column) -> Column:
        extended = F.struct(
            (span["end"] + 1).alias("end"),
            (span["bytes"] + 1 + line_size).alias("bytes"),
        )
        return F.when(span["bytes"] < min_bytes, extended).otherwise(span)

    def get_end_if_complete(span: Column) -> Column:
        return F.when(span["bytes"] >= min_bytes, span["end"])

    def find_min_end(line_size: Column, index: Column) -> Column:
        initial_span = F.struct(
            (index + 2).alias("end"),
            (line_size + 1 + F.get("sizes", index + 1)).alias("bytes"),
        )
        next_sizes = F.slice("sizes", index + 3, max(min_bytes, 0))
        return F.coalesce(
            get_end_if_complete(initial_span),
            F.aggregate(next_sizes, initial_span, extend_span, get_end_if_complete),
        )

    with_ends = with_sizes.withColumn("ends", F.transform("sizes", find_min_end))

    def build_chunk(first_line: Column, n_lines: Column) -> Column:
        text = _slice_line_text(first_line, n_lines)
        return F.struct(
            first_line.alias("first_line"),
            n_lines.alias("n_lines"),
            text.alias("chunk"),
        )

    def build_chunks_for_line(min_end: Column, index: Column) -> Column:
        # For every end before the next line's minimum end, the shortest span starts at this line.
        max_end = F.coalesce(F.get("ends", index + 1) - 1, F.size("lines"))
        ends = F.sequence(min_end, F.greatest(min_end, max_end))
        return F.transform(ends, lambda end: build_chunk(index + 1, end - index))

    chunks = F.flatten(F.array_compact(F.transform("ends", build_chunks_for_line)))
    return with_ends.select("doc_id", F.inline(chunks))


def remove_repeated_chunks(docs: DataFrame, min_bytes: int = 32) -> DataFrame:
    """Remove every span of lines that already occurred in full, in ``doc_id`` then line order.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` (before removal), ``lines_removed`` and
    ``chunks_removed`` for every document. Single lines and spans under ``min_bytes`` never count
    as duplicates. Overlapping duplicates are merged into one chunk, which is kept if it contains
    only whitespace. Null text is returned as empty, with zero lines. Rows with a null ID are
    dropped, and rows that share an ID are deduplicated to the lexicographically greatest text.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_doc_id(docs)
    with workspace(docs.sparkSession) as checkpoint:
        hashed_chunks = checkpoint(
            extract_line_chunks(docs, min_bytes).select(
                *_SPAN_COLUMNS, _chunk_hash().alias("hash")
            )
        )
        duplicate_hashes = (
            hashed_chunks.groupBy("hash").count().where(F.col("count") > 1)
        )
        candidates = checkpoint(
            semi_join(hashed_chunks, duplicate_hashes, "hash").select(*_SPAN_COLUMNS)
        )
        spans_to_remove = materialize(
            _merge_overlapping_chunks(
                _find_duplicate_chunks(checkpoint(_with_chunk_text(candidates, docs)))
            )
        )
    return _remove_spans(docs, spans_to_remove)


def _chunk_hash() -> Column:
    return F.xxhash64("chunk")


def _slice_line_text(first_line: Column, n_lines: Column) -> Column:
    return F.array_join(F.slice("lines", first_line, n_lines), "\n")


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Add each document's ``lines`` and its sorted array of spans, ``places``."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("first_line", "n_lines")))
    spans_by_doc = spans.groupBy("doc_id").agg(sorted_spans.alias("places"))
    joined = docs.join(broadcast_if_small(spans_by_doc, spans.count()), "doc_id", how)
    return joined.withColumn("lines", F.split("text", "\n"))


def _with_chunk_text(spans: DataFrame, docs: DataFrame) -> DataFrame:
    # Pass the lines through a generator so the text is split once per document, not once per span.
    with_lines = _with_spans(docs, spans, "inner").select(
        "doc_id", "places", F.explode(F.array("lines")).alias("lines")
    )
    chunks = F.transform(
        "places",
        lambda span: span.withField(
            "chunk", _slice_line_text(span["first_line"], span["n_lines"])
        ),
    )
    return with_lines.select("doc_id", F.inline(chunks))


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Find repeats of earlier chunks. The join key is the text, so hash collisions are harmless."""
    position = F.struct("doc_id", "first_line")
    first_occurrences = chunks.groupBy("chunk").agg(F.min(position).alias("first"))
    is_other_doc = F.col("doc_id") != F.col("first.doc_id")
    is_after_first = F.col("first_line") >= F.col("first.first_line") + F.col("n_lines")
    return skew_join(chunks, first_occurrences, "chunk").where(
        is_other_doc | is_after_first
    )


def _merge_overlapping_chunks(chunks: DataFrame) -> DataFrame:
    """Merge overlapping chunks into spans, excluding spans that contain only whitespace."""
    start = F.col("first_line")
    end = F.col("first_line") + F.col("n_lines")
    window = Window.partitionBy("doc_id").orderBy("first_line", "n_lines")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_content_flag = chunks.select(
        *_SPAN_COLUMNS, F.col("chunk").rlike(r"\S").alias("telling")
    )
    with_start_flag = with_content_flag.withColumn("opens", start >= prev_max_end)
    with_span_id = with_start_flag.withColumn(
        "passage", F.count_if("opens").over(window)
    )
    merged_spans = with_span_id.groupBy("doc_id", "passage").agg(
        F.min(start).alias("first_line"),
        (F.max(end) - F.min(start)).alias("n_lines"),
        F.bool_or("telling").alias("telling"),
    )
    return merged_spans.where("telling").select(*_SPAN_COLUMNS)


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    span_ends = F.transform("places", lambda span: span["first_line"] + span["n_lines"])
    retained_segments = F.zip_with(
        F.concat(F.array(F.lit(1)), span_ends),
        F.concat(F.col("places.first_line"), F.array(F.size("lines") + 1)),
        lambda start, end: F.slice("lines", start, end - start),
    )
    is_unchanged = F.col("places").isNull()
    text = F.when(is_unchanged, F.col("text")).otherwise(
        F.array_join(F.flatten(retained_segments), "\n")
    )
    counts = {
        "n_lines": F.when(F.col("text") != "", F.size("lines")),
        "lines_removed": F.aggregate(
            "places.n_lines", F.lit(0), lambda acc, x: acc + x
        ),
        "chunks_removed": F.array_size("places"),
    }
    return _with_spans(docs, spans, "left").select(
        "doc_id",
        text.alias("text"),
        *[
            F.coalesce(count, F.lit(0)).cast("long").alias(name)
            for name, count in counts.items()
        ],
    )
