"""Reading records from landing files on disk. The corrupt files are synthetic."""

import gzip
import os
import random

import pytest

from ordergauge.ingest.inspection import list_files, build_manifest
from ordergauge.sources.framing import frame_records
from ordergauge.sources.landing import MAX_WHOLE_FILE_BYTES, LandingFolder
from ordergauge.sources.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.support.tables import read_archived_files, at, write_landing_files, read_rows

COLUMNS = ("file_path", "record_no", "record_text")

parametrize_read_modes = pytest.mark.parametrize(
    "whole_bytes", [MAX_WHOLE_FILE_BYTES, 0]
)


def records(spark, landing, whole_bytes):
    return LandingFolder(spark, landing, whole_bytes).records().select(*COLUMNS)


def make_numbered_records(path, texts):
    return [(path, record_no, text) for record_no, text in enumerate(texts, start=1)]


@parametrize_read_modes
def test_landing_folder_records_match_archive(spark, sample_dir, tmp_path, whole_bytes):
    expected = [
        tuple(map(row.get, COLUMNS)) for row in read_rows(sample_dir, "landing_records")
    ]
    write_landing_files(tmp_path, read_archived_files(sample_dir))
    assert_same_rows(records(spark, tmp_path, whole_bytes), expected)


@pytest.mark.parametrize("block_bytes", [97, 1024])
def test_records_are_read_across_block_boundaries(
    spark, settings, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)

    def make_field():
        content = "".join(
            rng.choices(["\n", "\n", "\r\n", '""', ",", "é"], k=rng.randint(0, 5))
        )
        return rng.choice([f'"{content}"', f'"{content}"', "plain", ""])

    multiline = [
        ",".join(make_field() for _ in range(rng.randint(1, 3))) for _ in range(300)
    ]
    multiline.insert(100, '"' + "longer than a block,\n" * 70 + '",x')
    single_line = [f'{i},"a,b"' for i in range(300)]
    files = {"t/tangled.csv": multiline, "t/plain.csv": single_line}
    write_landing_files(
        tmp_path, {path: "\n".join(texts) + "\n" for path, texts in files.items()}
    )

    settings({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    expected = [
        row
        for path, texts in files.items()
        for row in make_numbered_records(path, texts)
    ]
    assert_same_rows(records(spark, tmp_path, whole_bytes=0), expected)


def test_whole_file_and_block_reads_match_on_random_input(spark, tmp_path):
    rng = random.Random(4)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r", "a"]
    texts = ["".join(rng.choices(tokens, k=size)) for size in range(1, 120, 4)] + [
        "\n",
        "\n\n",
    ]
    write_landing_files(tmp_path, {f"t/{i}.csv": text for i, text in enumerate(texts)})
    assert_same_rows(
        records(spark, tmp_path, MAX_WHOLE_FILE_BYTES), records(spark, tmp_path, 0)
    )


@parametrize_read_modes
def test_stray_or_unclosed_quote_affects_only_one_record(spark, tmp_path, whole_bytes):
    texts = ["h", 'tela de 7",a', "b,c", '"d\ne",f', '"cut\noff']
    write_landing_files(
        tmp_path, {"t/a.csv": "\n".join(texts) + "\n", "t/b.csv": "h\nx\n"}
    )
    expected = make_numbered_records("t/a.csv", texts) + make_numbered_records(
        "t/b.csv", ["h", "x"]
    )
    assert_same_rows(records(spark, tmp_path, whole_bytes), expected)


@parametrize_read_modes
def test_line_endings_compression_and_special_characters_in_paths(
    spark, tmp_path, whole_bytes
):
    special_name = "t/a b+c%20[1]{é}.csv"
    landing = tmp_path / "my landing"
    write_landing_files(
        landing,
        {
            special_name: '\ufeffh\r\n"a\r\nb"\r\nlast',
            "t/notes.txt": "x",
            "t/empty.csv": "",
        },
    )
    (landing / "t/packed.csv.gz").write_bytes(gzip.compress(b"h\nz\n"))
    os.utime(landing / special_name, (0, 86_400.5))

    actual = LandingFolder(spark, landing, whole_bytes).records()
    expected = make_numbered_records(
        special_name, ["h", '"a\r\nb"', "last"]
    ) + make_numbered_records("t/packed.csv.gz", "hz")
    assert_same_rows(
        actual.select(*COLUMNS), expected + make_numbered_records("t/notes.txt", "x")
    )
    assert actual.agg({"landed_at": "min"}).first()[0] == at("1970-01-02 00:00:00.5")


def test_unclosed_quote_does_not_merge_remaining_lines_into_one_row(spark, monkeypatch):
    monkeypatch.setattr("ordergauge.sources.framing.RUNAWAY_BYTES", 100)
    texts = ["h", '"never closed', *(f"row {i}" for i in range(50))]
    lines = spark.createDataFrame(
        [("f", at("2018-10-01"), text, n // 10, n) for n, text in enumerate(texts)],
        "file_path string, landed_at timestamp_ntz, line string, block long, position long",
    )
    framed = frame_records(lines, materialize).select(
        "record_no", "piece_no", "record_text"
    )
    assert_same_rows(
        framed, [(1, None, "h"), *((2, n, texts[n]) for n in range(1, len(texts)))]
    )


def test_listing_reports_sizes_and_empty_files_without_reading_contents(
    spark, tmp_path
):
    files = {
        "t/a.csv": "h\r\nx,y\r\n1,2\r\n",
        "t/empty.csv": "",
        "loose": "h",
        "t/_hidden": "x",
    }
    write_landing_files(tmp_path, files)
    assert_same_rows(
        build_manifest(LandingFolder(spark, tmp_path)).drop("last_modified"),
        [("t/a.csv", "t", 13, 2), ("t/empty.csv", "t", 0, 0), ("loose", "loose", 1, 0)],
    )
    write_landing_files(tmp_path, {"t/unreadable.csv.gz": "not gzip"})
    assert sorted(row.size_bytes for row in list_files(spark, tmp_path).collect()) == [
        0,
        1,
        8,
        13,
    ]


@pytest.mark.parametrize("count", [0, 6, 7])
def test_files_are_processed_in_pages(spark, tmp_path, monkeypatch, count):
    monkeypatch.setattr("ordergauge.sources.landing.FILES_PER_PAGE", 3)
    page_sizes = []
    original_framed = LandingFolder._framed
    monkeypatch.setattr(
        LandingFolder,
        "_framed",
        lambda *args: page_sizes.append(len(args[1])) or original_framed(*args),
    )
    write_landing_files(tmp_path, {f"t/{i}.csv": "h" for i in range(count)})
    expected = [(f"t/{i}.csv", 1, "h") for i in range(count)]
    assert_same_rows(records(spark, tmp_path, MAX_WHOLE_FILE_BYTES), expected)
    assert max(page_sizes) <= 3
