"""Tests for loading files from disk. All file contents, including corrupt ones, are synthetic."""

import pytest

from ordergauge.functions.delimited import FileFormat
from ordergauge.ingest import validation
from ordergauge.ingest.loader import (
    PIECES_TABLE,
    QUARANTINE_TABLE,
    CountMismatchError,
    LoadOptions,
    load_file,
    load_history,
    load_landing,
    load_pending,
    summarize_load,
    get_rejected_files,
    truncate_table,
)
from ordergauge.sources.landing import (
    TABLE_FILE_PATTERNS,
    MAX_WHOLE_FILE_BYTES,
    LandingFolder,
)
from ordergauge.sources.store import Store, publishing
from ordergauge.streaming.auto_load import watch_landing
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
from tests.support.faults import stopped_at_publication, unreadable
from tests.support.tables import (
    append_to_change_feed,
    read_archived_files,
    at,
    write_landing_files,
)

PRODUCT_LOAD_OPTIONS = LoadOptions(["products"])
VALID_CSV = "header\np1,toys,1,2,3,4\np1,toys,1,2,3,4\n"
MALFORMED_CSV = "header\np2,toys,1,2,3,4\np3,toys,heavy,x,3,4\np4,toys\n"


def read_product_ids(store):
    return sorted(row.product_id for row in store.read("raw_products").collect())


@pytest.fixture
def landing(tmp_path):
    write_landing_files(
        tmp_path / "landing",
        {"products/good.csv": VALID_CSV, "products/flawed.csv": MALFORMED_CSV},
    )
    return tmp_path / "landing"


@pytest.fixture
def raw_dir(tmp_path):
    return tmp_path / "raw"


def test_directory_load_matches_archive_load(spark, sample_dir, tmp_path, raw_dir):
    raw = load_landing(
        spark,
        write_landing_files(tmp_path / "landing", read_archived_files(sample_dir)),
        raw_dir,
    )
    assert_matches_sql_definition(summarize_load(raw), "load_raw_tables", sample_dir)
    assert_matches_sql_definition(
        raw.read("raw_order_reviews"), "load_order_reviews", sample_dir
    )


def test_rejected_file_is_reported_and_loads_after_repair(
    spark, landing, raw_dir, caplog
):
    raw = load_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS)
    assert read_product_ids(raw) == ["p1", "p1"]
    assert_same_rows(
        get_rejected_files(raw),
        [("products/flawed.csv", "products", 3, 2, 3, "type", "product_weight_g")],
    )
    assert f"files refused: 1; see table load_history in {raw_dir}" in caplog.text

    write_landing_files(landing, {"products/flawed.csv": "header\np2,toys,1,2,3,4\n"})
    raw = load_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS)
    assert read_product_ids(raw) == ["p1", "p1", "p2"]
    assert_same_rows(summarize_load(raw, ["products"]), [("products", 2, 0, 3)])


def test_load_file_is_idempotent_and_ignores_sibling_files(spark, tmp_path, raw_dir):
    extra_column_csv = '"product_id",photos,PRODUCT_WEIGHT_G\np9,3,250\n'
    write_landing_files(
        tmp_path / "flat", {"catalogue.csv": extra_column_csv, "other.csv": VALID_CSV}
    )
    for _ in range(2):
        raw = load_file(
            spark, tmp_path / "flat/catalogue.csv", "products", raw_dir, by_header=True
        )
    assert_same_rows(raw.read("raw_products"), [("p9", None, 250.0, None, None, None)])
    assert load_history(raw).first().file_path == "products/catalogue.csv"


@pytest.mark.parametrize("after", [False, True])
def test_retry_after_interruption_loads_each_file_exactly_once(
    spark, landing, raw_dir, after
):
    with stopped_at_publication(after=after):
        load_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS)
    assert read_product_ids(
        load_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS)
    ) == ["p1", "p1"]


def test_bad_records_are_quarantined_once_and_cleared_by_truncate(
    spark, landing, raw_dir
):
    options = LoadOptions(["products"], quarantine=True)
    load_landing(spark, landing, raw_dir, options)
    raw = load_landing(spark, landing, raw_dir, options)
    assert read_product_ids(raw) == ["p1", "p1", "p2"]
    assert_same_rows(
        raw.read(QUARANTINE_TABLE).drop("file_path"),
        [
            (3, "type", "product_weight_g", "p3,toys,heavy,x,3,4"),
            (4, "shape", None, "p4,toys"),
        ],
    )

    truncated = truncate_table(spark, raw_dir, "products")
    assert truncated.read("raw_products").dtypes == raw.read("raw_products").dtypes
    assert not any(truncated.read(table).count() for table in truncated.tables)


def test_row_count_mismatch_aborts_load(spark, landing, raw_dir, monkeypatch):
    original_fn = validation.records_of_clean_files
    monkeypatch.setattr(
        validation, "records_of_clean_files", lambda *args: original_fn(*args).limit(1)
    )
    with pytest.raises(CountMismatchError):
        load_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS)
    assert Store(spark, raw_dir).tables == []


def test_watch_landing_loads_each_file_exactly_once_across_restarts(
    spark, landing, raw_dir
):
    with stopped_at_publication(after=True, skip=1):
        watch_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS)
    write_landing_files(
        landing,
        {"products/later.csv": "header\np5,,,,,\n", "order_payments/x.csv": "h\n1\n"},
    )
    assert watch_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS) == 1

    raw = Store(spark, raw_dir)
    assert read_product_ids(raw) == ["p1", "p1", "p5"]
    assert_same_rows(
        load_history(raw).select("status", "rows_loaded"),
        [("LOADED", 2), ("LOADED", 1), ("REFUSED", 0)],
    )
    assert watch_landing(spark, landing, raw_dir, PRODUCT_LOAD_OPTIONS) == 0
    assert Store(spark, raw_dir).version == raw.version


def test_watch_landing_reads_only_new_archive_files(spark, tmp_path, raw_dir):
    def append_to_archive(product_id):
        record = {
            "file_path": f"products/{product_id}",
            "record_no": 2,
            "landed_at": at("2018-10-01"),
        }
        rows = [{**record, "record_text": f"{product_id},,,,,"}]
        return append_to_change_feed(
            tmp_path / "archive.parquet", "landing_records", rows
        )

    watch_landing(spark, append_to_archive("p1"), raw_dir, PRODUCT_LOAD_OPTIONS)
    with unreadable([tmp_path / "archive.parquet"]):
        assert (
            watch_landing(spark, append_to_archive("p2"), raw_dir, PRODUCT_LOAD_OPTIONS)
            == 1
        )
    assert read_product_ids(Store(spark, raw_dir)) == ["p1", "p2"]


@pytest.mark.parametrize(
    ("whole_bytes", "runaway_bytes"),
    [(MAX_WHOLE_FILE_BYTES, 10**6), (0, 10**6), (0, 100)],
)
def test_unclosed_quote_loads_same_rows_regardless_of_size_thresholds(
    spark, tmp_path, raw_dir, monkeypatch, whole_bytes, runaway_bytes
):
    monkeypatch.setattr("ordergauge.sources.framing.RUNAWAY_BYTES", runaway_bytes)
    malformed_text = "\n".join(
        ['p2,"never closed', *(f"q{i},toys,1,2,3,4" for i in range(50))]
    )
    landing = write_landing_files(
        tmp_path / "landing", {"products/a.csv": f"{VALID_CSV}{malformed_text}\n"}
    )
    with publishing(spark, raw_dir) as raw:
        landing_zone = LandingFolder(spark, landing, whole_bytes)
        load_pending(raw, landing_zone, LoadOptions(["products"], quarantine=True))

    assert read_product_ids(raw) == ["p1", "p1"]
    assert_same_rows(load_history(raw).select("data_records", "bad_records"), [(3, 1)])
    [record] = raw.read(QUARANTINE_TABLE).collect()
    pieces = [record, *raw.read(PIECES_TABLE).orderBy("piece_no").collect()]
    assert (record.record_no, record.reason) == (4, "shape")
    assert "\n".join(piece.record_text for piece in pieces) == malformed_text


def test_load_history_records_every_visible_file(spark, tmp_path, raw_dir, caplog):
    files = {
        "products/B.CSV": VALID_CSV,
        "products/c.txt": VALID_CSV,
        "products/empty": "",
        "notes.md": "x",
    }
    files |= {f"products/flawed-{i}.csv": MALFORMED_CSV for i in range(101)}
    raw = load_landing(
        spark,
        write_landing_files(tmp_path / "landing", files),
        raw_dir,
        PRODUCT_LOAD_OPTIONS,
    )
    expected = [("LOADED", None, 2), ("REFUSED", "empty", 1), ("REFUSED", "type", 101)]
    status_counts_df = load_history(raw).groupBy("status", "reason").count()
    assert_same_rows(status_counts_df, [*expected, ("UNASSIGNED", None, 1)])
    assert f"files refused: 102; see table load_history in {raw_dir}" in caplog.text


def test_flat_directory_load_with_custom_format_is_idempotent(spark, tmp_path, raw_dir):
    files = {
        "shop_PRODUCTS_1.txt": 'title\nnames\np1|"a|b,\n""c"""|-|"-"|1.5|?\nNULL||1|2|3|4\n',
        "products_2.txt": "title\nnames\np2|toys||2|3|4\n",
        "products_by_sellers.txt": "ambiguous",
    }
    options = LoadOptions(
        form=FileFormat("|", 2, ["-", "?"]), file_names=TABLE_FILE_PATTERNS
    )
    for _ in range(2):
        raw = load_landing(
            spark, write_landing_files(tmp_path / "flat", files), raw_dir, options
        )
    assert_same_rows(
        raw.read("raw_products"),
        [("p1", 'a|b,\n"c"', None, None, 1.5, None), ("NULL", "", 1.0, 2.0, 3.0, 4.0)],
    )
    assert_same_rows(
        load_history(raw).select("file_path", "status", "first_bad_record"),
        [
            ("products/shop_PRODUCTS_1.txt", "LOADED", None),
            ("products/products_2.txt", "REFUSED", 3),
            ("products_by_sellers.txt", "UNASSIGNED", None),
        ],
    )


@pytest.mark.parametrize(
    "given", [{"delimiter": "."}, {"delimiter": ";;"}, {"null_tokens": [","]}]
)
def test_ambiguous_file_format_is_rejected(given):
    with pytest.raises(ValueError):
        FileFormat(**given)
