"""Tests for the fact table and the jobs that write the star schema."""

from datetime import date

import duckdb
import pytest

from ordergauge.catalog import discover_queries
from ordergauge.operators.dimensions import CALENDAR, SELLER
from ordergauge.operators.fact import FACT_TABLE, FLAG_COLUMNS
from ordergauge.plans.batch_run import run_batch
from ordergauge.plans.conform import BrokenRelationshipError, conform_star
from ordergauge.plans.dashboard import export_model, refresh_visuals
from ordergauge.plans.marts import kpi_mart_daily
from ordergauge.plans.star import build_dimension, build_fact, build_star
from ordergauge.plans.upkeep import fact_compaction
from ordergauge.sources.files import FileSystem
from ordergauge.sources.star import open_star
from ordergauge.sources.store import Store, TableExistsError
from tests.support.compare import assert_matches_sql_definition, assert_same_rows
from tests.support.faults import stopped_at_publication, unreadable
from tests.support.tables import item, order, review, write_input_tables


@pytest.fixture
def raw_dir(tmp_path):
    write_input_tables(
        tmp_path / "raw", raw_orders=[order("a")], raw_order_items=[item("a")]
    )
    return tmp_path / "raw"


@pytest.fixture(scope="module")
def analytics_dir(spark, awkward_dir, tmp_path_factory):
    return build_star(spark, awkward_dir, tmp_path_factory.mktemp("analytics")).location


def test_fact_flag_edge_cases(spark, tmp_path):
    cases = [
        (order("at the estimate", arrived="2018-01-20"), [4], [(1, 1, 1)]),
        (order("later that day", arrived="2018-01-20 00:00:01"), [5], [(0, 1, 0)]),
        (order("no arrival", arrived=None), [5], [(0, 1, 0)]),
        (order("no estimate", promised=None), [5], [(0, 1, 0)]),
        (order("called off", status="canceled"), [5], [(0, 1, 0)]),
        (order("misspelt", status="Delivered"), [10], [(0, 1, 0)]),
        (order("lukewarm"), [3], [(1, 0, 0)]),
        (order("unscored"), [None], [(1, 0, 0)]),
        (order("unreviewed"), [], [(1, 0, 0)]),
        (order("two reviews"), [2, 5], [(1, 0, 0), (1, 1, 1)]),
        (order(None), [5], []),
    ]
    write_input_tables(
        tmp_path,
        raw_orders=[row for row, _, _ in cases] + [order("no items")],
        raw_order_items=[item(row["order_id"]) for row, _, _ in cases]
        + [item("no order")],
        raw_order_reviews=[
            review(row["order_id"], s) for row, scores, _ in cases for s in scores
        ],
    )
    assert_same_rows(
        open_star(spark, tmp_path).fact().select("order_id", *FLAG_COLUMNS),
        [(row["order_id"], *flags) for row, _, expected in cases for flags in expected],
    )


def test_date_dimension_matches_sql_definition(spark, empty_dir):
    assert CALENDAR.last == date(2019, 4, 14)
    assert_matches_sql_definition(CALENDAR.rows(spark), "dim_date", empty_dir)


def test_replacing_existing_tables_requires_overwrite(spark, raw_dir, tmp_path):
    target = tmp_path / "analytics"
    build_fact(spark, raw_dir, target)
    built = build_star(spark, raw_dir, target)
    for build in (build_star, build_fact, lambda *args: build_dimension(*args, SELLER)):
        with pytest.raises(TableExistsError):
            build(spark, raw_dir, target)
    rebuilt = build_star(spark, raw_dir, target, overwrite_dimensions=True)
    assert rebuilt.version == built.version + 1


def test_failed_rebuild_preserves_existing_fact_table(spark, raw_dir, tmp_path):
    build_fact(spark, raw_dir, tmp_path / "analytics")
    (raw_dir / "raw_order_items.parquet").write_text("made up, and not Parquet")
    with pytest.raises(Exception, match="raw_order_items"):
        build_fact(spark, raw_dir, tmp_path / "analytics", overwrite=True)
    assert Store(spark, tmp_path / "analytics").read(FACT_TABLE).count() == 1


def read_column_externally(spark, table_dir, column):
    values = duckdb.sql(f"SELECT {column} FROM '{table_dir}/**/*.parquet'").fetchall()
    assert_same_rows(spark.read.parquet(str(table_dir)).select(column), values)
    return [value for (value,) in values]


def test_export_overwrites_previous_export_for_external_readers(
    spark, raw_dir, tmp_path
):
    for order_id, item_count in (("a", 1), ("b", 2)):
        items = [item(order_id)] * item_count
        write_input_tables(raw_dir, raw_orders=[order(order_id)], raw_order_items=items)
        export_model(spark, raw_dir, tmp_path / "export")
        refresh_visuals(spark, raw_dir, tmp_path / "export")
    assert read_column_externally(
        spark, tmp_path / "export/fact_orders", "order_id"
    ) == ["b", "b"]
    assert (
        len(read_column_externally(spark, tmp_path / "export/dim_date", "date_key"))
        == 1200
    )
    assert read_column_externally(spark, tmp_path / "export/card", "total_orders") == [
        2,
        2,
        2,
    ]


def test_failed_export_preserves_previous_export(spark, raw_dir, tmp_path, monkeypatch):
    def list_visible_files():
        return sorted((tmp_path / "export").glob("[!_]*/*"))

    def fail_on_dim_date_move(fs, source, target, move=FileSystem.move):
        if "_staging" in source and source.endswith("dim_date"):
            raise OSError("cannot rename")
        move(fs, source, target)

    export_model(spark, raw_dir, tmp_path / "export")
    original_files = list_visible_files()
    with unreadable([raw_dir / "raw_sellers.parquet"]), pytest.raises(
        Exception, match="sellers"
    ):
        export_model(spark, raw_dir, tmp_path / "export")
    monkeypatch.setattr(FileSystem, "move", fail_on_dim_date_move)
    with pytest.raises(OSError, match="cannot rename"):
        export_model(spark, raw_dir, tmp_path / "export")
    assert list_visible_files() == original_files


def test_export_does_not_overwrite_store_tables(spark, analytics_dir):
    with pytest.raises(TableExistsError):
        export_model(spark, analytics_dir, analytics_dir)


def test_conformed_star_with_unmatched_foreign_keys_is_not_published(
    spark, raw_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "ordergauge.plans.conform.members", lambda dim, source, _: dim.rows(source)
    )
    with pytest.raises(BrokenRelationshipError, match="3 unmatched"):
        conform_star(spark, raw_dir, tmp_path / "star")
    assert Store(spark, tmp_path / "star").tables == []


def test_batch_run_can_be_retried_after_failure_between_stages(
    spark, sample_dir, tmp_path
):
    landing = f"{sample_dir}/landing_records.parquet"
    with stopped_at_publication(skip=1):
        run_batch(spark, landing, tmp_path)
    assert "raw_orders" in Store(spark, tmp_path / "raw")
    assert Store(spark, tmp_path / "analytics").tables == []
    assert_matches_sql_definition(
        run_batch(spark, landing, tmp_path), "files_to_kpis", sample_dir
    )
