"""End-to-end CLI tests, from synthetic landing files to a refreshed report."""

import pytest

from ordergauge.catalog import discover_queries
from ordergauge.cli import COMMANDS, main
from tests.support.compare import rows_of
from tests.support.tables import (
    append_to_change_feed,
    make_change_record,
    write_landing_files,
    order,
)


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"ordergauge {command}" in capsys.readouterr().out


def test_batch_run_followed_by_refresh(spark, tmp_path, capsys):
    timestamps = "2018-01-10 12:00:00,,,2018-01-15 12:00:00,2018-01-20 00:00:00"
    files = {
        "orders/1.csv": f"header\na,c1,delivered,{timestamps}\n",
        "order_items/1.csv": "header\na,1,p1,s1,,9.90,1\nb,1,p1,s1,,9.90,1\n",
        "order_reviews/1.csv": 'header\nr1,a,5,,"bom,\nmuito bom",\n',
    }
    raw_dir, analytics_dir, output_dir = (
        str(tmp_path / name) for name in ("raw", "analytics", "saved")
    )
    main(
        [
            "run",
            write_landing_files(tmp_path / "landing", files),
            str(tmp_path),
            "--first-day",
            "2018-01-01",
        ]
    )
    feed = append_to_change_feed(
        tmp_path / "feed",
        "order_changes",
        [make_change_record(1, "INSERT", order("b"))],
    )
    main(["refresh", feed, raw_dir, analytics_dir])
    main(["runs", analytics_dir])
    assert "2018-09-02 06:00:00|SUCCEEDED" in capsys.readouterr().out

    main(["--save", output_dir, "query", "kpi_trend_month", analytics_dir])
    assert rows_of(spark.read.parquet(output_dir)) == [(2018, 1, 2, 100.0, 50.0, 50.0)]

    main(["compact", analytics_dir, "fact_orders"])
    unmatched_sql = "SELECT order_id FROM analytics.fact_orders ANTI JOIN raw.orders USING (order_id)"
    main(["sql", str(tmp_path), unmatched_sql])
    assert "|       b|" in capsys.readouterr().out


def test_run_from_flat_directory_and_failed_refresh_reporting(spark, tmp_path, capsys):
    files = {
        "sales.txt": "a;c1;shipped;-;-;-;-;-\n",
        "all_order_items.txt": "a;1;p1;s1;-;9.90;1\n",
    }
    landing = write_landing_files(tmp_path / "flat", files)
    analytics_dir = str(tmp_path / "analytics")
    format_args = ["--delimiter", ";", "--header-lines", "0", "--null-tokens", "-"]
    main(["run", landing, str(tmp_path), *format_args, "--flat", "orders=sales.*"])
    main(["export", analytics_dir, str(tmp_path / "export")])
    assert spark.read.parquet(str(tmp_path / "export/fact_orders")).first().price == 9.9

    with pytest.raises(Exception, match="no such feed"):
        main(
            [
                "refresh",
                str(tmp_path / "no such feed"),
                str(tmp_path / "raw"),
                analytics_dir,
            ]
        )
    capsys.readouterr()
    main(["runs", analytics_dir])
    stdout = capsys.readouterr().out
    assert "06:00:00|FAILED" in stdout and "PATH_NOT_FOUND" in stdout
