"""Every query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordergauge.catalog import discover_queries
from ordergauge.definitions import has_sql_definition
from tests.support.compare import assert_matches_sql_definition

QUERIES = discover_queries()
ORDERED_QUERIES = {
    "kpi_by_seller",
    "kpi_by_category",
    "kpi_trend_month",
    "worst_sellers",
    "refresh_history",
}
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each is too small to saturate Spark."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql_definition(
            QUERIES[name](spark, data_dir),
            name,
            data_dir,
            ordered=name in ORDERED_QUERIES,
        )

    cases = [
        t.callspec.params
        for t in request.session.items
        if "comparisons" in t.fixturenames
    ]
    paths = {fixture: request.getfixturevalue(fixture) for fixture in DATA_DIR_FIXTURES}
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, case["name"], paths[case["folder"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(comparisons, name, folder):
    comparisons[name, folder].result()
