"""Test every query that has a SQL equivalent against its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from orderlift.queries import sql
from orderlift.queries.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.odd_data import write_edge_case_folder
from tests.support import paths_for_large_data, write_data_folder

SQL_NAMES_BY_QUERY = {
    **{
        name: name
        for name in QUERIES
        if resources.files(sql).joinpath(f"{name}.sql").is_file()
    },
    "experiment_analysis": "ab_lift",
    "stream_lift_monitor": "ab_lift",
}
CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module", params=["standard", "odd", "empty"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "standard":
        yield data_dir
    elif request.param == "empty":
        yield write_data_folder(tmp_path_factory.mktemp("empty"))
    else:
        with paths_for_large_data(spark):
            yield write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently and yield their futures by query name.

    Running one comparison at a time would leave most cores idle.
    """

    def compare_query(name):
        assert_matches_sql(
            QUERIES[name](spark, folder), sql.load_sql(SQL_NAMES_BY_QUERY[name]), folder
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {name: pool.submit(compare_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_NAMES_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
