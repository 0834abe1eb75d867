"""Test each query against its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests import odd_data
from tests.compare import assert_matches_sql
from ticketgrid.cli.queries import QUERIES

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield a comparison future per query. They run concurrently, as none saturates the cores."""
    if request.param == "sample":
        data_dir = str(data_root / "sf0.001")
    else:
        data_dir = odd_data.write(tmp_path_factory.mktemp("odd"))

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
