"""Every query with a SQL specification returns exactly its rows.

Each is checked on the sample data, and on messy data by the routes that large tables take.
"""

import importlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

import caseloom
from caseloom.cli import QUERY_PACKAGES
from caseloom.specs import specification
from tests.compare import assert_matches_sql
from tests.settings import force_large_table_strategies


def _iter_specified_queries() -> Iterator[Callable]:
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"caseloom.{package}.queries")
        for statement in sorted(
            Path(caseloom.__file__).parent.glob(f"{package}/sql/*.sql")
        ):
            if query := getattr(module, statement.stem, None):
                yield query


@pytest.fixture(scope="module", params=["sample", "messy"])
def comparisons(request, spark) -> Iterator[dict[Callable, Future]]:
    """Start the comparisons of all selected queries. On small data one query cannot keep the cores busy."""
    export = request.getfixturevalue(f"{request.param}_export")
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected = [case["query"] for case in cases if case["comparisons"] == request.param]

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, export), specification(query.__name__), export)

    with (
        force_large_table_strategies(spark)
        if request.param == "messy"
        else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list(_iter_specified_queries()))
def test_query_matches_its_specification(comparisons, query):
    comparisons[query].result()
