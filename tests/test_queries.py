"""Compare every query that has an exact result with its SQL or brute-force reference implementation."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from quayside.queries import all_queries
from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.world import ReferenceModel

QUERIES = all_queries()
SNAPSHOT_FIXTURES = ["odd_dir", "sample_dir"]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future per selected test. Queries run concurrently because small jobs leave most cores idle."""

    def run_query(name: str, snapshot_dir: str) -> list:
        return QUERIES[name](spark.newSession(), snapshot_dir).collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["snapshot"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["snapshot"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def run_sql(statement: str, snapshot_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.execute(statement).fetchall()


@pytest.mark.parametrize("snapshot", SNAPSHOT_FIXTURES)
@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(expected, name)])
def test_query_matches_brute_force(request, results, name, snapshot):
    model = ReferenceModel(request.getfixturevalue(snapshot))
    assert_same_rows(results[name, snapshot].result(), getattr(expected, name)(model))


@pytest.mark.parametrize("snapshot", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, snapshot):
    assert results[name, snapshot].result() == []
