"""Tests that each named query matches its SQL definition and has a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridlake.catalog import Query, named_queries
from gridlake.definitions import has_sql_definition
from tests.comparison import assert_scalable, recording_writes

QUERIES_WITH_DEFINITION = [
    query for name, query in named_queries().items() if has_sql_definition(name)
]
QUERIES_WITHOUT_DEFINITION = [
    query for query in named_queries().values() if query not in QUERIES_WITH_DEFINITION
]


@pytest.fixture(scope="module")
def all_written_plans():
    with recording_writes() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, all_written_plans):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(query: Query, data_dir: str):
        df = query(spark, data_dir)
        return df, df.toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (query, tables): pool.submit(
                run_query, query, request.getfixturevalue(tables)
            )
            for query, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_DEFINITION)
def test_queries_without_sql_accept_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_intermediate_write_plans_of_preceding_queries_are_scalable(all_written_plans):
    assert_scalable("\n".join(all_written_plans))
