"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from salesmart.queries.catalog import all_queries
from tests.support import TABLE_SETS, assert_same_table, run_sql, settings

ORDERED_QUERIES = {
    "revenue_margin_by_region",
    "top_sales_reps",
    "monthly_revenue_trend",
    "segment_category_performance",
    "discount_leakage",
    "top_products",
}


def _expected_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_EXPECTED_SQL = [
    pytest.param(q, id=name) for name, q in all_queries().items() if _expected_sql(q)
]


@pytest.fixture(scope="module", params=TABLE_SETS)
def outcomes(request, spark):
    """Return the data directory and a mapping from each selected query to its result future.

    Queries run concurrently because a single query on tables this small leaves most cores idle.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    tests = [test for test in request.session.items if test.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(spark, TABLE_SETS[request.param]), ThreadPoolExecutor(5) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(outcomes, query):
    data_dir, futures = outcomes
    expected = run_sql(_expected_sql(query), data_dir)
    assert_same_table(
        futures[query].result(), expected, query.__name__ in ORDERED_QUERIES
    )
