"""Every query with reference SQL returns exactly the rows that SQL produces in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from moodwire.queries import all_queries, get_reference_sql
from tests.comparison import assert_same_table, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
CASES = [
    (name, dataset) for name in QUERIES_WITH_SQL for dataset in ("realistic", "odd")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, odd_tables):
    """Run the selected cases on four threads, since planning dominates small queries' runtime."""
    data_dirs = {"realistic": sample_tables, "odd": odd_tables}

    def assert_matches_reference(name, dataset):
        expected = run_sql(
            data_dirs[dataset], get_reference_sql(QUERIES_WITH_SQL[name])
        )
        assert expected.num_rows > 0
        assert_same_table(QUERIES_WITH_SQL[name](spark, data_dirs[dataset]), expected)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params["case"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(assert_matches_reference, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
