"""Check that every report with a reference SQL implementation matches it row for row."""

import pytest

from maintlens import plain_sql
from maintlens.registry import all_queries
from tests.support import assert_same_rows, run_sql, side_by_side

QUERIES = all_queries()
STATEMENTS = {
    name: sql for name, sql in plain_sql.load_statements().items() if name in QUERIES
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir):
    def compare(name):
        expected = run_sql(sample_dir, STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same_rows(QUERIES[name](spark, sample_dir), expected)

    with side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_sample_data(comparisons, name):
    comparisons[name].result()
