"""Test that every exact query matches its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hearthscope.catalog import discover_queries
from hearthscope.equivalents import has_equivalent
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
CASES = [
    *(("messy", name) for name in QUERIES if has_equivalent(name)),
    *(
        ("sf0.01", name)
        for name in ("build_segments", "build_roles", "build_report_pack")
    ),
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, messy_data, sample_data
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since Spark overhead dominates queries on small tables."""

    def compare_with_sql(tables: str, name: str) -> int:
        data_dir = messy_data if tables == "messy" else str(sample_data / tables)
        return assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    assert comparisons[tables, name].result() > 0
