"""Tests that compare each named query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from rankshelf import plain_sql
from rankshelf.catalog import get_named_queries
from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_matches_reference_sql, collect_rows, run_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]
# The two excluded jobs return rows even for empty input; `test_collection` and `test_dashboard` cover them.
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name
    not in [*QUERIES_WITH_SQL, "live_marketplace_collection", "publish_sql_tables"]
]
ORDERED_QUERIES = {
    "hourly_impressions": 1,
    "hourly_presence_share": 1,
    "hourly_avg_price": 1,
    "daily_impressions_price": 1,
    "daily_known_price": 2,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons and return their futures, keyed by query name and data fixture.

    They run concurrently because a single query on small tables leaves most cores idle.
    """

    def compare_with_sql(name: str, data_dir: str) -> None:
        assert_matches_reference_sql(QUERIES[name](spark, data_dir), name, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["folder"]): pool.submit(
                compare_with_sql, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }


@pytest.fixture(scope="module")
def awkward_dir_of_this_century(tmp_path_factory):
    """Write the edge-case tables with campaign end dates capped at 2060-02-29.

    The daily ad ledger would otherwise have millions of rows for campaigns that end in 9999.
    """
    tables = generate_edge_case_tables(seed=1)
    max_end_date = datetime(2060, 2, 29)
    campaigns = [
        (*row[:6], row[6] and min(row[6], max_end_date), row[7])
        for row in tables["ad_campaigns"]
    ]
    return write_tables(
        tmp_path_factory.mktemp("century"), **tables | {"ad_campaigns": campaigns}
    )


def get_data_dir_fixtures(name: str) -> list[str]:
    return [
        "sample_dir",
        "awkward_dir_of_this_century" if name == "daily_ad_ledger" else "awkward_dir",
        "empty_dir",
    ]


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        (name, folder)
        for name in QUERIES_WITH_SQL
        for folder in get_data_dir_fixtures(name)
    ],
)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert collect_rows(QUERIES[name](spark, empty_dir)) == []


@pytest.mark.parametrize(("name", "sort_columns"), ORDERED_QUERIES.items())
def test_row_order_matches_reference_sql(spark, awkward_dir, name, sort_columns):
    actual = QUERIES[name](spark, awkward_dir)
    expected = run_sql(plain_sql.statement(name), awkward_dir)
    assert [row[:sort_columns] for row in collect_rows(actual)] == [
        row[:sort_columns] for row in collect_rows(expected)
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_dir, name):
    assert run_sql(plain_sql.statement(name), awkward_dir).num_rows > 0
