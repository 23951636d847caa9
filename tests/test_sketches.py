"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from rankshelf.plans.sketches import distributions, queries, reach
from tests.comparing import collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT brand, date_trunc('week', created_at)::DATE AS week, count(*), count(DISTINCT (name, query, city))
        FROM positions WHERE COLUMNS(* EXCLUDE (price, position)) IS NOT NULL GROUP BY brand, ROLLUP (week)
    """
    estimates = {
        (brand, week): metrics
        for brand, week, *metrics in collect_rows(
            queries.approx_brand_reach(spark, data_dir)
        )
    }
    for brand, week, impressions, placements in collect_rows(
        run_sql(exact_sql, data_dir)
    ):
        assert estimates.pop((brand, week)) == [
            impressions,
            pytest.approx(placements, rel=0.05, abs=2),
        ]
    assert not estimates


def test_reach_sketches_of_overlapping_batches_merge_and_stay_small(spark, warehouse):
    constant_columns = (
        "'Ours' as brand",
        "'hat' as query",
        "'Омск' as city",
        "timestamp_ntz'2025-03-03' as created_at",
    )
    for start in (0, 100_000, 100_000):
        batch_df = spark.range(start, start + 200_000).selectExpr(
            "string(id) as name", *constant_columns
        )
        daily_df = reach.merge_into_daily_reach(batch_df, str(start), warehouse).read()
    assert len(daily_df.first().sketch) < 17_000
    assert reach.estimate_brand_reach(daily_df).first()[2:] == (
        400_000,
        pytest.approx(300_000, rel=0.05),
    )


def test_quantiles_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT brand, city, list(price ORDER BY price), list(position ORDER BY position) FROM positions
        WHERE brand IS NOT NULL AND city IS NOT NULL AND position IS NOT NULL AND price >= 0 GROUP BY ALL
    """
    estimates = {
        (row.brand, row.city): row
        for row in queries.approx_price_rank_quantiles(spark, data_dir).collect()
    }
    for brand, city, prices, positions in collect_rows(run_sql(exact_sql, data_dir)):
        row = estimates.pop((brand, city))
        assert row.n == len(prices)
        for column, values in (("price", prices), ("position", positions)):
            for percentile in distributions.PERCENTILES[column]:
                estimate = row[f"{column}_p{percentile}"]
                assert estimate in values
                assert (
                    bisect_left(values, estimate) <= (percentile + 1) / 100 * row.n + 1
                )
                assert (
                    bisect_right(values, estimate) >= (percentile - 1) / 100 * row.n - 1
                )
    assert not estimates


def test_dominant_products_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT city, brand, name, count(*), (sum(count(*)) OVER (PARTITION BY city))::BIGINT FROM positions
        WHERE (city || brand || name) IS NOT NULL GROUP BY city, brand, name
    """
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_dominant_products(spark, data_dir))
    }
    for *product_key, count, city_total in collect_rows(run_sql(exact_sql, data_dir)):
        if tuple(product_key) in estimates:
            assert count >= 0.004 * city_total
            assert estimates.pop(tuple(product_key)) == (
                pytest.approx(count, abs=0.001 * city_total),
                city_total,
            )
        else:
            assert count < 0.005 * city_total
    assert not estimates


def test_finds_dominant_products_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "case when id % 200 = 0 then 'just enough' when id % 260 = 1 then 'too rare' else string(id) end as name"
    positions_df = spark.range(400_000, numPartitions=5).selectExpr(
        "'Омск' as city", "'Ours' as brand", name_expr
    )
    (product,) = distributions.find_dominant_products(positions_df).collect()
    assert (product.name, product.impressions) == (
        "just enough",
        pytest.approx(2000, abs=400),
    )
