"""Test iterative queries, which are hard to express in SQL, against brute-force implementations."""

import pytest

from rankshelf import plain_sql
from rankshelf.plans.market.queries import brand_dominance_scores
from rankshelf.plans.phrases.queries import phrase_budget_cover
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_dominance_scores(spark, data_dir):
    cards_cte = f"WITH cards AS (FROM ({plain_sql.statement('ranked_cards')}) WHERE brand <> '')"
    brands = run_sql(f"{cards_cte} SELECT DISTINCT brand FROM cards", data_dir)[
        "brand"
    ].to_pylist()
    edges_sql = f"""
        {cards_cte} SELECT low.brand AS voter, high.brand AS chosen, count(*)
        FROM cards low JOIN cards high USING (created_at, city, query)
        WHERE low.position = high.position + 1 AND low.brand <> high.brand GROUP BY ALL
    """
    edge_weights = {
        (source, target): count
        for source, target, count in collect_rows(run_sql(edges_sql, data_dir))
    }
    weighted_in_degree = dict.fromkeys(brands, 0)
    for (_, target), count in edge_weights.items():
        weighted_in_degree[target] += count
    scores = brute_force.pagerank(brands, edge_weights, 20)
    expected = [(brand, weighted_in_degree[brand], scores[brand]) for brand in brands]
    assert_same_rows(brand_dominance_scores(spark, data_dir), expected)


@pytest.mark.parametrize("budget", [2, 10])
def test_budget_cover(spark, data_dir, budget):
    phrase_products_sql = "SELECT DISTINCT query, brand, name FROM positions WHERE (query || brand || name) IS NOT NULL"
    products_by_phrase = {}
    for phrase, *product in collect_rows(run_sql(phrase_products_sql, data_dir)):
        products_by_phrase.setdefault(phrase, set()).add(tuple(product))
    assert_same_rows(
        phrase_budget_cover(spark, data_dir, budget),
        brute_force.greedy_max_coverage(products_by_phrase, budget),
    )
