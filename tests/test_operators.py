"""Test the general-purpose operators against brute-force implementations."""

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankshelf.operators import set_joins
from rankshelf.operators.components import connected_components
from rankshelf.operators.grid import sharded_cross_join
from rankshelf.operators.groups import exact_quantiles
from rankshelf.operators.pagerank import pagerank
from rankshelf.operators.spreading import repartition_if_skewed
from rankshelf.session import create_local_df
from rankshelf.sources.scratch import materialize
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows

MEMBERS_SCHEMA = "owner int, item int"
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def generate_skewed_sets(seed: int, count: int, sizes: range) -> list[set[int]]:
    """Generate sets heavily skewed toward low item IDs, including near-duplicates."""
    rng = Random(seed)
    sets = []
    for _ in range(count):
        sampled_items = {
            int(rng.paretovariate(0.4)) % 60 for _ in range(rng.choice(sizes))
        }
        sets.append(
            rng.choice(sets) ^ {rng.randrange(60)}
            if sets and rng.random() < 0.5
            else sampled_items
        )
    return sets


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(500, 900)
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)] + [
        (5000, 5000),
        (1, 0),
        (7, None),
    ]
    actual = connected_components(create_local_df(spark, edges, "a long, b long"))
    assert_same_rows(
        actual, brute_force.components([(a, b) for a, b in edges if b not in (a, None)])
    )


@pytest.mark.parametrize("iterations", [0, 1, 7, 12])
def test_pagerank_with_dangling_and_isolated_nodes(spark, iterations):
    edge_weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "a"): 1,
        ("d", "c"): 2,
        ("e", "e"): 0,
    }
    rows = [(*pair, weight) for pair, weight in edge_weights.items()]
    edges = create_local_df(spark, rows, "source string, target string, weight long")
    assert_same_rows(
        pagerank(edges, iterations),
        brute_force.pagerank("abcde", edge_weights, iterations).items(),
    )


@pytest.mark.parametrize("min_shared", [1, 2, 5])
def test_overlap_join_finds_all_pairs_when_hot_keys_are_split(spark, min_shared):
    sets = generate_skewed_sets(min_shared, 80, range(25))
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    members = create_local_df(spark, rows, "owner int, item int")
    with patch.object(set_joins, "SETS_PER_BLOCK", 3):
        actual = set_joins.find_overlapping_sets(members, min_shared)
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    ]
    assert_same_rows(actual, [pair for pair in overlaps if pair[2] >= min_shared])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_similarity_join_finds_all_pairs_when_hot_keys_are_split(spark, threshold):
    sets = generate_skewed_sets(7, 300, range(30))
    rows = [(set_id % 2, set_id, list(items)) for set_id, items in enumerate(sets)]
    sets_df = create_local_df(spark, rows, "kind int, owner int, items array<int>")
    with patch.object(set_joins, "SETS_PER_BLOCK", 3):
        actual = set_joins.find_similar_sets(sets_df, ["kind"], threshold)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a % 2 == b % 2 and sets[a]
    ]
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    normalized_pairs = actual.selectExpr(
        "least(owner_a, owner_b)", "greatest(owner_a, owner_b)", "similarity"
    )
    assert_same_rows(
        normalized_pairs, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


def test_overlap_join_avoids_pair_explosion_on_items_shared_by_all_sets(spark):
    # Self-joining all 100,000 sets on their four common items would produce 20 billion rows.
    members = spark.range(100_000).selectExpr(
        "id as owner", "explode(array(-1, -2, -3, -4, id div 2)) as item"
    )
    assert_same_rows(
        set_joins.find_overlapping_sets(members, 5).groupBy("shared").count(),
        [(5, 50_000)],
    )


def test_overlap_join_avoids_pair_explosion_on_small_sets_of_frequent_items(spark):
    rng = Random(0)
    sets = [frozenset(rng.sample(range(40), 5)) for _ in range(100_000)]
    members = create_local_df(
        spark,
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        MEMBERS_SCHEMA,
    )
    identical_pair_count = sum(
        count * (count - 1) // 2 for count in Counter(sets).values()
    )
    assert_same_rows(
        set_joins.find_overlapping_sets(materialize(members), 5)
        .groupBy("shared")
        .count(),
        [(5, identical_pair_count)],
    )


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_overlap_join_finds_all_pairs_when_frequent_items_form_composite_keys(
    spark, min_shared
):
    rng = Random(min_shared)
    sets = [
        {*rng.sample(range(30), rng.randint(2, 7)), *rng.sample(range(30, 900), 2)}
        for _ in range(1200)
    ]
    sets += [set(range(1000, 1008))] * 60
    members = create_local_df(
        spark,
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
        MEMBERS_SCHEMA,
    )
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    actual = set_joins.find_overlapping_sets(members, min_shared)
    assert sorted(collect_rows(actual)) == [
        pair for pair in overlaps if pair[2] >= min_shared
    ]


def test_similarity_join_avoids_pair_explosion_on_small_vocabulary(spark):
    # Each item occurs in 10,000 five-digit numbers, but each number matches only its four-digit prefix.
    digits_expr = "transform(sequence(1, size), place -> place || substr(lpad(id, size, '0'), place, 1)) as items"
    four_digit_df, five_digit_df = (
        spark.range(10**size).selectExpr("id", f"{size} as size") for size in (4, 5)
    )
    sets_df = four_digit_df.union(five_digit_df).selectExpr(
        "id * 10 + size as owner", digits_expr
    )
    assert_same_rows(
        set_joins.find_similar_sets(sets_df, [], 0.8).groupBy("similarity").count(),
        [(0.8, 100_000)],
    )


@few_examples
@given(
    values=st.lists(st.integers(-5, 20), min_size=1, max_size=40),
    q=st.sampled_from([0.0, 0.5, 0.95, 1.0]),
)
def test_exact_quantiles_interpolate_like_numpy(spark, values, q):
    rows = [("only", value, count) for value, count in Counter(values).items()]
    histogram = create_local_df(spark, rows, "key string, value int, count long")
    assert exact_quantiles(
        histogram, ["key"], "value", {"q": q}
    ).first().q == pytest.approx(np.quantile(values, q))


def test_repartitions_only_skewed_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(10_000 * parallelism, numPartitions=parallelism)
    assert repartition_if_skewed(balanced_df) is balanced_df

    repartitioned_df = repartition_if_skewed(
        balanced_df.union(spark.range(50_000 * parallelism, numPartitions=1))
    )
    partition_sizes = [
        count
        for _, count in repartitioned_df.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 60_000 * parallelism
        and max(partition_sizes) <= 2 * 60_000
    )


def test_sharded_cross_join_returns_each_combination_once(spark):
    grid = sharded_cross_join(
        spark.range(50).toDF("item"), spark.range(3).toDF("setting"), "item"
    )
    assert_same_rows(
        grid, [(item, setting) for item in range(50) for setting in range(3)]
    )
