"""Tests for embedding similarity search against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from rankshelf.llm.neighbours import NNDescentConfig, embedding_duplicates, find_links
from rankshelf.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_components, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]


def embeddings(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_local_df(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )


@pytest.mark.parametrize("max_links", [10, 1000], ids=["counted", "listed"])
def test_matches_brute_force_on_pairs_chains_duplicates_and_oversized_clusters(
    spark, max_links
):
    rng = np.random.RandomState(0)
    base_vectors = rng.standard_normal((400, 32))
    angles = np.radians(np.arange(0, 200, 10))[:, None]
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:100] + 0.2 * rng.standard_normal((100, 32)),
            base_vectors[100] + 0.05 * rng.standard_normal((200, 32)),
            base_vectors[101] + 0.14 * rng.standard_normal((100, 32)),
            np.repeat(base_vectors[:2], 30, axis=0),
            np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        ]
    )
    labels = (np.arange(len(vectors)) % 50 == 7).astype(int)
    config = NNDescentConfig(max_links=max_links, leaf_size=16, block_size=100)
    result_df = embedding_duplicates(embeddings(spark, vectors, labels), config)
    assert_same_rows(
        result_df.drop("audited_recall"), brute_force_dedup(vectors, labels)
    )


def test_matches_brute_force_on_variable_density_cluster_with_duplicates(spark):
    rng = np.random.RandomState(2)
    cluster = rng.standard_normal(24) + np.linspace(0.01, 0.3, 700)[
        :, None
    ] * rng.standard_normal((700, 24))
    vectors = rng.permutation(
        np.concatenate([cluster, cluster[::7], rng.standard_normal((200, 24))])
    )
    labels = np.zeros(len(vectors), int)
    result_df = embedding_duplicates(
        embeddings(spark, vectors, labels), NNDescentConfig(block_size=64)
    )
    assert_same_rows(
        result_df, [(*row, 1.0) for row in brute_force_dedup(vectors, labels)]
    )


def test_barely_connected_clusters_form_one_component(spark):
    rng = np.random.RandomState(4)
    angles = np.repeat([0.0, 0.23], 100)[:, None]
    vectors = (
        np.cos(angles) * np.eye(16)[0]
        + np.sin(angles) * np.eye(16)[1]
        + 0.01 * rng.standard_normal((200, 16))
    )
    labels = np.zeros(len(vectors), int)
    expected = brute_force_dedup(vectors, labels)
    assert {component for _, _, component, _ in expected} == {0}
    assert_same_rows(
        embedding_duplicates(embeddings(spark, vectors, labels)).drop("audited_recall"),
        expected,
    )


def test_large_clique_produces_one_link_row_per_vector(spark):
    rng = np.random.RandomState(3)
    clique_size = 10_000
    near_duplicates = np.ones(32) + 0.03 * rng.standard_normal((clique_size, 32))
    vectors = np.concatenate(
        [near_duplicates, rng.standard_normal((2 * clique_size, 32))]
    )
    vectors_df = embeddings(spark, vectors, np.zeros(len(vectors), int))
    nodes_df = vectors_df.selectExpr(
        "vec_id AS node",
        "bigint(label) AS group",
        "embedding AS vector",
        "1L AS copies",
    )
    links_df, recall = find_links(nodes_df, NNDescentConfig(trees=3))
    assert_same_rows(
        links_df.select("node", "other", "linked"),
        [(node, 0, clique_size - 1) for node in range(clique_size)],
    )
    assert recall == 1


def test_nn_descent_recovers_from_poor_seeds_and_audit_reports_recall(spark):
    vectors = np.random.RandomState(1).standard_normal((600, 4))
    labels = np.zeros(600, int)
    result_df = embedding_duplicates(
        embeddings(spark, vectors, labels),
        NNDescentConfig(leaf_size=2, trees=2, audits=1),
    )
    rows = sorted(result_df.collect())
    expected = brute_force_dedup(vectors, labels)
    recalls = [
        row.n_links / n_links
        for row, (_, n_links, _, _) in zip(rows, expected)
        if n_links
    ]
    assert max(recalls) == 1 and rows[0].audited_recall == pytest.approx(
        np.mean(recalls)
    )
    assert rows[0].audited_recall > 0.97


@pytest.mark.parametrize("n_crowded", [0, 300])
def test_finds_pairs_in_large_cluster_without_audit_fallback(spark, n_crowded):
    rng = np.random.RandomState(6)
    cluster = 1 + 0.25 * rng.standard_normal((3000, 96))
    near_duplicates = cluster[:40] + 0.05 * rng.standard_normal((40, 96))
    vectors = np.concatenate(
        [
            cluster,
            near_duplicates,
            cluster[-1] + 0.02 * rng.standard_normal((n_crowded, 96)),
        ]
    )
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(
        neighbours=2, max_links=4, leaf_size=4, block_size=500, min_recall=0, audits=1
    )
    result_df = embedding_duplicates(embeddings(spark, vectors, labels), config)
    assert_same_rows(
        result_df.drop("audited_recall"), brute_force_dedup(vectors, labels)
    )


@pytest.mark.parametrize(
    "audited_vectors", [1, 1000], ids=["no link sampled", "low recall"]
)
def test_label_with_unverified_recall_falls_back_to_exact_search(
    spark, audited_vectors
):
    rng = np.random.RandomState(7)
    base_vectors = rng.standard_normal((1500, 64))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:8] + 0.17 * rng.standard_normal((8, 64))]
    )
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(
        leaf_size=1, block_size=500, audited_vectors=audited_vectors, audits=1, trees=1
    )
    result_df = embedding_duplicates(embeddings(spark, vectors, labels), config)
    assert_same_rows(
        result_df, [(*row, 1.0) for row in brute_force_dedup(vectors, labels)]
    )


def test_invalid_and_unmatched_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        (None, 1),
        ([], 1),
        ([0.0, -0.0], 1),
        ([1.0, None], 1),
        ([1.0, nan], 1),
        ([inf, 1.0], 1),
        ([1.0], None),
    ]
    isolated = [*invalid * 2, ([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1)]
    rows = [(vec_id, *row) for vec_id, row in enumerate(isolated)] + [
        (None, [1.0, 0.0], 1)
    ]
    linked = [
        (100, [1.0, 0.0], 1),
        (100, [1.0, 0.0], 1),
        (101, [1e300, 1e298], 1),
        (102, [1e-300, 0.0], 1),
    ]
    # This pair's cosine similarity is 49 / 50, exactly the threshold.
    linked += [(200, [1.0, 0.0, 0.0, 0.0], 1), (201, [49.0, 9.0, 3.0, 3.0], 1)]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows + linked, EMBEDDINGS_SCHEMA),
        "node",
        "group",
        "kept",
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (200, 1, 200, True),
        (201, 1, 200, False),
    ]
    expected += [(vec_id, 3, 100, vec_id == 100) for vec_id in (100, 100, 101, 102)]
    assert_same_rows(embedding_duplicates(vectors_df).drop("audited_recall"), expected)


def test_pairs_within_quantization_error_of_threshold_use_full_precision(spark):
    rng = np.random.RandomState(5)
    planes = np.linalg.qr(rng.standard_normal((120, 48, 2)))[0]
    angles = (
        np.arccos(0.98) + np.tile([-1e-2, -1e-4, -1e-9, 1e-9, 1e-4, 1e-2], 20)[:, None]
    )
    vectors = np.concatenate(
        [
            planes[:, :, 0],
            np.cos(angles) * planes[:, :, 0] + np.sin(angles) * planes[:, :, 1],
        ]
    )
    labels = np.zeros(len(vectors), int)
    expected = brute_force_dedup(vectors, labels)
    assert sum(n_links for _, n_links, _, _ in expected) == 120
    assert_same_rows(
        embedding_duplicates(embeddings(spark, vectors, labels)).drop("audited_recall"),
        expected,
    )


def test_different_vectors_with_same_id_are_linked_independently(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (5, [1.0, 0.01], 0),
        (5, [0.01, 1.0], 0),
        (7, [0.0, 1.0], 0),
        (8, [-0.0, 1.0], 0),
    ]
    result_df = embedding_duplicates(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    ).drop("audited_recall")
    assert_same_rows(
        result_df,
        [
            (1, 1, 1, True),
            (5, 1, 1, False),
            (5, 2, 5, True),
            (7, 2, 5, False),
            (8, 2, 5, False),
        ],
    )
