"""Tests for near-duplicate clustering, using brute-force pairwise comparison as the reference."""

from itertools import combinations
from random import Random

import pytest

from rankshelf.llm.minhash import drop_near_duplicates, near_duplicates
from rankshelf.llm.queries import document_near_duplicates
from rankshelf.llm.recipe import read_table
from rankshelf.llm.signatures import MinHash
from rankshelf.llm.stars import star_components
from rankshelf.session import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    reference_components,
    prose,
    with_conflicting_columns,
)


def brute_force_dedup(texts: dict[int, str | None], threshold_pct: int) -> list[tuple]:
    shingles, inverted_index = {}, {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index.setdefault(shingle, []).append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    component = reference_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], component[doc_id] == doc_id)
        for doc_id in shingles
    ]


def make_numbered_words(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    base_words = prose(rng, 150).split()
    passage = prose(rng, 120)
    edited = []
    for variant in range(150):
        edit_positions = rng.sample(range(len(base_words)), rng.randint(1, 3))
        edited.append(
            " ".join(
                f"edit{variant}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    shared_prefix = [f"{passage} {prose(rng, rng.randint(5, 60))}" for _ in range(100)]
    chain = [
        make_numbered_words(6 * step, 6 * step + 100, "chain") for step in range(40)
    ]
    # Pairs sharing 85 and 84 of 100 shingles: at and just below the 85% Jaccard threshold.
    boundary_cases = [
        make_numbered_words(0, n, prefix)
        for n, prefix in ((104, "a"), (89, "a"), (104, "b"), (88, "b"))
    ]
    duplicates = [passage, passage.upper().replace(" ", "\t\n")] * 20 + [
        "two words",
        "é",
        "É",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edited,
        *shared_prefix,
        *chain,
        *boundary_cases,
        *duplicates,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "block_load"), [(85, 1_000_000), (85, 25_000), (80, 60_000)]
)
def test_clusters_match_brute_force_for_any_block_size(
    spark, texts, percent, block_load
):
    actual_df = near_duplicates(
        documents(spark, texts), MinHash(percent), block_load=block_load
    )
    assert_same_rows(actual_df, brute_force_dedup(dict(enumerate(texts)), percent))


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        collect_rows(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    assert_same_rows(
        document_near_duplicates(spark, sample_dir), brute_force_dedup(texts, 85)
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = make_numbered_words(0, 100_000, "w")
    expected = [
        (1, "same text"),
        (None, "same text"),
        (3, None),
        (4, None),
        (5, long_text),
        (7, long_text[:300_000]),
    ]
    duplicates = [
        (1, "same text"),
        (2, "Same  text"),
        (2, "Same  text"),
        (6, f"{long_text} and more"),
    ]
    docs_df = create_local_df(
        spark, [(*row, None, None) for row in expected + duplicates], DOCUMENTS_SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "listed", "id", "node")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_star_components_handles_long_chains_hubs_and_random_edges(spark):
    rng = Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(200, 400)]]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(300)]
    expected = [
        (node, root)
        for node, root in reference_components(range(1000), edges).items()
        if node != root
    ]
    assert_same_rows(
        star_components(
            create_local_df(spark, [*edges, (5, 5), (None, 3)], "x long, y long")
        ),
        expected,
    )
