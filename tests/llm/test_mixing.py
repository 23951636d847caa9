"""Tests for source mixing: targets, sampling thresholds and nested budgets."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from rankshelf.llm.mixing import apply_mix, plan_mix, sample_mix
from rankshelf.llm.queries import source_mix
from rankshelf.session import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
    write_corpus,
)

BUDGETS = (0.1, 0.5, 1.0)


@pytest.fixture(scope="module")
def sized(spark):
    source_expr = "if(id % 50 = 0, 'tiny', case id % 5 when 1 then null when 2 then 'unweighted' else 'hot' end)"
    return spark.range(20_000).selectExpr(
        "id as doc_id", f"{source_expr} as source", "pmod(hash(id), 100) as size"
    )


@pytest.fixture(scope="module")
def plan(spark, sized):
    weights_df = create_local_df(
        spark,
        [("tiny", 2.0), (None, 1.0), ("hot", 1.0), ("absent", 9.0)],
        "name string, w double",
    )
    return plan_mix(sized, weights_df, BUDGETS)


@pytest.mark.parametrize("budget", range(len(BUDGETS)))
def test_mix_matches_sampling_in_hash_order(sized, plan, budget):
    mixed_rows = (
        apply_mix(sized, plan, budget)
        .orderBy(shiftrightunsigned(xxhash64("doc_id", lit(0)), 4))
        .collect()
    )
    targets = {row.source: row.target for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(
        BUDGETS[budget] * sum(row.size for row in mixed_rows)
    )
    assert targets["unweighted"] == 0 and targets[None] == pytest.approx(targets["hot"])
    for source, target in targets.items():
        rows = [row for row in mixed_rows if row.source == source]
        prefix_sums = [0, *accumulate(row.size for row in rows * 3)]
        assert abs(sum(row.size * row.copies for row in rows) - target) == min(
            abs(s - target) for s in prefix_sums
        )
        assert [row.copies for row in rows] == sorted(
            (row.copies for row in rows), reverse=True
        )


def test_smaller_budget_samples_are_subsets_of_larger_ones(sized, plan):
    small, medium, large = (
        Counter(collect_rows(sample_mix(sized, plan, budget)))
        for budget in range(len(BUDGETS))
    )
    assert small < medium < large and max(large.values()) == 3


def test_small_source_shortfall_is_redistributed_by_weight(spark, tmp_path):
    # In code-point order with null last, the weights are B 5, a 2, é 1 and null 5.
    counts = {"B": 10, "a": 400, "é": 400, None: 190}
    sources = [source for source, count in counts.items() for _ in range(count)]
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, "word", "en", source) for doc_id, source in enumerate(sources)],
    )
    totals_df = (
        source_mix(spark, data_dir).groupBy("source_size", "target").agg(F.sum("taken"))
    )
    assert_same_rows(
        totals_df,
        [(10, 30.0, 30), (190, 570.0, 570), (400, 800 / 3, 267), (400, 400 / 3, 133)],
    )


def test_handles_edge_case_texts_and_sources_without_words(spark, tmp_path):
    docs = [
        (doc_id, text, None, str(doc_id))
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows = sorted(source_mix(spark, write_corpus(tmp_path, docs)).collect())
    assert [row.size for row in rows] == [len(split_words(doc[1])) for doc in docs]
    assert all(
        0 <= row.taken <= 3 * row.size and abs(row.taken - row.target) <= row.size / 2
        for row in rows
    )


def test_samples_rows_with_same_id_together_and_preserves_columns(spark):
    df = spark.range(400).selectExpr(
        "nullif(id % 100, 0) as doc_id", "'web' as source", "nullif(id % 7, 0) as size"
    )
    df = with_conflicting_columns(df, "copies", "target", "mix_rule", "draw")
    plan = plan_mix(
        df, create_local_df(spark, [("web", 1)], "source string, weight int"), [0.5]
    )
    sampled_df = sample_mix(df, plan)
    assert sampled_df.columns == df.columns
    assert set(
        Counter(
            row.doc_id for row in sampled_df.where("copies = 'copies'").collect()
        ).values()
    ) == {4}
