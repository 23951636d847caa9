"""Tests for Hilbert curve indexing, shard assignment and data skipping."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rankshelf.llm.queries import document_shards
from rankshelf.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, write_corpus


def assert_balanced_contiguous_shards(sharded_df, n_shards: int) -> None:
    rows = sorted(collect_rows(sharded_df.select("shard", "slot", "curve_index")))
    shard_sizes = Counter(shard for shard, _, _ in rows)
    counts = [shard_sizes[shard] for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert [slot for _, slot, _ in rows] == [
        slot for count in counts for slot in range(count)
    ]
    assert [index for _, _, index in rows] == sorted(index for _, _, index in rows)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{axis}" for axis in range(dimensions)]
    coordinate_exprs = [
        f"shiftright(id, {axis * bits}) % {1 << bits} as x{axis}"
        for axis in range(dimensions)
    ]
    grid_df = spark.range(1 << dimensions * bits).selectExpr(*coordinate_exprs)
    path = sorted(
        collect_rows(grid_df.select(hilbert_index([*map(col, axes)], bits), *axes))
    )
    assert [row[0] for row in path] == list(range(len(path)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in zip(path, path[1:])
    )


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id as doc_id", "exp(id % 64) as skewed", "'s' || (100 + id div 64) as name"
    )
    sharded_df = assign_hilbert_shards(df, ["skewed", "name"], 16)
    assert_balanced_contiguous_shards(sharded_df, 16)
    bounds_df = compute_shard_bounds(sharded_df, ["skewed", "name"])
    assert bounds_df.where("exp(20) between min_skewed and max_skewed").count() == 4
    assert bounds_df.where("'s140' between min_name and max_name").count() == 4

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


def test_single_cell_with_nulls_and_duplicates_is_balanced_across_shards(spark):
    df = spark.range(103).selectExpr(
        "nullif(id % 50, 7) as doc_id", "cast(null as string) as lang", "1 as size"
    )
    conflicting_columns = (
        "shard",
        "slot",
        "curve_index",
        "range_place",
        "curve_rank",
        "value",
    )
    sharded_df = assign_hilbert_shards(
        with_conflicting_columns(df, *conflicting_columns), ["lang", "size"], 10
    )
    assert_balanced_contiguous_shards(sharded_df, 10)
    assert (
        sharded_df.where(
            "range_place = 'range_place' and curve_rank = 'curve_rank'"
        ).count()
        == 103
    )


def test_document_shards_checksums_edge_case_texts_with_fewer_rows_than_shards(
    spark, tmp_path
):
    docs = [(doc_id, text, None, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    result_df = document_shards(spark, write_corpus(tmp_path, docs))
    assert_balanced_contiguous_shards(result_df, 16)
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "rows", None)
        for doc_id, raw in enumerate(encoded_texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )


def test_document_shards_writes_texts_to_shards_and_reads_result_back(spark, tmp_path):
    docs = [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS * 5)
    ]
    result_df = document_shards(spark, write_corpus(tmp_path, docs))
    assert all("/shard=" in file for file in result_df.inputFiles())
    stored_df = spark.read.parquet(result_df.inputFiles()[0].partition("/shard=")[0])
    assert_same_rows(stored_df.select("doc_id", "text", "lang", "source"), docs)
    assert_same_rows(
        stored_df.select("doc_id", "shard", "slot"),
        result_df.select("doc_id", "shard", "slot"),
    )
