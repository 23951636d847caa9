"""Tests for invariants shared by all corpus queries and for the end-to-end pipeline."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from rankshelf.llm import queries
from rankshelf.llm.recipe import read_table
from rankshelf.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_corpus,
)

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]


def test_empty_tables_return_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    all_queries = [corpus_pipeline.run, *QUERIES]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda query: query(spark, data_dir).collect(), all_queries))
            == [[]] * 11
        )


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.document_quality, queries.source_mix]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(spark, tmp_path, query):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_write):
        result_df = query(
            spark, write_corpus(tmp_path, [(1, "some text", "en", "web")])
        )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*written_dfs, result_df)
    ]
    assert written_dfs and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    clean = [prose(rng, 150) for _ in range(120)]
    # "Zorkface" is a made-up insult.
    toxic = [f"zorkface {prose(rng, 150)} zorkface" for _ in range(30)]
    junk = [*EDGE_CASE_TEXTS, prose(rng, 150).replace(" ", "### ")]
    duplicates = [clean[0], f"{clean[1]} one more", clean[2].lower()]
    texts = clean + toxic + junk + duplicates
    rows = [
        (doc_id, text, "en", ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, 1, int(texts[doc_id] in toxic)) for doc_id in range(0, 150, 2)]
    data_dir = write_corpus(tmp_path, [*rows, rows[5]], labels)

    docs_df = input_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "size", "kept", "copies"
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["toxicity"] == sorted([5, *range(120), *range(150, len(texts))])
    assert ids_by_stage["quality_rules"] == sorted(
        [5, *range(120), *range(len(texts) - 3, len(texts))]
    )
    assert ids_by_stage["near_duplicates"] == list(range(120))
    assert [
        sum(doc_id % 3 == source for doc_id in ids_by_stage["source_mix"])
        for source in range(3)
    ] == [75, 30, 15]
    assert (
        ids_by_stage["sentencepiece"] == ids_by_stage["source_mix"]
        and docs_df.where("not round_trip").isEmpty()
    )
