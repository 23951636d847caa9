"""Tests for checkpointing and resuming pipeline stages."""

import pytest

from rankshelf.llm.staging import run_stages
from tests.llm.corpora import write_corpus


@pytest.fixture
def folder(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [(doc_id, "text", "en", "web") for doc_id in range(6)],
    )


def make_filter_stage(condition: str):
    return lambda spark, docs_df, data_dir: docs_df.where(condition)


def test_resumes_from_stage_that_failed_during_write(spark, folder, tmp_path):
    failing_stage = make_filter_stage("assert_true(doc_id < 4, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        list(
            run_stages(
                spark,
                [
                    ("even", make_filter_stage("doc_id % 2 = 0")),
                    ("late", failing_stage),
                ],
                folder,
                str(tmp_path),
            )
        )

    even, late = run_stages(
        spark,
        [("even", failing_stage), ("late", make_filter_stage("doc_id > 0"))],
        folder,
        str(tmp_path),
    )
    assert (even.rows, even.reused, late.rows, late.reused) == (3, True, 2, False)
    assert sorted(row.doc_id for row in spark.read.parquet(late.path).collect()) == [
        2,
        4,
    ]


def test_empty_stage_output_is_reused_on_rerun(spark, folder, tmp_path):
    stages = [
        ("none", make_filter_stage("false")),
        ("all", make_filter_stage("text IS NOT NULL")),
    ]
    for reused in (False, True):
        results = run_stages(spark, stages, folder, str(tmp_path))
        assert [(result.rows, result.reused) for result in results] == [(0, reused)] * 2


def test_rejects_existing_output_from_different_stages_or_input(
    spark, folder, tmp_path
):
    stages = [("all", make_filter_stage("true"))]
    list(run_stages(spark, stages, folder, str(tmp_path)))
    for other_stages, other_folder in (
        (stages * 2, folder),
        (stages, f"{folder}/elsewhere"),
    ):
        with pytest.raises(ValueError, match="another run"):
            list(run_stages(spark, other_stages, other_folder, str(tmp_path)))
