"""Tests for tables, scratch storage and input readers."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from rankshelf.model import SCHEMAS
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.runs import Runs
from rankshelf.sources.scratch import materialize, get_shared_folder
from rankshelf.sources.table import PARTITION_BY_DAY, PARTITION_BY_RUN
from tests.building import NEXT_RUN, RUN, make_df, make_impression
from tests.comparing import assert_same_rows, collect_rows

ROWS = [
    make_impression(1),
    make_impression(1),
    make_impression(2, NEXT_RUN),
    make_impression(3, None),
]


@pytest.fixture(params=[PARTITION_BY_DAY, PARTITION_BY_RUN], ids=["by day", "by run"])
def history(spark, warehouse, request):
    table = warehouse.table("positions", SCHEMAS["positions"], request.param)
    table.append(make_df(spark, "positions", ROWS))
    return table


def test_create_if_absent_leaves_existing_table_unchanged(history):
    assert_same_rows(history.create_if_absent("other string").read(), ROWS)


def test_read_returns_snapshot_unaffected_by_overwrite(spark, history):
    snapshot_df = history.read()
    history.overwrite(make_df(spark, "positions", [make_impression(9)]))
    assert_same_rows(snapshot_df, ROWS)
    assert collect_rows(history.read()) == [make_impression(9)]
    assert len(history.unused_folders()) == 3


def test_reading_one_day_prunes_other_partitions(history):
    day_df = history.read(date(2025, 11, 1), date(2025, 11, 1))
    assert collect_rows(day_df) == [make_impression(2, NEXT_RUN)]
    assert len(day_df.inputFiles()) == 1


@pytest.mark.parametrize(
    "as_table", [False, True], ids=["one stamp", "a table of stamps"]
)
def test_replacing_a_run_rewrites_only_its_partition(spark, history, as_table):
    runs = (
        Runs.found_in(make_df(spark, "positions", ROWS[:2]))
        if as_table
        else Runs.single(spark, RUN)
    )
    same_day_row = make_impression(7, datetime(2025, 10, 31, 5))
    history.append(make_df(spark, "positions", [same_day_row]))
    unaffected_files = history.read(date(2025, 11, 1)).inputFiles()
    runs.replace(history, make_df(spark, "positions", []))
    assert_same_rows(history.read(), [*ROWS[2:], same_day_row])
    assert history.read(date(2025, 11, 1)).inputFiles() == unaffected_files


def test_empty_append_writes_no_files(spark, history):
    files_before = set(Path(history.path).rglob("*"))
    history.append(make_df(spark, "positions", []))
    assert set(Path(history.path).rglob("*")) == files_before


def test_failed_write_raises_and_leaves_table_unchanged(history):
    failing_df = history.read().withColumn(
        "price", expr("if(position = 2, raise_error('disk full'), price)")
    )
    with pytest.raises(PySparkException, match="disk full"):
        history.overwrite(failing_df)
    with pytest.raises(ValueError, match="columns"):
        history.append(history.read().drop("price"))
    assert_same_rows(history.read(), ROWS)


def test_retried_task_appends_rows_exactly_once(history):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = history.read()
    history.append(df.mapInArrow(fail_on_first_attempt, df.schema), rebalance=False)
    assert_same_rows(history.read(), ROWS * 2)


def test_second_commit_fails_on_concurrent_write_conflict(spark, history):
    def simulate_concurrent_append(existing_df):
        history.append(make_df(spark, "positions", [make_impression(9)]))
        return existing_df

    with pytest.raises(FileExistsError):
        history.rewrite(history.read(), simulate_concurrent_append)
    assert_same_rows(history.read(), [*ROWS, make_impression(9)])


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_reading_inputs_does_not_change_session_config(spark, sample_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Inputs(session, sample_dir).positions.count()
    assert session.conf.getAll == original_conf
