"""Tests that per-task data and shuffle payloads stay small as the history grows."""

import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from rankshelf.catalog import get_named_queries
from rankshelf.operators.key_codes import KeyCodes
from rankshelf.operators.repeats import aggregate_duplicates, reduce_hot_keys
from rankshelf.plans.ingest.cards import ranked_cards
from rankshelf.sources.inputs import Inputs
from rankshelf.streaming.alerts import start_rank_drop_alerts
from rankshelf.streaming.plumbing import read_stream, replay
from rankshelf.streaming.ranks import start_latest_positions
from tests.building import RUN, make_impression, write_parquet_file
from tests.comparing import assert_matches_reference_sql, assert_same_rows


def test_latest_positions_use_hash_aggregate_instead_of_sort(
    spark, warehouse, tmp_path
):
    int_min = -(2**31)
    int_max = 2**31 - 1
    microsecond = timedelta(microseconds=1)
    tiebreak_order = [
        (position, price)
        for position in (int_min, 0, int_max)
        for price in (int_min, -1, 0, int_max, None)
    ]
    rows, expected = [], []
    for run in (datetime(1901, 1, 1), RUN, datetime.max):
        for start, expected_pair in enumerate(tiebreak_order):
            name = f"{run} {start}"
            rows += [
                make_impression(position, run, price, name)
                for position, price in tiebreak_order[start:]
            ]
            rows.append(make_impression(int_min, run - microsecond, int_min, name))
            expected.append(
                ("Ours", name, "hat", "Казань", run - microsecond, run, *expected_pair)
            )
    write_parquet_file(tmp_path / "inbox" / "all.parquet", "positions", rows)
    stream = start_latest_positions(
        read_stream(spark, str(tmp_path / "inbox"), "positions"), warehouse
    )
    stream.awaitTermination()
    assert_same_rows(warehouse["latest_positions"].read(), expected)
    plan = stream._jsq.explainInternal(False)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the plan of `df`."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#\d+", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@pytest.fixture
def run_checked(spark, awkward_dir, monkeypatch):
    """Provide a query runner that returns the columns of every shuffle, including those in intermediate writes.

    Automatic broadcast joins are disabled. If `has_sql` is true, the result is checked against its reference SQL.
    """
    session = spark.newSession()
    shuffles = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def record_and_write(writer, path):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, path)

    def run_query(name: str, has_sql: bool = True) -> list[set[str]]:
        result_df = get_named_queries()[name](session, awkward_dir)
        shuffles.extend(get_shuffle_columns(result_df))
        if has_sql:
            assert_matches_reference_sql(result_df, name, awkward_dir)
        return shuffles

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_query


def test_compaction_shuffles_history_once(run_checked):
    quarantine_columns, compaction_columns = run_checked("compact_history")
    assert "best" not in quarantine_columns and {"best", "day"} <= compaction_columns


@pytest.mark.parametrize("in_ranges", [False, True])
def test_partitions_scale_with_row_count_and_only_hot_keys_are_preaggregated(
    spark, monkeypatch, in_ranges
):
    monkeypatch.setattr("rankshelf.operators.repeats.ROWS_PER_TASK", 200)
    df = spark.range(6000).selectExpr(
        "if(id < 2000, null, id div 2) as key", "id as low", "1L as n"
    )
    aggregated_df = aggregate_duplicates(
        df, {"low": F.min, "n": F.sum}, ["key"], in_ranges
    )
    assert_same_rows(
        aggregated_df,
        [(None, 0, 2000), *[(key, 2 * key, 2) for key in range(1000, 3000)]],
    )
    assert aggregated_df.rdd.getNumPartitions() >= 30
    reduced_df, total_rows = reduce_hot_keys(
        df, ["key"], lambda hot_df: hot_df.dropDuplicates(["key"]), 200
    )
    assert (
        total_rows == 6000
        and reduced_df.where("key is null").count() == 1
        and reduced_df.count() > 3900
    )


def test_rank_trail_avoids_writing_one_small_file_per_task(spark, warehouse, tmp_path):
    write_parquet_file(
        tmp_path / "inbox" / "all.parquet",
        "positions",
        [make_impression(1, query=str(n)) for n in range(100)],
    )
    start_rank_drop_alerts(
        read_stream(spark, str(tmp_path / "inbox"), "positions"), warehouse
    ).awaitTermination()
    rank_trail_df = warehouse["rank_trail"].read()
    assert rank_trail_df.count() == 100 and len(rank_trail_df.inputFiles()) == 2


def test_replay_files_are_splittable_by_row_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rankshelf.streaming.plumbing.REPLAYED_ROW_GROUP", 200)
    monkeypatch.setattr(
        "rankshelf.streaming.plumbing.scratch_folder",
        lambda *_: str(tmp_path / "replay"),
    )
    write_parquet_file(
        tmp_path / "positions.parquet",
        "positions",
        [make_impression(rank) for rank in range(9000)],
    )
    replay(Inputs(spark, str(tmp_path)), "positions")
    file_metadata = [
        pq.read_metadata(path)
        for path in (tmp_path / "replay" / "positions").glob("*.parquet")
    ]
    assert [
        (metadata.num_rows, metadata.num_row_groups) for metadata in file_metadata
    ] == [(1000, 5)] * 9


def assert_run_shuffles_exclude_text(shuffles: list[set[str]]) -> None:
    run_shuffles = [columns for columns in shuffles if "created_at" in columns]
    assert run_shuffles and not any(
        columns & {"name", "query"} for columns in run_shuffles
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_key_encoding_round_trips_even_with_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            "rankshelf.operators.key_codes._hash", lambda key, _: xxhash64(*key) % 2
        )
    keys = [(a, b) for a in (None, "", "x") for b in (None, "", "x")]
    df = spark.createDataFrame(
        [(*key, n) for n, key in enumerate(keys * 2)], "a string, b string, n int"
    )
    key_codes = KeyCodes.of(df, ["a", "b"], "code")
    assert (dict(key_codes.encode(df).dtypes)["code"] == "bigint") != colliding
    assert_same_rows(key_codes.decode(key_codes.encode(df)), df)


def test_causal_effects_shuffle_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(
        run_checked("campaign_causal_effect", has_sql=False)
    )


def test_rank_lift_shuffles_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(run_checked("campaign_rank_lift"))


def test_ranked_cards_are_not_sorted_before_shuffle(spark, awkward_dir):
    plan = (
        ranked_cards(Inputs(spark, awkward_dir).search_responses)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning") :]


def test_hot_search_handling_preserves_ranked_cards(run_checked, monkeypatch):
    monkeypatch.setattr("rankshelf.plans.ingest.cards.HOT_SEARCH_ATTEMPTS", 2)
    assert len(run_checked("ranked_cards")) == 2


def test_visibility_spells_shuffle_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(run_checked("visibility_spells"))


def test_price_periods_shuffle_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(run_checked("price_history_periods"))


def test_level_shifts_shuffle_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(run_checked("rank_level_shifts", has_sql=False))


def test_price_changes_shuffle_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(run_checked("price_change_rank_effect"))


def test_top_products_shuffle_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(run_checked("top_products_per_query"))


def test_head_to_head_shuffles_encoded_keys(run_checked):
    assert_run_shuffles_exclude_text(run_checked("brand_head_to_head"))


def count_shuffled_text_rows(plan) -> int:
    """Count the rows written by shuffles that include a `name` or `query` column in an executed `plan`."""
    child_row_count = sum(
        count_shuffled_text_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )
    if plan.nodeName() == "Exchange" and {"name", "query"} & set(
        plan.schema().fieldNames()
    ):
        return child_row_count + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_row_count


@pytest.fixture
def texts_sent(spark, tmp_path, monkeypatch):
    """Provide a query runner that counts shuffled rows with text columns.

    Every input split of the generated history contains the same placements.
    """
    session = spark.newSession()
    captured_dfs = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.files.openCostInBytes", "1g")

    def record_and_write(writer, path):
        captured_dfs.append(writer._df)
        original_write(writer, path)

    def run_query(name: str, splits_per_core: int) -> int:
        data_dir = tmp_path / str(splits_per_core)
        write_parquet_file(
            data_dir / "ad_campaigns.parquet",
            "ad_campaigns",
            [(1, "Ours", "0", "0", None, RUN, None, 100)],
        )
        for hour in range(splits_per_core * spark.sparkContext.defaultParallelism):
            rows = [
                make_impression(
                    1, RUN + timedelta(hours=hour), name=str(n % 5), query=str(n % 4)
                )
                for n in range(20)
            ]
            write_parquet_file(
                data_dir / "positions.parquet" / f"{hour}.parquet", "positions", rows
            )
        captured_dfs.clear()
        captured_dfs.append(get_named_queries()[name](session, str(data_dir)))
        for df in captured_dfs:
            df.collect()
        return sum(
            count_shuffled_text_rows(df._jdf.queryExecution().executedPlan())
            for df in captured_dfs
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_query


def test_rank_lift_shuffled_text_rows_do_not_grow_with_split_count(texts_sent):
    assert (
        texts_sent("campaign_rank_lift", 3) == texts_sent("campaign_rank_lift", 1) > 0
    )


def test_level_shifts_shuffle_neither_series_nor_levels(run_checked):
    shuffles = run_checked("rank_level_shifts", has_sql=False)
    assert shuffles and not any(columns & {"series", "levels"} for columns in shuffles)


def test_top_products_shuffled_text_rows_do_not_grow_with_split_count(texts_sent):
    assert (
        texts_sent("top_products_per_query", 2)
        == texts_sent("top_products_per_query", 1)
        > 0
    )


def test_top_products_shuffle_position_column_next_to_encoded_key(spark, awkward_dir):
    query_execution = get_named_queries()["top_products_per_query"](
        spark, awkward_dir
    )._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    assert re.search(
        r"\) Exchange\nInput \[3\]: \[placement#\w+, position#\w+, created_at#\w+\]",
        plan,
    )
