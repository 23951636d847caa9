"""Tests for physical plan properties that determine whether a query scales to large data."""

import re
import shutil

import pytest

from rankshelf.catalog import get_named_queries
from rankshelf.cli import main
from rankshelf.model import SCHEMAS
from rankshelf.operators.groups import with_group_size
from rankshelf.plans.dashboard.queries import SAVED_SELECTION, filtered_positions
from rankshelf.plans.ingest.cards import mark_tracked, ranked_cards
from rankshelf.plans.ingest.unpacked import read_cards, read_results, unpack_pages
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.table import PARTITION_BY_DAY, PARTITION_BY_RUN
from rankshelf.sources.warehouse import Warehouse
from tests.building import body, card, make_df, make_response
from tests.comparing import assert_matches_reference_sql, assert_same_rows

QUERIES = get_named_queries()


def get_executed_plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        df.toArrow()
        return df._jdf.queryExecution().executedPlan().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and lower AQE thresholds so small tables are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_presence_share",
        "brand_impression_share",
        "search_request_grid",
        "silent_phrases",
        "campaign_rank_lift",
    ],
)
def test_total_grid_and_range_queries_avoid_cross_joins(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ranked_cards", 1),
        ("price_against_market", 1),
        ("result_churn", 2),
        ("size_price_spread", 2),
        ("rejected_runs", 3),
    ],
)
def test_parses_bodies_once_in_jvm_with_expected_shuffle_count(
    spark, sample_dir, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*body#", plan)) == 1
    assert plan.count("parseJson") == 1
    assert not re.search("Python|Arrow", plan)
    watchlist_shuffles = plan.count("BroadcastExchange")
    assert plan.count("Exchange hashpartitioning") - watchlist_shuffles == shuffles


def test_reports_prune_fields_of_unpacked_runs_and_parse_remaining_runs(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = str(shutil.copytree(awkward_dir, tmp_path / "warehouse"))
    assert main(["unpack", "--warehouse", warehouse_dir, "--start", "2025-03-11"]) == 0
    for name in (
        "competitors_ranked_above",
        "size_price_spread",
        "price_against_market",
        "result_churn",
    ):
        assert_matches_reference_sql(
            QUERIES[name](spark, warehouse_dir), name, awkward_dir
        )
    assert "cards:array<struct<page:int,brand:string>>" in get_executed_plan(
        read_results(Inputs(spark, warehouse_dir), ["brand"])
    )


def test_includes_pages_that_arrive_after_unpacking(spark, warehouse):
    responses_table = warehouse.table(
        "search_responses", SCHEMAS["search_responses"], PARTITION_BY_RUN
    )
    steps = [
        (make_response(1, body(card("A", "Ours"))), ["A"]),
        (make_response(2, body(card("B", "Ours")), page=2), ["A", "B"]),
        (
            make_response(3, body(card("C", "Ours"), card("D", "Other"))),
            ["C", "D", "B"],
        ),
        (make_response(4, None, status=503), ["B"]),
    ]
    for response, expected_names in steps:
        responses_table.append(make_df(spark, "search_responses", [response]))
        cards_df = read_cards(Inputs(spark, warehouse.root), ["name"])
        assert_same_rows(
            cards_df.select("position", "name"), enumerate(expected_names, 1)
        )
        assert_same_rows(cards_df, ranked_cards(responses_table.read(), ["name"]))
        assert unpack_pages(responses_table.read(), warehouse).count() == 1


def test_dashboard_query_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    plan = get_executed_plan(QUERIES["brand_avg_price"](spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in ("LessThan(created_at", "In(city", "EqualTo(brand")
    )
    assert read_schema == "brand:string,price:int,created_at:timestamp_ntz,city:string"


def test_dashboard_query_prunes_partitions_to_selected_days(
    spark, sample_dir, tmp_path
):
    Warehouse(spark, str(tmp_path), PARTITION_BY_DAY).history().append(
        Inputs(spark, sample_dir).positions
    )
    filtered_df = filtered_positions(spark, str(tmp_path))
    days = {
        re.search(r"part=([^/]+)", path).group(1) for path in filtered_df.inputFiles()
    }
    assert str(SAVED_SELECTION.start.date()) == min(days) and max(days) <= str(
        SAVED_SELECTION.end.date()
    )
    assert_matches_reference_sql(filtered_df, "filtered_positions", sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_landed_runs",
        "search_request_grid",
        "competitors_ranked_above",
        "campaign_cost_per_impression",
    ],
)
def test_query_matches_reference_sql_without_auto_broadcast(
    without_broadcasts, awkward_dir, name
):
    assert_matches_reference_sql(
        QUERIES[name](without_broadcasts, awkward_dir), name, awkward_dir
    )


def test_joining_aggregates_back_uses_skew_join_for_hot_key(without_broadcasts):
    skewed_df = without_broadcasts.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as brand", "md5(string(id)) as filler"
    )
    for joined_df in (
        with_group_size(skewed_df, ["brand"], "size"),
        mark_tracked(skewed_df, skewed_df),
    ):
        assert "skew=true" in get_executed_plan(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(without_broadcasts, warehouse):
    df = without_broadcasts.range(60_000, numPartitions=8).selectExpr(
        "date'2025-03-01' as day", "md5(string(id))"
    )
    assert (
        len(
            warehouse.table("one_day", df.schema, partition_by="day")
            .append(df)
            .inputFiles()
        )
        > 1
    )
