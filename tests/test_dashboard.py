"""Dashboard tests using six impressions and manually calculated expected values."""

from datetime import datetime, timedelta
from unittest.mock import patch
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import DataFrameReader

from rankshelf import plain_sql
from rankshelf.plans.dashboard import cards, matrix
from rankshelf.plans.dashboard.queries import product_query_pivot, publish_sql_tables
from rankshelf.plans.dashboard.refresh import (
    PUBLISHED_MEASURES,
    publish_history,
    refresh_dashboard,
)
from rankshelf.plans.dashboard.selection import Selection
from rankshelf.plans.history.totals import to_totals, merge_into_daily_summary
from rankshelf.sources.inputs import Inputs, Snapshot
from rankshelf.sources.runs import Runs
from rankshelf.sources.warehouse import Warehouse
from tests.building import NEXT_RUN, RUN, make_df, make_impression, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql

HISTORY = [
    ("A", "Ours", 2, 101, RUN, "red dress", "Казань"),
    ("B", "Also", 4, -1, RUN, "red dress", "Казань"),
    ("A", "Ours", 6, 101, RUN, "red dress", "Казань"),
    (None, "Ours", 1, 200, RUN, "hat", "Казань"),
    ("A", "Ours", 22, 104, NEXT_RUN, "red dress", "Казань"),
    ("B", "Also", 5, 101, NEXT_RUN, "red dress", "Омск"),
]


@pytest.fixture
def positions(spark):
    return make_df(spark, "positions", HISTORY)


def test_refresh_publishes_all_cards_from_one_snapshot(spark, positions, warehouse):
    history = warehouse.history()
    history.append(positions)
    snapshot = Inputs(spark, warehouse.root).snapshot("positions")
    history.append(make_df(spark, "positions", [make_impression(99)]))

    dashboard = refresh_dashboard(snapshot, Selection(), "Also", warehouse)

    first_hour = datetime(2025, 10, 31, 23)
    second_hour = datetime(2025, 11, 1)
    expected = {
        "hourly_impressions": [(first_hour, 4), (second_hour, 2)],
        "hourly_presence_share": [(first_hour, 0.005), (second_hour, 0.0025)],
        "hourly_avg_price": [(first_hour, 100), (second_hour, 103)],
        "daily_impressions_price": [
            ("31-10-2025", 4, 100.25),
            ("01-11-2025", 2, 102.5),
        ],
        "brand_impression_share": [("Ours", 4, 4 / 6), ("Also", 2, 2 / 6)],
        "brand_avg_position": [(5,)],
        "brand_avg_price": [(50,)],
        "product_query_position": [
            ("Ours A", "red dress", 6),
            ("Also B", "red dress", 4),
            (None, "hat", 1),
        ],
    }
    assert list(dashboard.cards) == list(expected)
    for name, rows in expected.items():
        assert_same_rows(warehouse[f"dashboard/{name}"].read(), rows)
    age = (
        datetime.now(ZoneInfo("Europe/Moscow")).replace(tzinfo=None)
        - dashboard.clock.first().moscow_time
    )
    assert timedelta(0) < age < timedelta(minutes=10)


def test_refresh_overwrites_previous_output_and_leaves_trends_unfiltered(
    positions, warehouse
):
    refresh_dashboard(Snapshot(positions), Selection(), "Ours", warehouse)
    refresh_dashboard(
        Snapshot(positions), Selection(start=NEXT_RUN), "Unknown", warehouse
    )
    expected_filtered_rows = [("Ours A", "red dress", 22), ("Also B", "red dress", 5)]
    assert_same_rows(
        warehouse["dashboard/product_query_position"].read(), expected_filtered_rows
    )
    assert collect_rows(warehouse["dashboard/brand_avg_price"].read()) == [(None,)]
    assert warehouse["dashboard/hourly_impressions"].read().count() == 2


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (Selection(), 7),
        (Selection(start=NEXT_RUN), 2),
        (Selection(end=NEXT_RUN), 4),
        (Selection(cities=["Омск", "Омск", "казань"]), 1),
        (Selection(cities=[]), 0),
    ],
)
def test_each_filter_is_optional(spark, selection, kept):
    assert (
        selection.apply(
            make_df(spark, "positions", [*HISTORY, make_impression(1, None, city=None)])
        ).count()
        == kept
    )


def test_days_sort_by_label_unless_chronological(positions):
    for chronological, expected_days in (
        (False, ["01-11-2025", "31-10-2025"]),
        (True, ["31-10-2025", "01-11-2025"]),
    ):
        assert [
            row.day
            for row in cards.daily_impressions_price(
                to_totals(positions), chronological
            ).collect()
        ] == expected_days


def test_cards_can_be_computed_from_daily_summary(positions, warehouse):
    summary = merge_into_daily_summary(positions, "all", warehouse).read()
    for build_card in (
        cards.daily_impressions_price,
        cards.brand_impression_share,
        cards.kpi_cube,
    ):
        assert_same_rows(build_card(summary), build_card(to_totals(positions)))


def test_wide_matrix_gives_each_phrase_a_unique_column(spark, warehouse):
    phrases = ["hat", "Hat", "product", "`a.b` c", ""]
    rows = [
        make_impression(position, query=phrase)
        for position, phrase in enumerate([*phrases, "not asked for"], 1)
    ]
    cells = matrix.product_query_position(to_totals(make_df(spark, "positions", rows)))
    wide_df = warehouse["matrix"].overwrite(
        matrix.build_wide_matrix(cells, [*phrases, "hat", "never seen"])
    )
    assert wide_df.columns == [
        "product",
        "hat",
        "Hat (2)",
        "product (2)",
        "`a.b` c",
        " (2)",
        "never seen",
    ]
    assert collect_rows(wide_df) == [("Ours A", 1, 2, 3, 4, 5, None)]


@pytest.mark.parametrize("with_list", [False, True], ids=["no list", "a list"])
def test_written_matrix_contains_all_cells(spark, warehouse, tmp_path, with_list):
    phrases = [f"phrase {i}" for i in range(40)]
    rows = [
        make_impression(i + 1, name=str(i % 7), query=phrase)
        for i, phrase in enumerate(phrases)
    ]
    expected_cells = [
        (f"Ours {name}", phrase, position)
        for name, _, position, _, _, phrase, _ in rows
    ]
    data_dir = write_tables(tmp_path, positions=rows)
    product_query_pivot(
        spark, data_dir, Selection(), phrases if with_list else None, warehouse.root
    )
    assert_same_rows(warehouse["dashboard/product_query_cells"].read(), expected_cells)
    if with_list:
        wide_df = warehouse["dashboard/product_query_pivot"].read()
        assert_same_rows(
            wide_df.unpivot("product", None, "query", "avg_position").dropna(),
            expected_cells,
        )


def test_sql_tables_expose_only_current_rows(spark, positions, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="current_rows")
    history = warehouse.history()
    assert spark.table("current_rows.positions").dtypes == positions.dtypes
    history.append(positions)
    publish_history(warehouse, Selection(), "Also")
    Runs.single(spark, NEXT_RUN).replace(
        history,
        make_df(spark, "positions", [make_impression(14, NEXT_RUN, brand="Also")]),
    )
    assert_same_rows(
        spark.table("current_rows.positions"),
        [*HISTORY[:4], make_impression(14, NEXT_RUN, brand="Also")],
    )

    dashboard = publish_history(warehouse, Selection(), "Also")
    assert collect_rows(
        spark.sql("SELECT avg_position FROM current_rows.brand_avg_position")
    ) == [(9,)]
    assert_same_rows(
        spark.sql("SELECT presence_share FROM current_rows.hourly_presence_share"),
        [(0.01,), (0.0025,)],
    )
    for name, card in dashboard.cards.items():
        assert_same_rows(spark.table(f"current_rows.{name}"), card)


def test_refresh_prunes_partitions_to_selected_days_and_new_runs(spark, warehouse):
    history = warehouse.history()
    scanned_paths = []
    read_parquet = DataFrameReader.parquet
    history.append(make_df(spark, "positions", HISTORY[:4]))
    publish_history(warehouse, Selection(), "Ours")
    history.append(make_df(spark, "positions", HISTORY[4:]))
    with patch.object(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: scanned_paths.extend(paths)
        or read_parquet(reader, *paths),
    ):
        dashboard = publish_history(
            warehouse, Selection(start=datetime(2025, 11, 1)), "Ours"
        )
    assert {
        path.partition("part=")[2][:10]
        for path in scanned_paths
        if "/positions/" in path
    } == {"2025-11-01"}
    assert_same_rows(
        dashboard.cards["hourly_presence_share"].drop("hour"), [(0.005,), (0.0025,)]
    )
    assert_same_rows(dashboard.cards["hourly_avg_price"].drop("hour"), [(100,), (103,)])


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_published_totals_match_reference_sql_before_and_after_repair(
    spark, request, tmp_path, folder
):
    original_dir = request.getfixturevalue(folder)
    repaired_dir = write_tables(
        tmp_path,
        positions=collect_rows(
            run_sql(plain_sql.statement("repair_history_merge"), original_dir)
        ),
    )
    expected = []
    for version, data_dir in enumerate((original_dir, repaired_dir), 1):
        for table, measures in PUBLISHED_MEASURES.items():
            source = (
                table if table == "positions" else f"({plain_sql.statement(table)})"
            )
            for measure in measures:
                aggregates = run_sql(
                    f"SELECT count(*), count({measure}), sum({measure})::DOUBLE FROM {source}",
                    data_dir,
                )
                expected.append((version, table, measure, *collect_rows(aggregates)[0]))
    assert_same_rows(publish_sql_tables(spark, original_dir), expected)
