"""Tests that streaming results match batch results regardless of arrival order or mid-batch restarts."""

import os
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from rankshelf.sources.inputs import Inputs
from rankshelf.streaming import alerts, pages, ranks, trends
from rankshelf.streaming.plumbing import read_stream, replay
from tests.building import (
    RUN,
    body,
    card,
    make_df,
    make_impression,
    make_response,
    write_parquet_file,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows, collect_rows
from tests.stopping import stop_before_commit

# Each entry: reference SQL name, input table, start function, output table, table whose commit is interrupted.
STREAMS = [
    (
        "stream_hourly_trends",
        "positions",
        trends.start_hourly_trends,
        "hourly_trends",
        "hourly_trends",
    ),
    (
        "stream_latest_positions",
        "positions",
        ranks.start_latest_positions,
        "latest_positions",
        "latest_positions",
    ),
    (
        "stream_rank_drop_alerts",
        "positions",
        alerts.start_rank_drop_alerts,
        "rank_drop_alerts",
        "rank_trail_ends",
    ),
    (
        "stream_rank_drop_alerts",
        "positions",
        alerts.start_rank_drop_alerts,
        "rank_drop_alerts",
        "rank_trail",
    ),
    (
        "stream_fetch_failure_rate",
        "search_responses",
        trends.start_failure_rates,
        *["fetch_failure_rates"] * 2,
    ),
    (
        "stream_search_completeness",
        "search_responses",
        pages.start_search_completeness,
        *["search_completeness"] * 2,
    ),
    (
        "stream_ingest_positions",
        "search_responses",
        pages.start_ingest,
        "positions",
        "positions",
    ),
]


@pytest.mark.parametrize(
    ("statement", "table", "start", "output", "stop_at"),
    STREAMS,
    ids=[case[0] for case in STREAMS],
)
def test_stream_recovers_from_failure_before_commit(
    spark, awkward_dir, warehouse, tmp_path, statement, table, start, output, stop_at
):
    inputs = Inputs(spark, awkward_dir)
    source_dir = tmp_path / "inbox"
    static_dfs = [inputs.watch_brands] if start is pages.start_ingest else []
    rows = collect_rows(inputs.read(table))
    Random(0).shuffle(rows)

    def process_available_files():
        start(
            read_stream(spark, str(source_dir), table), *static_dfs, warehouse
        ).awaitTermination()

    write_parquet_file(source_dir / "first.parquet", table, rows[0::2])
    process_available_files()
    write_parquet_file(source_dir / "second.parquet", table, rows[1::2])
    with stop_before_commit(stop_at), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        process_available_files()
    process_available_files()
    assert_matches_reference_sql(
        warehouse[output].read().drop(*pages.PAGE_COLUMNS.values()),
        statement,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("statement", "start", "output"), [(case[0], *case[2:4]) for case in STREAMS[1:3]]
)
def test_time_ordered_stream_with_late_rows_matches_reference_sql(
    spark, warehouse, tmp_path, statement, start, output
):
    rng, batches = Random(0), [[] for _ in range(6)]
    for _ in range(1500):
        day = rng.randrange(5)
        run = RUN + timedelta(days=day, hours=-rng.randrange(3))
        row = make_impression(
            rng.randint(1, 20),
            run,
            rng.choice([None, 1, 2]),
            query=str(rng.randrange(150)),
        )
        batches[day + (rng.random() < 0.3 and day % 2 == 0)].append(row)
    for batch_index, rows in enumerate(batches):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_index}.parquet", "positions", rows
        )
        os.utime(
            tmp_path / "inbox" / f"{batch_index}.parquet", (batch_index, batch_index)
        )

    start(
        read_stream(spark, str(tmp_path / "inbox"), "positions", files_per_batch=1),
        warehouse,
    ).awaitTermination()
    reference_dir = write_tables(
        tmp_path / "all", positions=[row for rows in batches for row in rows]
    )
    assert_matches_reference_sql(warehouse[output].read(), statement, reference_dir)


def test_late_rows_insert_update_and_retract_alerts(spark, warehouse, tmp_path):
    days = [RUN + timedelta(days=offset) for offset in range(40)]
    steps = [
        ([make_impression(3, days[0]), make_impression(5, days[1])], []),
        ([make_impression(30, days[20])], [(days[20], 30, days[1], 5)]),
        ([make_impression(50, days[10], name="B")], [(days[20], 30, days[1], 5)]),
        ([make_impression(12, days[10])], [(days[10], 12, days[1], 5)]),
        ([make_impression(9, days[10]), make_impression(10, days[20])], []),
        ([make_impression(11, days[30])], [(days[30], 11, days[20], 10)]),
    ]
    (tmp_path / "inbox").mkdir()
    positions_df = read_stream(spark, str(tmp_path / "inbox"), "positions")
    stream = alerts.start_rank_drop_alerts(positions_df, warehouse, "0 seconds")
    try:
        for batch_index, (rows, expected_alerts) in enumerate(steps):
            write_parquet_file(tmp_path / "next.parquet", "positions", rows)
            (tmp_path / "next.parquet").rename(
                tmp_path / "inbox" / f"{batch_index}.parquet"
            )
            stream.processAllAvailable()
            assert [
                row[4:] for row in collect_rows(warehouse["rank_drop_alerts"].read())
            ] == expected_alerts
    finally:
        stream.stop()


@pytest.mark.parametrize(
    ("start", "rewritten"),
    [
        (ranks.start_latest_positions, {"latest_positions": 1}),
        (
            alerts.start_rank_drop_alerts,
            {"rank_trail": 1, "rank_drop_alerts": 1, "rank_trail_ends": 1},
        ),
    ],
)
def test_one_late_row_rewrites_only_its_own_bucket(
    spark, warehouse, tmp_path, start, rewritten
):
    history = [
        make_impression(20, RUN + timedelta(days=day), query=str(query_id))
        for day in range(5)
        for query_id in range(30)
    ]
    files_by_batch = []
    for batch_index, rows in enumerate(
        (history, [make_impression(3, RUN + timedelta(hours=20), query="7")])
    ):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_index}.parquet", "positions", rows
        )
        start(
            read_stream(spark, str(tmp_path / "inbox"), "positions"), warehouse
        ).awaitTermination()
        files_by_batch.append(
            {table: set(warehouse[table].read().inputFiles()) for table in rewritten}
        )
    assert {
        table: len(files_by_batch[1][table] - files_by_batch[0][table])
        for table in rewritten
    } == rewritten
    assert max(map(len, files_by_batch[1].values())) >= 4


def test_failure_rates_deduplicate_without_state_store(spark, warehouse, tmp_path):
    for batch_index in range(2):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_index}.parquet",
            "search_responses",
            [make_response(1, None, status=429)] * 2,
        )
    stream = trends.start_failure_rates(
        read_stream(spark, str(tmp_path / "inbox"), "search_responses", 1), warehouse
    )
    stream.awaitTermination()
    assert [progress.stateOperators for progress in stream.recentProgress] == [[], []]
    assert (
        collect_rows(
            warehouse["fetch_failure_rates"].read().select("attempts", "throttled")
        )
        == [(1, 1)] * 3
    )


def test_run_is_reranked_retracted_and_restored_as_pages_arrive(
    spark, warehouse, tmp_path
):
    second_page = make_response(2, body(card("A", "Ours", 100000)), page=2)
    steps = [
        ([second_page], [make_impression(1)]),
        ([make_response(1, None, status=None)], []),
        (
            [make_response(3, body(card("X", "Other"))), second_page],
            [make_impression(2)],
        ),
    ]
    brands_df = make_df(spark, "watch_brands", ["Ours"])
    for batch_index, (rows, expected_history) in enumerate(steps):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_index}.parquet", "search_responses", rows
        )
        responses_df = read_stream(spark, str(tmp_path / "inbox"), "search_responses")
        pages.start_ingest(responses_df, brands_df, warehouse).awaitTermination()
        assert_same_rows(warehouse.history().read(), expected_history)
        assert warehouse["rejected_runs"].read().count() == (not expected_history)


def test_replay_produces_multiple_micro_batches(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    writer = (
        replay(inputs, "positions")
        .writeStream.format("noop")
        .option("checkpointLocation", str(tmp_path))
    )
    stream = writer.trigger(availableNow=True).start()
    stream.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in stream.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == inputs.positions.count()
