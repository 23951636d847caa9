"""Tests for idempotency and failure recovery in the history maintenance jobs."""

from datetime import date

import pytest

from rankshelf.plans.history import maintenance
from rankshelf.plans.history.totals import merge_into_daily_summary
from tests.building import NEXT_RUN, make_df, make_impression
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import Stopped, stop_before_commit


def test_upsert_is_atomic_and_idempotent(spark, warehouse):
    unchanged_rows = [make_impression(2), make_impression(2), make_impression(None)]
    existing_rows = [
        make_impression(1, price=None),
        make_impression(1, price=7),
        *unchanged_rows,
    ]
    replayed_rows = [
        make_impression(1, name=None),
        make_impression(3),
        make_impression(1, NEXT_RUN),
    ]
    history = warehouse.history()
    history.append(make_df(spark, "positions", existing_rows))

    with stop_before_commit("positions"), pytest.raises(Stopped):
        maintenance.upsert_slots(history, make_df(spark, "positions", replayed_rows))
    assert_same_rows(history.read(), existing_rows)

    for _ in range(2):
        maintenance.upsert_slots(history, make_df(spark, "positions", replayed_rows))
        assert_same_rows(history.read(), unchanged_rows + replayed_rows)


def test_compaction_keeps_most_complete_row_and_quarantines_null_keys(spark, warehouse):
    rows = [
        make_impression(1, brand="A", price=None),
        *[make_impression(1, brand=brand) for brand in "CBB"],
        make_impression(None),
    ]
    compacted = maintenance.compact(make_df(spark, "positions", rows), warehouse)
    assert collect_rows(compacted) == [(*make_impression(1, brand="B"), 4)]
    assert collect_rows(warehouse["quarantined_positions"].read()) == [
        make_impression(None)
    ]
    assert_same_rows(
        maintenance.deduplicate_slots(compacted).drop("copies"),
        compacted.drop("copies"),
    )


def test_daily_summary_merges_late_rows_and_counts_each_load_once(spark, warehouse):
    initial_df = make_df(
        spark,
        "positions",
        [make_impression(2), make_impression(5, NEXT_RUN), make_impression(9, None)],
    )
    late_df = make_df(spark, "positions", [make_impression(None, price=-1)])
    merge_into_daily_summary(initial_df, "first", warehouse)
    with stop_before_commit("daily_summary"), pytest.raises(Stopped):
        merge_into_daily_summary(late_df, "late", warehouse)
    for load_df, load_id in (
        (late_df, "late"),
        (initial_df, "first"),
        (late_df, "late"),
    ):
        summary = merge_into_daily_summary(load_df, load_id, warehouse)
    assert_same_rows(
        summary.read().drop("city", "brand", "query"),
        [(date(2025, 10, 31), 2, 1, 2, 2, 99), (date(2025, 11, 1), 1, 1, 5, 1, 100)],
    )
