"""Tests for reports against hand-computed results on small inputs with ties, nulls and period boundaries."""

from datetime import date, datetime, timedelta

import pytest

from rankshelf.catalog import get_named_queries
from tests.building import body, card, make_impression, make_response, write_tables
from tests.comparing import assert_same_rows

QUERIES = get_named_queries()
CITY, DAY = "Казань", date(2025, 3, 1)


def at_hour(hours: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(hours=hours)


def make_campaign(
    campaign_id, start, end, spend=None, name="A", city=None, brand="Ours", query="hat"
) -> tuple:
    return (
        campaign_id,
        brand,
        name,
        query,
        city,
        at_hour(start),
        None if end is None else at_hour(end),
        spend,
    )


def page(response_id, *cards, hours=0, **kwargs) -> tuple:
    return make_response(response_id, body(*cards), run=at_hour(hours), **kwargs)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(name: str, expected: list[tuple], **tables) -> None:
        assert_same_rows(
            QUERIES[name](
                spark, write_tables(tmp_path, watch_brands=["Ours"] * 2, **tables)
            ),
            expected,
        )

    return assert_query_result


def test_known_prices_include_zero_and_exclude_sentinel(check):
    rows = [make_impression(1, at_hour(0), price) for price in (0, 30, -1, None)] + [
        make_impression(1, at_hour(24), -1)
    ]
    expected = [
        (DAY, "Ours", 2, 1, 15.0, 0, 30, 29 / 3),
        (date(2025, 3, 2), "Ours", 0, 1, None, None, None, -1.0),
    ]
    check("daily_known_price", expected, positions=rows)


def test_equal_price_is_not_cheaper_and_market_median_is_interpolated(check):
    competitors = [
        card("R", brand, 1000 * price)
        for brand, price in (("X", 10), (None, 20), ("Y", 30), ("ours", 90))
    ]
    watched_card = card("A", "Ours", 20_000)
    pages = [
        page(1, watched_card, *competitors, card("R", "X"), card("B", "Ours")),
        page(2, watched_card, query="cap"),
    ]
    expected = [("hat", 4, 1, 25.0, 0.8), ("cap", 0, 0, None, None)]
    expected = [
        (at_hour(0), CITY, query, 1, "Ours", "A", 20, *market_stats)
        for query, *market_stats in expected
    ]
    check("price_against_market", expected, search_responses=pages)


def test_size_spread_ignores_zero_prices_and_drops_card_when_first_is_zero(check):
    cards = [
        card("A", "Ours", *size_prices)
        for size_prices in ((200, 100, 0), (100, 400), (50, 50), (0, 70), ())
    ]
    check(
        "size_price_spread",
        [("Ours", 3, 2, 1, 7 / 3)],
        search_responses=[page(1, *cards, card("A", None, 1))],
    )


def test_reverted_price_starts_new_period_and_gaps_do_not_split_periods(check):
    prices = [(0, 100), (0, 120), (1, -1), (2, 100), (3, 90), (50, 100), (51, None)]
    periods = [
        (at_hour(0), at_hour(3), 100, None, 2),
        (at_hour(3), at_hour(50), 90, 100, 1),
        (at_hour(50), None, 100, 90, 1),
    ]
    rows = [make_impression(1, at_hour(hours), price) for hours, price in prices]
    check(
        "price_history_periods",
        [("Ours", "A", CITY, *period) for period in periods],
        positions=rows,
    )


def test_price_change_windows_include_start_and_exclude_end(check):
    observations = [
        (-1, 99, 100),
        (0, 10, 100),
        (23, 20, None),
        (24, 4, 80),
        (47, 8, -1),
        (47, None, 80),
        (48, 99, 80),
    ]
    rows = [
        make_impression(position, at_hour(hours), price)
        for hours, position, price in observations
    ]
    check(
        "price_change_rank_effect",
        [("Ours", "A", CITY, at_hour(24), 100, 80, 2, 15.0, 2, 6.0)],
        positions=rows,
    )


def test_elasticity_uses_only_within_placement_variation(check):
    observations = [
        ("A", 10, 2),
        ("A", 20, 8),
        ("B", 1000, 1),
        ("B", 2000, 1),
        ("B", -1, 50),
    ]
    rows = [
        make_impression(position, price=price, name=name)
        for name, price, position in observations
    ]
    rows += [make_impression(position, brand="Steady") for position in (1, 9)]
    check(
        "price_rank_elasticity",
        [("Ours", 4, 2, 1.0), ("Steady", 2, 1, None)],
        positions=rows,
    )


def test_lift_uses_equal_windows_and_ends_open_campaign_after_last_run(check):
    rows = [
        make_impression(position, at_hour(hours))
        for hours, position in ((7, 90), (8, 30), (9, 10), (10, 5), (12, 15))
    ]
    campaigns = [
        make_campaign(1, 10, 12),
        make_campaign(2, 10, None),
        make_campaign(3, 12, 10),
        make_campaign(4, 10, 12, city="Омск"),
    ]
    empty_metrics = (0, None, 0, None, None)
    expected = [
        (1, 2, 20.0, 1, 5.0, 4.0),
        (2, 3, 130 / 3, 2, 10.0, 13 / 3),
        (3, *empty_metrics),
        (4, *empty_metrics),
    ]
    check("campaign_rank_lift", expected, positions=rows, ad_campaigns=campaigns)


def test_impression_is_attributed_to_latest_campaign_then_highest_id(check):
    rows = [
        make_impression(position, at_hour(hours))
        for hours, position in ((0, 10), (0, 11), (2, 1), (3, None), (4, 50))
    ]
    campaigns = [
        make_campaign(1, 0, None, 90, name=None),
        make_campaign(2, 2, 4, 7),
        make_campaign(3, 2, 4),
    ]
    expected = [
        (1, 90, 3, 1, 30.0, 90.0),
        (2, 7, 0, 0, None, None),
        (3, None, 2, 1, None, None),
    ]
    check(
        "campaign_cost_per_impression", expected, positions=rows, ad_campaigns=campaigns
    )


def test_ledger_prorates_spend_by_duration_and_treats_midnight_end_as_exclusive(check):
    rows = [
        make_impression(position, at_hour(hours))
        for hours, position in ((17, 40), (18, 10), (18, None), (29, 6))
    ]
    campaigns = [
        make_campaign(1, 18, 48, 300),
        make_campaign(2, 20, None, 50),
        make_campaign(3, 18, 19),
        make_campaign(4, 5, 5, 999),
    ]
    expected = [
        ("Ours", DAY, 3, 1, 80.0, 2, 1, 10.0, 40.0),
        ("Ours", date(2025, 3, 2), 2, 0, 270.0, 1, 0, 6.0, None),
    ]
    check("daily_ad_ledger", expected, positions=rows, ad_campaigns=campaigns)


def test_adjacent_campaigns_do_not_overlap_and_audit_reports_first_matching_reason(
    check,
):
    cases = [
        (make_campaign(1, 0, 2), 2, 1, 1, "shown"),
        (make_campaign(2, 2, 3, city=CITY), 0, 0, 1, "no_runs"),
        (make_campaign(3, 1, None, name=None), 1, 1, 3, "shown"),
        (make_campaign(4, 1, 1), 0, 0, 0, "bad_period"),
        (make_campaign(5, 0, 9, brand="X", query="cap"), 2, 0, 0, "unwatched_brand"),
        (make_campaign(6, 0, 9, query="cap"), 2, 0, 0, "unwatched_phrase"),
        (make_campaign(7, 0, 9, name="C", city="Омск"), 2, 0, 1, "unwatched_city"),
        (make_campaign(8, 0, 1, name="D"), 1, 0, 0, "never_shown"),
    ]
    check(
        "campaign_delivery_audit",
        [(campaign[0], *expected) for campaign, *expected in cases],
        ad_campaigns=[campaign for campaign, *_ in cases],
        positions=[
            make_impression(1, at_hour(0)),
            make_impression(2, at_hour(0)),
            make_impression(1, at_hour(1), name=None),
        ],
        watch_queries=["hat"],
        watch_cities=[CITY],
    )


def test_measured_presence_counts_all_runs_in_hour_and_skips_empty_searches(check):
    pages = [
        page(1, card("A", "Ours"), card("B", None)),
        page(2, card("C", "X"), hours=0.5),
        page(3, query="cap"),
    ]
    check(
        "measured_presence_share",
        [(at_hour(0), CITY, 2, 3, 1, 1 / 3, 1 / 400)],
        search_responses=pages,
    )


def test_brands_with_equal_shelf_share_have_same_rank(check):
    cards = [card("A", brand) for brand in ["X"] * 5 + [None] * 2 + ["Ours"] * 5]
    expected = [
        ("X", 5, 5, 5 / 12, 1, False),
        ("Ours", 5, 3, 5 / 12, 1, True),
        (None, 2, 2, 2 / 12, 3, False),
    ]
    check(
        "share_of_shelf",
        [("hat", *row) for row in expected],
        search_responses=[page(1, *cards)],
    )


def test_churn_skips_empty_searches_and_uses_best_position_per_product(check):
    products_by_hour = {0: "ABCA", 1: "", 9: "CDA"}
    pages = [
        page(hours, *[card(name, "X") for name in names], hours=hours)
        for hours, names in products_by_hour.items()
    ]
    check(
        "result_churn",
        [(at_hour(9), CITY, "hat", at_hour(0), 2, 1, 1, 2.0)],
        search_responses=pages,
    )


def test_rank_shift_requires_failed_or_missing_first_page_and_excludes_rejected_runs(
    check,
):
    watched_card = card("A", "Ours", 1000)
    pages = [page(1, query="empty"), page(2, status=503, query="failed")]
    pages += [
        page(10 + n, watched_card, page=2, query=query)
        for n, query in enumerate(("empty", "failed", "absent"))
    ]
    pages += [page(20, watched_card, page=2, hours=1), page(21, status=None, hours=1)]
    check(
        "shifted_rank_bias", [("Ours", 3, 2, 2, 1.0, 203 / 3)], search_responses=pages
    )


def test_coverage_uses_latest_attempt_and_counts_unexpected_pages_separately(check):
    pages = [
        page(1, status=429),
        page(2),
        page(3, page=2, status=None),
        page(4, page=3),
        page(5, city="Омск"),
    ]
    check(
        "collection_coverage",
        [
            (at_hour(0), CITY, 4, 1, 1, 2, 1, 0.25),
            (at_hour(0), "Омск", 0, 0, 0, 0, 1, None),
        ],
        search_responses=pages,
        geo_responses=[(1, at_hour(0), CITY, 200, '{"xinfo": "dest=1"}', None)],
        gazetteer=[(CITY, 55.8, 49.1)],
        watch_cities=[CITY],
        watch_queries=["hat", "cap", "hat"],
    )


def test_duplicate_response_is_not_counted_as_retry(check):
    pages = [
        page(1, status=429),
        page(4),
        page(4),
        page(5, status=429, page=2),
        page(6, query="cap"),
    ]
    check(
        "retry_outcomes",
        [(429, 2, 1, 1, 1.0, 3.0), (200, 1, 0, 0, None, None)],
        search_responses=pages,
    )


def test_moscow_clock_uses_historical_timezone_offset(check):
    # In 2012 Moscow was four hours ahead of UTC, not three.
    run_time = datetime(2012, 6, 1)
    expected = [(1, run_time + timedelta(seconds=3601), 3601.0)]
    check(
        "moscow_clock",
        expected,
        search_responses=[make_response(1, None, run=run_time)] * 2,
    )


def test_missed_hours_are_bounded_by_first_and_last_run_per_city(check):
    rows = [make_impression(1, at_hour(hours)) for hours in (0.9, 1, 4.5, 4.6, 6)] + [
        make_impression(1, at_hour(3), city="Омск")
    ]
    check(
        "missed_run_hours",
        [(CITY, at_hour(2), at_hour(3), 2), (CITY, at_hour(5), at_hour(5), 1)],
        positions=rows,
    )


def test_totals_exclude_nulls_from_distinct_counts(check):
    rows = [make_impression(1, at_hour(0))] * 2 + [
        make_impression(1, at_hour(5), name=None, brand="ours"),
        (None,) * 7,
    ]
    check(
        "history_totals", [(4, 2, 1, 1, 2, 1, at_hour(0), at_hour(5))], positions=rows
    )


def test_duplicates_are_not_conflicts_and_nulls_are_not_out_of_range(check):
    rows = [make_impression(1, at_hour(0), -1)] * 2 + [
        make_impression(200, at_hour(0)),
        make_impression(200, at_hour(0), brand="X"),
    ]
    rows += [
        make_impression(201, at_hour(0)),
        make_impression(None, at_hour(0), None),
        make_impression(1, None, -2, brand=None),
    ]
    check(
        "history_quality_report",
        [(DAY, 6, 1, 1, 1, 2, 1, 1), (None, 1, 1, 0, 0, 0, 1, 0)],
        positions=rows,
    )


def test_rank_movers_require_previous_day_and_break_ties_by_name(check):
    history = {
        "B": [(23, 9), (24, 4), (25, 30)],
        "A": [(0, 4), (47, 9)],
        "C": [(0, 1), (48, 90)],
        "D": [(0, 7), (24, 7)],
    }
    rows = [
        make_impression(position, at_hour(hours), name=name)
        for name in history
        for hours, position in history[name]
    ]
    expected = [(1, "A", "hat", CITY, 4, 9, -5), (2, "B", "hat", CITY, 9, 4, 5)]
    check(
        "daily_rank_movers",
        [("Ours", date(2025, 3, 2), *row) for row in expected],
        positions=rows,
    )


def test_top_products_rank_by_top_ten_count_then_searches_then_best_position(check):
    history = {
        "A": [(0, 1), (0, 2)],
        "B": [(0, 10), (1, 11)],
        "C": [(0, 11), (1, 12), (2, 13)],
        "D": [(1, 1)],
    }
    rows = [
        make_impression(position, at_hour(hours), name=name)
        for name in history
        for hours, position in history[name]
    ]
    expected = [
        (1, "Ours", "B", 1, 2, 10),
        (2, "Ours", "A", 1, 1, 1),
        (3, "Ours", "D", 1, 1, 1),
    ]
    check(
        "top_products_per_query",
        [("hat", CITY, *row) for row in expected],
        positions=rows,
    )


def test_visibility_period_ends_on_run_without_product_but_not_on_missed_runs(check):
    rows = [
        make_impression(position, at_hour(hours))
        for hours, position in ((0, 5), (9, 3), (9, 8), (10, None), (11, 7))
    ]
    expected = [
        (at_hour(0), at_hour(9), 2, 3, False),
        (at_hour(11), at_hour(11), 1, 7, True),
    ]
    check(
        "visibility_spells",
        [("Ours", "A", "hat", CITY, *row) for row in expected],
        positions=rows,
    )


def test_best_and_worst_city_ties_are_broken_by_name(check):
    observations = [
        ("A", "b", 2),
        ("A", "b", 4),
        ("A", "a", 3),
        ("B", "a", 9),
        ("B", "b", 1),
        ("C", "a", 1),
        ("C", "b", None),
    ]
    rows = [
        make_impression(position, name=name, city=city)
        for name, city, position in observations
    ]
    expected = [
        ("Ours", "A", "hat", 2, "a", 3.0, "a", 3.0),
        ("Ours", "B", "hat", 2, "b", 1.0, "a", 9.0),
    ]
    check("city_rank_gaps", expected, positions=rows)
