"""Ranking, pricing and validation tests with hand-computed results. Pages are synthetic, some deliberately corrupt."""

import pytest

from rankshelf.plans.ingest import loading, screening
from rankshelf.plans.ingest.cards import ranked_cards
from tests.building import NEXT_RUN, RUN, body, card, make_df, make_response
from tests.comparing import assert_same_rows, collect_rows

BRANDS = ["Ours", "ALSO OURS", "Ours"]
FIRST_PAGE = body(
    card("X", "Other", 900000), card("A", "Ours", 100500, 999000), card("Y", None, 1000)
)
SECOND_PAGE = body(
    card("B", "ALSO OURS"), card("C", "ours", 50000), card("A", "Ours", 101499)
)
PAGES = [
    make_response(1, FIRST_PAGE, query="red dress"),
    make_response(2, SECOND_PAGE, page=2, query="red dress"),
    make_response(3, None, status=500),
    make_response(4, body(card(None, "Ours", 200000)), page=2),
    make_response(5, "{}", city="Омск"),
    make_response(6, body(), page=2, city="Омск"),
]
IMPRESSIONS = [
    ("A", "Ours", 2, 101, RUN, "red dress", "Казань"),
    ("B", "ALSO OURS", 4, -1, RUN, "red dress", "Казань"),
    ("A", "Ours", 6, 101, RUN, "red dress", "Казань"),
    (None, "Ours", 1, 200, RUN, "hat", "Казань"),
]


@pytest.fixture
def brands(spark):
    return make_df(spark, "watch_brands", BRANDS)


def test_cards_are_ranked_across_pages_before_brand_filter(spark, brands):
    assert_same_rows(
        loading.extract_accepted_impressions(
            make_df(spark, "search_responses", PAGES), brands
        ),
        IMPRESSIONS,
    )


def test_narrowing_brand_list_preserves_positions(spark):
    responses = make_df(spark, "search_responses", PAGES)
    single_brand = make_df(spark, "watch_brands", ["ALSO OURS"])
    assert_same_rows(
        loading.extract_accepted_impressions(responses, single_brand), IMPRESSIONS[1:2]
    )
    assert loading.extract_accepted_impressions(
        responses, make_df(spark, "watch_brands", [])
    ).isEmpty()


def test_validation_reports_first_matching_rejection_reason(spark, brands):
    cases = [
        (None, None, "transport_error"),
        (200, None, "invalid_body"),
        (200, "<html>", "invalid_body"),
        (200, "[]", "invalid_body"),
        (200, '{"products": null}', "invalid_body"),
        (200, '{"products": []} and more', "invalid_body"),
        (200, body({"brand": "Ours"}, {"name": "no brand"}), "missing_brand"),
        (200, body({"brand": "Ours", "sizes": [{}]}), "missing_name"),
        (200, body(card("A", "Ours", None)), "missing_price"),
        (200, body(card("A", "Ours", "100500")), "missing_price"),
        (200, body({"brand": "Other", "sizes": [{}]}), None),
        (200, body({"brand": "Ours", "name": None}), None),
        (200, '{"products": null, "products": []}', None),
        (429, "<html>", None),
    ]
    rows = [
        make_response(i, text, status=status, query=str(i))
        for i, (status, text, _) in enumerate(cases)
    ]
    pages = screening.validate_pages(make_df(spark, "search_responses", rows), brands)
    assert [page.reason for page in pages.orderBy("response_id").collect()] == [
        reason for *_, reason in cases
    ]


def test_prices_round_half_away_from_zero_and_are_null_on_int32_overflow(spark):
    expected_prices = {
        499: 0,
        500: 1,
        2500: 3,
        -2500: -3,
        100500.0: 101,
        2147483647499: 2**31 - 1,
        2147483647500: None,
    }
    page = make_response(
        1, body(*[card("A", "Ours", raw_price) for raw_price in expected_prices])
    )
    cards = ranked_cards(make_df(spark, "search_responses", [page])).orderBy("position")
    assert [row.price for row in cards.collect()] == list(expected_prices.values())


def test_depth_limits_ranked_pages(spark):
    rows = [
        make_response(page, body(card(str(page), "Ours")), page) for page in (3, 1, 2)
    ]
    pages = make_df(spark, "search_responses", rows)
    assert_same_rows(
        ranked_cards(pages, ["name"], depth=3).select("position", "name"),
        [(1, "1"), (2, "2"), (3, "3")],
    )
    assert ranked_cards(pages, ["name"], depth=1).count() == 1


def test_run_with_invalid_page_is_rejected_until_retry_succeeds(
    spark, brands, warehouse
):
    next_run_response = make_response(9, body(card("A", "Ours", 1000)), run=NEXT_RUN)
    rows_with_failure = [
        *PAGES,
        make_response(7, None, status=None, query="cap"),
        next_run_response,
    ]
    audit = loading.load_runs(
        make_df(spark, "search_responses", rows_with_failure), brands, warehouse
    )
    expected_audit = [
        (RUN, 7, 1, 0, 0, 7.0, "rejected", "transport_error"),
        (NEXT_RUN, 1, 0, 1, 1, 9.0, "loaded", None),
    ]
    assert_same_rows(audit, expected_audit)
    assert collect_rows(warehouse["rejected_runs"].read()) == [
        (RUN, "transport_error", 7, "Казань", "cap", 1, 1, 4)
    ]

    rows_with_retry = [*rows_with_failure, make_response(8, "{}", query="cap")]
    loading.load_runs(
        make_df(spark, "search_responses", rows_with_retry), brands, warehouse
    )
    assert_same_rows(
        warehouse.history().read(),
        [*IMPRESSIONS, ("A", "Ours", 1, 1, NEXT_RUN, "hat", "Казань")],
    )
    assert warehouse["rejected_runs"].read().isEmpty()
    assert_same_rows(
        warehouse["run_audit"].read().select("rows_inserted", "outcome"),
        [(4, "loaded"), (1, "loaded")],
    )


def test_quarantine_stores_raw_body_without_duplicates(spark, brands, warehouse):
    responses = make_df(
        spark,
        "search_responses",
        [*PAGES, *[make_response(7, "<html>\n", query="cap")] * 2],
    )
    for _ in range(2):
        loading.quarantine_pages(responses, brands, warehouse)
    assert collect_rows(
        warehouse["quarantined_pages"].read().select("reason", "body")
    ) == [("invalid_body", "<html>\n")]
