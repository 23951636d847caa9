"""End-to-end tests for the hourly collection job, using a fake marketplace and synthetic responses."""

import json
import sys
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from urllib.parse import parse_qs, urlparse
from zoneinfo import ZoneInfo

import pytest
from pyspark import cloudpickle

from rankshelf.model import REQUEST_KEY
from rankshelf.plans.collection import landing, planning
from rankshelf.plans.collection.job import Marketplace, collect_run
from rankshelf.plans.collection.queries import live_marketplace_collection
from rankshelf.plans.collection.watchlists import Watchlists, store_watchlists
from rankshelf.plans.monitoring.queries import retry_outcomes
from rankshelf.session import create_local_df
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.runs import Runs
from rankshelf.sources.transport import HttpTransport, ReplayTransport, http_get
from tests.building import RUN, body, card, make_df, make_response, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.stopping import Stopped, stop_before_commit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPECTED = [
    ("A", "Ours", 2, 101, RUN, "hat", "Казань"),
    ("B", "Ours", 3, -1, RUN, "hat", "Казань"),
]


@pytest.fixture
def watchlists(spark):
    return Watchlists(
        make_df(spark, "watch_cities", ["Казань", "Казань", "Failing", "Unknown"]),
        make_df(spark, "watch_queries", ["hat", "red dress"]),
        make_df(spark, "watch_brands", ["Ours"]),
    )


@pytest.fixture
def gazetteer(spark):
    return make_df(
        spark, "gazetteer", [("Казань", 55.79, 49.12), ("Failing", 1.0, 1.0)]
    )


@pytest.fixture
def recorded(spark):
    geo_responses = [
        (1, RUN, "Казань", 200, '{"xinfo": "dest=2"}', None),
        (2, RUN, "Failing", 503, None, None),
    ]
    search_responses = [
        make_response(1, body(card("X", "Other", 1), card("A", "Ours", 100500))),
        make_response(2, body(card("B", "Ours")), page=2),
        make_response(3, "<html>", query="never asked for"),
    ]
    return Marketplace.recorded(
        make_df(spark, "geo_responses", geo_responses),
        make_df(spark, "search_responses", search_responses),
    )


def made_up_services(url: str, _timeout: float) -> tuple[int, str]:
    params = {key: value for key, (value,) in parse_qs(urlparse(url).query).items()}
    if params.get("address") == "Failing":
        raise ConnectionResetError("reset by peer")
    if "address" in params:
        return 200, json.dumps({"xinfo": f"dest={params['latitude']}"})
    return 200, body(
        card(f"{params['query']} {params['dest']}", "Ours", 1000 * int(params["page"]))
    )


def test_live_run_uses_moscow_time_and_skips_failed_cities(
    watchlists, gazetteer, warehouse
):
    transport = HttpTransport(tasks=2, pause_s=0, get=made_up_services)
    status = collect_run(
        watchlists, gazetteer, Marketplace(geo=transport, search=transport), warehouse
    ).first()

    now = datetime.now(ZoneInfo("Europe/Moscow")).replace(tzinfo=None)
    assert (
        timedelta(0)
        < timedelta(seconds=status.duration_s)
        < now - status.created_at
        < timedelta(minutes=10)
    )
    assert status[1:8] == (3, 1, 1, 4, 0, 4, "partial")
    assert (
        status.error == "lookup of Failing failed: ConnectionResetError: reset by peer"
    )
    assert status.warnings == ["skipped Unknown: unknown_city"]
    assert collect_rows(
        warehouse["run_audit"].read().select("pages", "rows_inserted", "outcome")
    ) == [(4, 4, "loaded")]
    assert_same_rows(
        warehouse.history().read().select("name", "position", "price", "query"),
        [
            (f"{phrase.replace(' ', '')} 55.79", page, page, phrase)
            for phrase in ("hat", "red dress")
            for page in (1, 2)
        ],
    )
    assert_same_rows(
        warehouse["city_params"].read().select("city", "outcome"),
        [("Казань", "resolved"), ("Failing", "no_answer"), ("Unknown", "unknown_city")],
    )


def test_live_run_without_service_urls_records_outage(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        watch_cities=["Казань"],
        watch_queries=["hat"],
        gazetteer=[("Казань", 55.8, 49.1)],
    )
    (city,) = live_marketplace_collection(spark, data_dir).collect()
    assert (city.city_outcome, city.impressions, city.run_outcome) == (
        "no_answer",
        0,
        "outage",
    )
    assert "Казань" in city.run_error and city.duration_s > 0
    assert (
        "unset" in city.lookup_error
        and "spark.rankshelf.geoUrl is not set" in caplog.text
    )


@pytest.mark.parametrize("table", ["search_responses", "positions", "run_audit"])
def test_interrupted_run_completes_on_retry(
    watchlists, gazetteer, recorded, warehouse, table
):
    with stop_before_commit(table), pytest.raises(Stopped):
        collect_run(watchlists, gazetteer, recorded, warehouse, RUN)
    assert_same_rows(
        warehouse.history().read(), EXPECTED if table == "run_audit" else []
    )
    expected_failures = (
        [] if table == "run_audit" else [("failed", f"Stopped: {table}")]
    )
    assert (
        collect_rows(warehouse["run_audit"].read().select("outcome", "error"))
        == expected_failures
    )
    assert collect_rows(warehouse["run_status"].read().select("outcome", "error")) == [
        ("failed", f"Stopped: {table}")
    ]

    collect_run(watchlists, gazetteer, recorded, warehouse, RUN)
    assert_same_rows(warehouse.history().read(), EXPECTED)
    assert collect_rows(warehouse["run_audit"].read()) == [
        (RUN, 4, 2, 2, 2, 2.0, "loaded", None)
    ]
    assert warehouse["search_responses"].read().count() == 4


def test_empty_run_is_audited_but_writes_no_history(
    watchlists, gazetteer, recorded, warehouse, tmp_path
):
    collect_run(
        replace(watchlists, queries=watchlists.queries.limit(0)),
        gazetteer,
        recorded,
        warehouse,
        RUN,
    )
    assert collect_rows(warehouse["run_audit"].read().select("pages", "outcome")) == [
        (0, "empty")
    ]
    assert [
        entry.name for entry in (tmp_path / "warehouse" / "positions").iterdir()
    ] == ["_manifests"]


def test_resumed_fetch_requests_only_missing_pages(spark, warehouse):
    requests = make_df(
        spark, "search_responses", [make_response(page, None, page) for page in (1, 2)]
    ).select(*REQUEST_KEY)
    runs = Runs.single(spark, RUN)
    for text, request_batch in (
        ("first", requests.where("page = 1")),
        ("second", requests),
        ("third", requests),
    ):
        responses = make_df(
            spark,
            "search_responses",
            [make_response(page, text, page) for page in (1, 2)],
        )
        landed = landing.land_pages(
            request_batch,
            runs,
            ReplayTransport(responses, REQUEST_KEY, "response_id"),
            warehouse,
        )
    assert_same_rows(landed.select("page", "body"), [(1, "first"), (2, "second")])


def test_interrupted_fetch_resumes_with_remaining_requests(spark, warehouse):
    responses = make_df(
        spark,
        "search_responses",
        [make_response(i, "{}", query=str(i)) for i in range(40)],
    )
    runs, sent_batches = Runs.single(spark, RUN), []

    def fail_on_third_batch(requests):
        sent_batches.append({row.query for row in requests.collect()})
        if len(sent_batches) == 3:
            raise Stopped
        return ReplayTransport(responses, REQUEST_KEY, "response_id")(requests)

    with pytest.raises(Stopped):
        landing.land_pages(
            responses.select(*REQUEST_KEY),
            runs,
            fail_on_third_batch,
            warehouse,
            slices=4,
        )
    landed = landing.land_pages(
        responses.select(*REQUEST_KEY), runs, fail_on_third_batch, warehouse, slices=4
    )
    sent_before_failure = sent_batches[0] | sent_batches[1]
    sent_on_resume = set().union(*sent_batches[3:])
    assert (
        len(sent_before_failure) > 10
        and len(sent_before_failure) + len(sent_on_resume) == landed.count() == 40
    )


def test_live_fetch_records_retries_in_attempt_log(spark, warehouse):
    statuses = [429, 503, 200]
    transport = HttpTransport(
        tasks=1, pause_s=0, get=lambda *_: (statuses.pop(0), "{}")
    )
    requests = make_df(spark, "search_responses", [make_response(1, None)]).selectExpr(
        *REQUEST_KEY, "'anywhere' as url"
    )
    attempts = landing.build_attempt_log(
        landing.land_pages(requests, Runs.single(spark, RUN), transport, warehouse)
    )
    assert [row.status for row in attempts.orderBy("response_id").collect()] == [
        429,
        503,
        200,
    ]
    assert collect_rows(retry_outcomes(spark, warehouse.root).drop("avg_wait_s")) == [
        (429, 1, 1, 2, 1.0)
    ]


def test_search_requests_use_given_url_depth_and_escaping(spark):
    schema = "created_at timestamp_ntz, city string, xinfo string, outcome string"
    cities = create_local_df(
        spark,
        [(RUN, "Казань", "dest= 2\n", "resolved"), (RUN, "Омск", None, "no_xinfo")],
        schema,
    )
    phrases = make_df(spark, "watch_queries", ["salt & pepper"])
    for escape, expected_query in (
        (False, "salt&pepper"),
        (True, "salt%20%26%20pepper"),
    ):
        (request,) = planning.build_search_requests(
            cities, phrases, "http://shop.invalid", 1, escape
        ).collect()
        assert request.query == "salt & pepper"
        assert request.url.startswith("http://shop.invalid?") and request.url.endswith(
            "&dest=2"
        )
        assert f"&page=1&query={expected_query}&" in request.url


def test_retries_only_transport_errors_throttling_and_server_errors(spark):
    call_counts = Counter()

    def fake_get(url: str, _timeout: float) -> tuple[int, str]:
        call_counts[url] += 1
        status = url.split()[call_counts[url] - 1]
        if status == "fail":
            raise TimeoutError("timed out")
        return int(status), f"attempt {call_counts[url]}"

    expected = [
        ("fail 429 200", 200, "attempt 3", None),
        ("404 200", 404, "attempt 1", None),
        ("503 503 503 200", 503, "attempt 3", None),
        ("500 fail fail", None, None, "TimeoutError: timed out"),
    ]
    requests = create_local_df(spark, [row[:1] for row in expected], "url string")
    columns = "url status body error".split()
    assert_same_rows(
        HttpTransport(tasks=2, pause_s=0, get=fake_get)(requests).select(*columns),
        expected,
    )


def test_http_get_percent_encodes_only_unsafe_characters(tmp_path):
    (tmp_path / "шапка&a+b c").write_text("ответ", encoding="utf-8")
    assert http_get(f"{tmp_path.as_uri()}/шапка&a+b%20c", 1)[1] == "ответ"


def test_stored_watchlists_are_deduplicated_and_readable_as_inputs(
    spark, watchlists, warehouse
):
    store_watchlists(watchlists, warehouse)
    assert_same_rows(
        Inputs(spark, warehouse.root).watch_cities,
        [("Казань",), ("Failing",), ("Unknown",)],
    )
