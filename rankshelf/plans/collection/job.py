"""The hourly job: look up cities, fetch pages, validate, rank, and append to the history."""

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rankshelf.functions import urls
from rankshelf.functions.clock import moscow_now
from rankshelf.model import LOOKUP_KEY, PAGE_DEPTH, REQUEST_KEY
from rankshelf.plans.collection import landing, planning, status
from rankshelf.plans.collection.watchlists import Watchlists
from rankshelf.plans.ingest.loading import get_audit_table, auditing_failure, load_runs
from rankshelf.sources.runs import Runs
from rankshelf.sources.table import PARTITION_BY_DAY
from rankshelf.sources.transport import HttpTransport, ReplayTransport, Transport
from rankshelf.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Marketplace:
    """Connection and request settings for the geo and search services. Pages are committed in `slices` batches."""

    geo_url: str = urls.GEO_URL
    search_url: str = urls.SEARCH_URL
    geo: Transport = HttpTransport(tasks=1)
    search: Transport = HttpTransport()
    depth: int = PAGE_DEPTH
    escape_phrases: bool = False
    slices: int = 8

    @classmethod
    def recorded(
        cls, geo_responses: DataFrame, search_responses: DataFrame, slices: int = 1
    ) -> "Marketplace":
        """Create a marketplace that replays recorded responses.

        Each batch scans all recorded responses, so a second batch would cost as much as restarting an interrupted run.
        """
        return cls(
            geo=ReplayTransport(
                geo_responses, LOOKUP_KEY, "lookup_id", unrecorded=None
            ),
            search=ReplayTransport(search_responses, REQUEST_KEY, "response_id"),
            slices=slices,
        )


def collect_run(
    watchlists: Watchlists,
    gazetteer: DataFrame,
    marketplace: Marketplace,
    warehouse: Warehouse,
    run_timestamp: datetime | None = None,
) -> DataFrame:
    """Execute one run and return its `run_status` record.

    `run_timestamp` is Moscow local time and defaults to now. Pass the same timestamp to resume an interrupted run.
    """
    run = Runs.single(
        warehouse.spark, run_timestamp or get_current_run_timestamp(warehouse.spark)
    )
    return collect_runs(run, watchlists, gazetteer, marketplace, warehouse)


def collect_runs(
    runs: Runs,
    watchlists: Watchlists,
    gazetteer: DataFrame,
    marketplace: Marketplace,
    warehouse: Warehouse,
) -> DataFrame:
    """Execute all `runs` in one pass and return their `run_status` records.

    Requests with a landed response are skipped, and a run's rows overwrite those of any earlier attempt,
    so history writes are idempotent for both complete and partial runs. Job-level errors, such as a
    failed write, are recorded in `run_status` and `run_audit` and re-raised.
    """
    start_time = time.monotonic()
    with auditing_failure(
        runs, status.get_status_table(warehouse), get_audit_table(warehouse)
    ):
        geocoded_cities = planning.geocode_cities(runs, watchlists.cities, gazetteer)
        lookups = planning.build_lookup_requests(geocoded_cities, marketplace.geo_url)
        geo_responses = landing.land_lookups(lookups, runs, marketplace.geo, warehouse)
        city_params = store_city_params(
            planning.resolve_cities(geocoded_cities, geo_responses), runs, warehouse
        )

        requests = planning.build_search_requests(
            city_params,
            watchlists.queries,
            marketplace.search_url,
            marketplace.depth,
            marketplace.escape_phrases,
        )
        responses = landing.land_pages(
            requests, runs, marketplace.search, warehouse, marketplace.slices
        )
        load_runs(responses, watchlists.brands, warehouse, runs, marketplace.depth)
        return status.record_status(runs, warehouse, time.monotonic() - start_time)


def build_city_report(runs: Runs, warehouse: Warehouse) -> DataFrame:
    """Report the lookup outcome and stored impression count per completed run and watched city."""
    cities = runs.read(warehouse["city_params"]).selectExpr(
        *LOOKUP_KEY, "outcome as city_outcome"
    )
    lookups = runs.read(warehouse["geo_responses"]).selectExpr(
        *LOOKUP_KEY, "error as lookup_error"
    )
    counts = (
        runs.read(warehouse.history())
        .groupBy(*LOOKUP_KEY)
        .count()
        .withColumnRenamed("count", "impressions")
    )
    run_status = runs.read(warehouse["run_status"]).withColumnsRenamed(
        {"outcome": "run_outcome", "error": "run_error"}
    )
    city_details = (
        cities.join(lookups, list(LOOKUP_KEY), "left")
        .join(counts, list(LOOKUP_KEY), "left")
        .fillna(0)
    )
    return city_details.join(
        run_status.select("created_at", "run_outcome", "run_error", "duration_s"),
        "created_at",
    )


def store_city_params(
    city_params: DataFrame, runs: Runs, warehouse: Warehouse
) -> DataFrame:
    """Write the city resolution results for `runs` and read them back for request planning."""
    return runs.replace(
        warehouse.table("city_params", city_params.schema, PARTITION_BY_DAY),
        city_params,
    )


def get_current_run_timestamp(spark: SparkSession) -> datetime:
    """Return the current Moscow local time, using the cluster's clock and time zone rules."""
    return spark.sql("select 1").select(moscow_now()).first()[0]
