"""Entry points for running collection steps on a data directory. Writes go to a temporary warehouse by default."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.collection import job, landing, planning, watchlists
from rankshelf.plans.collection.job import Marketplace
from rankshelf.plans.collection.watchlists import Watchlists
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.runs import Runs
from rankshelf.sources.transport import HttpTransport
from rankshelf.sources.warehouse import Warehouse

GEO_URL_SETTING = "spark.rankshelf.geoUrl"
SEARCH_URL_SETTING = "spark.rankshelf.searchUrl"
WAREHOUSE_SETTING = "spark.rankshelf.warehouse"
TASKS_SETTING = "spark.rankshelf.fetchTasks"
THREADS_SETTING = "spark.rankshelf.fetchThreads"
SLICES_SETTING = "spark.rankshelf.fetchSlices"

log = logging.getLogger(__name__)


def load_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the three watchlists, and report near-duplicate entries."""
    lists = Watchlists.read(Inputs.tuned(spark, data_dir))
    watchlists.store_watchlists(lists, Warehouse.temporary(spark))
    return watchlists.check_entries(lists)


def phrase_url_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unescaped and percent-encoded URL forms of each watched query."""
    return watchlists.check_phrase_urls(Inputs.tuned(spark, data_dir).watch_queries)


def resolve_city_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every watched city in every recorded run, store the result and read it back."""
    inputs = Inputs.tuned(spark, data_dir)
    runs = Runs.found_in(inputs.geo_responses)
    return job.store_city_params(
        _recorded_city_params(inputs), runs, Warehouse.temporary(spark)
    )


def search_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each recorded run's requests as the cross join of resolved cities, watched queries and result pages."""
    inputs = Inputs.tuned(spark, data_dir)
    return planning.build_search_requests(
        _recorded_city_params(inputs), inputs.watch_queries
    )


def fetch_and_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every planned page from the recorded traffic, then land and summarize the responses."""
    inputs = Inputs.tuned(spark, data_dir)
    marketplace = _recorded_marketplace(inputs)
    runs = Runs.found_in(inputs.geo_responses)
    requests = search_request_grid(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return landing.describe_pages(
        landing.land_pages(
            requests, runs, marketplace.search, warehouse, marketplace.slices
        )
    )


def hourly_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded run end to end and return the resulting history."""
    inputs = Inputs.tuned(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    marketplace = _recorded_marketplace(inputs)
    runs = Runs.found_in(inputs.geo_responses)
    job.collect_runs(
        runs, Watchlists.read(inputs), inputs.gazetteer, marketplace, warehouse
    )
    return warehouse.history().read()


def live_marketplace_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute one run over HTTP, timestamped with the current Moscow time, and report the outcome per city.

    Endpoints come from the session settings `spark.rankshelf.geoUrl` and `spark.rankshelf.searchUrl`.
    If they are unset or unreachable, no city resolves and the run is recorded as an outage. The run
    is persisted to the warehouse at `spark.rankshelf.warehouse`, if set.
    """
    inputs = Inputs.tuned(spark, data_dir)
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    warehouse = Warehouse(spark, root) if root else Warehouse.temporary(spark)
    tasks = _get_int_setting(
        spark, TASKS_SETTING, spark.sparkContext.defaultParallelism
    )
    marketplace = Marketplace(
        _get_url_setting(spark, GEO_URL_SETTING),
        _get_url_setting(spark, SEARCH_URL_SETTING),
        search=HttpTransport(
            tasks, _get_int_setting(spark, THREADS_SETTING, HttpTransport.threads)
        ),
        slices=_get_int_setting(spark, SLICES_SETTING, Marketplace.slices),
    )
    run_status = job.collect_run(
        Watchlists.read(inputs), inputs.gazetteer, marketplace, warehouse
    )
    return job.build_city_report(Runs.found_in(run_status), warehouse)


def _get_int_setting(spark: SparkSession, setting: str, default: int) -> int:
    return int(spark.conf.get(setting, str(default)))


def _recorded_marketplace(inputs: Inputs) -> Marketplace:
    marketplace = Marketplace.recorded(inputs.geo_responses, inputs.search_responses)
    return replace(
        marketplace,
        slices=_get_int_setting(inputs.spark, SLICES_SETTING, marketplace.slices),
    )


def _get_url_setting(spark: SparkSession, setting: str) -> str:
    """Return the configured URL, or a placeholder that fails fast without a network call."""
    url = spark.conf.get(setting, None)
    if not url:
        log.warning("%s is not set, so nothing can be collected", setting)
    return url or f"unset:{setting}"


def _recorded_city_params(inputs: Inputs) -> DataFrame:
    runs = Runs(inputs.geo_responses.select("created_at").distinct())
    geocoded_cities = planning.geocode_cities(
        runs, inputs.watch_cities, inputs.gazetteer
    )
    return planning.resolve_cities(geocoded_cities, inputs.geo_responses)
