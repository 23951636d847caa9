"""Completeness and timeliness checks for data collection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, max_by, min_by, try_divide

from rankshelf.functions.clock import (
    SECONDS_PER_HOUR,
    add_hours,
    truncate_to_hour,
    seconds_between,
    utc_to_moscow,
)
from rankshelf.model import (
    CARDS_PER_PAGE,
    HTTP_OK,
    LOOKUP_KEY,
    REQUEST_KEY,
    SEARCH_KEY,
    TOP_TEN,
)
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.ingest.screening import impressions


def collection_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count planned pages (successful, failed or missing) and unplanned pages per run and city."""
    planned = requests.select(*REQUEST_KEY, lit(True).alias("wanted"))
    received = responses.select(*REQUEST_KEY, "response_id", "status")
    pages = (
        union_by_name(planned, received)
        .groupBy(*REQUEST_KEY)
        .agg(
            expr("count(wanted) > 0 as wanted"),
            expr("count(response_id) > 0 as landed"),
            expr(f"max_by(status, response_id) <=> {HTTP_OK} as good"),
        )
    )
    page_counts = pages.groupBy(*LOOKUP_KEY).agg(
        expr("count_if(wanted) as planned"),
        expr("count_if(wanted and good) as ok"),
        expr("count_if(wanted and landed and not good) as failed"),
        expr("count_if(not landed) as missing"),
        expr("count_if(not wanted) as unplanned"),
    )
    return page_counts.withColumn("coverage", try_divide("ok", "planned"))


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Summarize retry frequency, cost and outcome by the status of each request's first attempt.

    A null status indicates a transport failure. `recovery_rate` is the fraction of retried requests whose
    last attempt returned status 200, and `avg_wait_s` is their mean time from first to last response.
    """
    attempts = responses.select(
        *REQUEST_KEY, "response_id", "status", "fetched_at"
    ).distinct()
    requests = attempts.groupBy(*REQUEST_KEY).agg(
        min_by("status", "response_id").alias("first_status"),
        max_by("status", "response_id").alias("last_status"),
        expr("count(*) - 1 as retries"),
        seconds_between(F.min("fetched_at"), F.max("fetched_at")).alias("wait_s"),
    )
    return requests.groupBy("first_status").agg(
        expr("count(*) as requests"),
        expr("count_if(retries > 0) as retried"),
        expr("sum(retries) as extra_attempts"),
        expr(
            f"avg(int(last_status <=> {HTTP_OK})) filter (where retries > 0) as recovery_rate"
        ),
        expr("avg(wait_s) filter (where retries > 0) as avg_wait_s"),
    )


def shifted_rank_bias(pages: DataFrame) -> DataFrame:
    """Measure the bias in each tracked brand's stored mean position caused by searches missing page one.

    A page is missing if it has no status 200 response; an empty page is not missing. Cards from page two
    then take the top ranks, so `avg_corrected_position` offsets them by a full page. Rejected runs are
    excluded because they are never stored. `pages` holds the validated pages and is read more than once.
    """
    successful_first_pages = pages.where(f"page = 1 and status = {HTTP_OK}").selectExpr(
        *SEARCH_KEY, "false as shifted"
    )
    return (
        impressions(pages)
        .join(successful_first_pages, list(SEARCH_KEY), "left")
        .fillna({"shifted": True})
        .groupBy("brand")
        .agg(
            expr("count(*) as cards"),
            expr("count_if(shifted) as shifted_cards"),
            expr(f"count_if(shifted and position <= {TOP_TEN}) as false_top_ten"),
            expr("avg(position) as avg_position"),
            expr(
                f"avg(position + if(shifted, {CARDS_PER_PAGE}, 0)) as avg_corrected_position"
            ),
        )
    )


def find_coverage_gaps(positions: DataFrame) -> DataFrame:
    """Find ranges of hours with no stored rows between each city's first and last run."""
    runs = (
        positions.select("city", "created_at")
        .dropna()
        .distinct()
        .withColumn("hour", truncate_to_hour("created_at"))
    )
    with_previous = runs.withColumn(
        "previous", lag("hour").over(Window.partitionBy("city").orderBy("hour"))
    )
    return with_previous.select(
        "city",
        add_hours("previous", 1).alias("first_hour"),
        add_hours("hour", -1).alias("last_hour"),
        (seconds_between("previous", "hour") / SECONDS_PER_HOUR - 1)
        .cast("bigint")
        .alias("hours"),
    ).where("hours >= 1")


def compute_response_delays(responses: DataFrame) -> DataFrame:
    """Return each attempt's end time in Moscow local time and its lag in seconds from the start of its run."""
    attempts = responses.select("response_id", "created_at", "fetched_at").distinct()
    localized = attempts.withColumn("moscow_time", utc_to_moscow("fetched_at"))
    return localized.select(
        "response_id",
        "moscow_time",
        seconds_between("created_at", "moscow_time").alias("lag_s"),
    )
