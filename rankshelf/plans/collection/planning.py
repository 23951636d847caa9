"""Plan a run's requests: one lookup per city, then one search per resolved city, query and page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from rankshelf.functions import payload, urls
from rankshelf.model import HTTP_OK, LOOKUP_KEY, PAGE_DEPTH, REQUEST_KEY
from rankshelf.operators.grid import sharded_cross_join
from rankshelf.operators.picking import latest_per_key
from rankshelf.sources.runs import Runs


def geocode_cities(runs: Runs, cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per run and watched city, with gazetteer coordinates where available."""
    return runs.repeat(cities.select("city").distinct().join(gazetteer, "city", "left"))


def build_lookup_requests(
    geocoded_cities: DataFrame, base_url: str = urls.GEO_URL
) -> DataFrame:
    """Build a search parameter lookup request for each city that has coordinates."""
    url = urls.geo_url(base_url, "latitude", "longitude", "city")
    return geocoded_cities.where("latitude is not null").select(
        *LOOKUP_KEY, url.alias("url")
    )


def resolve_cities(geocoded_cities: DataFrame, geo_responses: DataFrame) -> DataFrame:
    """Add each city's search parameters (`xinfo`) from its latest lookup, with any skip reason in `outcome`."""
    latest_responses = (
        latest_per_key(geo_responses, LOOKUP_KEY, "lookup_id")
        .withColumn("parsed", payload.parse_body("body"))
        .withColumn(
            "xinfo", payload.json_string(payload.extract_body_value("parsed", ".xinfo"))
        )
    )
    outcome = (
        when(col("latitude").isNull(), "unknown_city")
        .when(col("status").isNull(), "no_answer")
        .when(col("status") != HTTP_OK, "bad_status")
        .when(col("xinfo") != "", "resolved")
        .otherwise("no_xinfo")
    )
    xinfo = when(outcome == "resolved", col("xinfo"))
    return geocoded_cities.join(latest_responses, list(LOOKUP_KEY), "left").select(
        *LOOKUP_KEY,
        "latitude",
        "longitude",
        xinfo.alias("xinfo"),
        outcome.alias("outcome")
    )


def build_search_requests(
    city_params: DataFrame,
    queries: DataFrame,
    base_url: str = urls.SEARCH_URL,
    depth: int = PAGE_DEPTH,
    escape_phrases: bool = False,
) -> DataFrame:
    """Build one request with its `url` per run, resolved city, distinct query and page.

    By default, queries are sent unescaped with spaces removed, so ranks stay comparable with history
    collected that way. Set `escape_phrases` to percent-encode the original query instead.
    """
    resolved = city_params.where("outcome = 'resolved'").select(*LOOKUP_KEY, "xinfo")
    searches = sharded_cross_join(
        queries.select("query").distinct(), resolved, shard_by="query"
    )
    pages = searches.withColumn("page", explode(sequence(lit(1), lit(depth), lit(1))))
    query_col = urls.percent_encode("query") if escape_phrases else "query"
    return pages.select(
        *REQUEST_KEY, urls.search_url(base_url, "page", query_col, "xinfo").alias("url")
    )
