"""Extract product cards for all brands and rank them within each search, as input to the market reports.

Response bodies dominate the data volume, so they are parsed before shuffling unless the input splits are
heavily skewed. Only the requested card fields are shuffled, and a single shuffle both selects each page's
latest attempt and groups the pages by search.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    flatten,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from rankshelf.functions import payload
from rankshelf.model import HTTP_OK, PAGE_DEPTH, REQUEST_KEY, SEARCH_KEY
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.operators.picking import latest_per_key
from rankshelf.operators.repeats import reduce_hot_keys
from rankshelf.operators.spreading import repartition_if_skewed

# Approximate attempt count at which a search is a hot key and its superseded attempts are dropped before the shuffle.
HOT_SEARCH_ATTEMPTS = 1000
# Maps each output field to its source JSON key and parser.
CARD_FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "card_id": ("id", payload.json_long),
    "brand": ("brand", payload.json_string),
    "name": ("name", payload.json_string),
    "price": ("sizes", payload.card_price),
    "size_prices": ("sizes", payload.size_prices),
}


def filter_by_depth(responses: DataFrame, depth: int = PAGE_DEPTH) -> DataFrame:
    """Keep only the attempts for pages 1 through `depth`."""
    return responses.where(col("page").between(1, depth))


def parse_attempts(responses: DataFrame, depth: int = PAGE_DEPTH) -> DataFrame:
    """Apply `filter_by_depth` and parse the bodies of HTTP 200 responses into a `parsed` column."""
    parsed_body = when(col("status") == HTTP_OK, payload.parse_body("body"))
    balanced_responses = (
        responses if responses.isStreaming else repartition_if_skewed(responses)
    )
    return filter_by_depth(balanced_responses, depth).withColumn("parsed", parsed_body)


def extract_attempt_cards(
    responses: DataFrame, fields: Sequence[str], depth: int = PAGE_DEPTH
) -> DataFrame:
    """Return one row per attempt with a `cards` array of `page` and `fields` (null for failed or unparseable pages)."""
    field_parsers = {name: CARD_FIELDS[name] for name in fields}
    card_schema = payload.card_schema(
        *dict.fromkeys(key for key, _ in field_parsers.values())
    )
    cards = transform(
        payload.products("parsed", card_schema),
        lambda card: struct(
            "page",
            *[
                parse(card[key]).alias(name)
                for name, (key, parse) in field_parsers.items()
            ]
        ),
    )
    return parse_attempts(responses, depth).select(
        *SEARCH_KEY, "page", "response_id", cards.alias("cards")
    )


def build_search_results(attempts: DataFrame, depth: int = PAGE_DEPTH) -> DataFrame:
    """Aggregate `extract_attempt_cards` output into one row per search, with all its `cards` in rank order.

    Uses the attempt with the highest `response_id` for each page. A failed or unparseable page has
    no cards, so cards on later pages move up in rank.

    Most pages have only one attempt, so rows are repartitioned before aggregating. Otherwise map-side aggregation
    would sort all cards in each input split while removing almost none.
    """
    attempts, _ = reduce_hot_keys(
        attempts,
        SEARCH_KEY,
        lambda hot_key_rows: latest_per_key(hot_key_rows, REQUEST_KEY, "response_id"),
        HOT_SEARCH_ATTEMPTS,
    )
    latest_page_cards = [
        max_by("cards", when(col("page") == page, col("response_id")))
        for page in range(1, depth + 1)
    ]
    searches = attempts.repartition(*SEARCH_KEY).groupBy(*SEARCH_KEY)
    return searches.agg(
        flatten(array_compact(array(*latest_page_cards))).alias("cards")
    )


def explode_cards(results: DataFrame) -> DataFrame:
    """Explode `build_search_results` output, adding each card's 1-based `position` among the cards received."""
    cards = results.select(*SEARCH_KEY, posexplode("cards").alias("index", "card"))
    return cards.select(*SEARCH_KEY, (col("index") + 1).alias("position"), "card.*")


def ranked_cards(
    responses: DataFrame,
    fields: Sequence[str] = ("card_id", "brand", "name", "price"),
    depth: int = PAGE_DEPTH,
) -> DataFrame:
    """Return one row per card with its search key, `position`, `page` and `fields`."""
    return explode_cards(
        build_search_results(extract_attempt_cards(responses, fields, depth), depth)
    )


def mark_tracked(df: DataFrame, brands: DataFrame) -> DataFrame:
    """Add a non-null `tracked` flag that is true when `brand` exactly matches a watchlist entry.

    No broadcast hint is set: Spark broadcasts the watchlist if it is small enough and uses a shuffle join otherwise.
    """
    tracked_brands = aggregate_for_skew_join(
        brands, ["brand"], lit(True).alias("tracked")
    )
    return df.join(tracked_brands, "brand", "left").withColumn(
        "tracked", col("tracked").isNotNull()
    )
