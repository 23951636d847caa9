"""Validate raw pages and extract the product cards of tracked brands.

A single invalid page rejects the entire run, because an incomplete run would look like a drop in visibility
on the dashboard. A non-200 status is treated as an empty page rather than a validation failure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from rankshelf.functions import ColumnOrName, payload
from rankshelf.functions.numbers import sum_or_zero
from rankshelf.model import (
    HTTP_OK,
    IMPRESSION_COLUMNS,
    PAGE_DEPTH,
    REQUEST_KEY,
    SEARCH_KEY,
)
from rankshelf.operators.picking import latest_per_key
from rankshelf.plans.ingest.cards import mark_tracked, parse_attempts
from rankshelf.sources.runs import Runs

ATTEMPT_COLUMNS = (*REQUEST_KEY, "response_id", "status", "n_cards")


def validate_pages(
    responses: DataFrame, brands: DataFrame, depth: int = PAGE_DEPTH
) -> DataFrame:
    """Validate all attempts and return the latest one per request."""
    return latest_per_key(
        validate_attempts(responses, brands, depth), REQUEST_KEY, "response_id"
    )


def validate_attempts(
    responses: DataFrame, brands: DataFrame, depth: int = PAGE_DEPTH
) -> DataFrame:
    """Return one validation result per request attempt.

    Each row has `response_id`, `status`, `n_cards` (all brands), the failure `reason` (null if valid),
    and `hits`: the tracked cards with their `index` on the page. Untracked cards are dropped before
    the first shuffle, so only a few percent of the input is shuffled.
    """
    cards = mark_tracked(_explode_attempt_cards(responses, depth), brands)
    relevant_cards = cards.where("tracked or card.brand is null or index = 0")
    priced_cards = relevant_cards.withColumn(
        "price", payload.card_price(col("card.sizes"))
    )

    failure_conditions = _fault_conditions()
    first_failure_index = least(
        *[
            when(condition, index)
            for index, condition in enumerate(failure_conditions.values())
        ]
    )
    hit = struct(
        "index", payload.json_string(col("card.name")).alias("name"), "brand", "price"
    )
    return priced_cards.groupBy(*ATTEMPT_COLUMNS).agg(
        get(lit(list(failure_conditions)), F.min(first_failure_index)).alias("reason"),
        # Use a set to deduplicate cards when the same attempt is delivered more than once.
        collect_set(when(col("tracked"), hit)).alias("hits"),
    )


def get_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation and cause their run to be rejected."""
    return pages.where("reason is not null").select(
        *REQUEST_KEY, "response_id", "reason"
    )


def earliest_fault(column: ColumnOrName) -> Column:
    """Build an aggregate that returns `column` for the invalid page with the lowest `response_id`, or null if none."""
    return min_by(column, when(col("reason").isNotNull(), col("response_id")))


def rejected_runs(pages: DataFrame) -> DataFrame:
    """Return each rejected run with its earliest failure and the number of tracked cards lost from its valid pages."""
    run_summaries = pages.groupBy("created_at").agg(
        earliest_fault(struct("reason", "response_id", "city", "query", "page")).alias(
            "fault"
        ),
        count("reason").alias("faulty_pages"),
        sum_or_zero(when(col("reason").isNull(), size("hits"))).alias(
            "impressions_lost"
        ),
    )
    return run_summaries.where("faulty_pages > 0").select(
        "created_at", "fault.*", "faulty_pages", "impressions_lost"
    )


def impressions(pages: DataFrame) -> DataFrame:
    """Return history rows for runs with no invalid pages. `pages` is read twice.

    Positions account for all preceding cards received in the search, regardless of brand.
    """
    rejected = Runs(get_invalid_pages(pages).select("created_at").distinct())
    preceding_pages_window = (
        Window.partitionBy(*SEARCH_KEY)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rejected.drop(pages)
        .withColumn(
            "cards_before",
            coalesce(F.sum("n_cards").over(preceding_pages_window), lit(0)),
        )
        .select(*SEARCH_KEY, "cards_before", inline("hits"))
        .withColumn("position", expr("cast(cards_before + index + 1 as int)"))
        .select(*IMPRESSION_COLUMNS)
    )


def _explode_attempt_cards(responses: DataFrame, depth: int) -> DataFrame:
    """Explode attempts into one row per card. An attempt with no cards yields one row with a null `index`."""
    card_schema = payload.card_schema("brand", "name", "sizes")
    attempts = parse_attempts(responses, depth).withColumn(
        "cards", payload.products("parsed", card_schema)
    )
    is_readable = col("cards").isNotNull() | payload.is_missing_products_key("parsed")
    return (
        attempts.withColumns(
            {"n_cards": coalesce(array_size("cards"), lit(0)), "readable": is_readable}
        )
        .select(
            *ATTEMPT_COLUMNS,
            "readable",
            posexplode_outer("cards").alias("index", "card"),
        )
        .withColumn("brand", payload.json_string(col("card.brand")))
    )


def _fault_conditions() -> dict[str, Column]:
    """Map each rejection reason to its predicate on a card row. The first match is reported."""
    return {
        "transport_error": expr("status is null"),
        "invalid_body": expr(f"status = {HTTP_OK} and not readable"),
        "missing_brand": expr("index is not null and card.brand is null"),
        "missing_name": expr("tracked and card.name is null"),
        "missing_price": expr("tracked and price is null"),
    }
