"""Cache parsed pages for reuse across market reports.

Parsing dominates the cost of these reports, so a warehouse can store parsed attempts in an
`unpacked_pages` table, from which each report reads only the card fields it needs. The table is only a cache:
uncached attempts, such as late-arriving pages and retries, are parsed when the report runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col

from rankshelf.operators.periods import Span
from rankshelf.plans.ingest.cards import (
    CARD_FIELDS,
    extract_attempt_cards,
    explode_cards,
    build_search_results,
    filter_by_depth,
)
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.scratch import materialize
from rankshelf.sources.table import PARTITION_BY_RUN
from rankshelf.sources.warehouse import Warehouse

TABLE_NAME = "unpacked_pages"


def unpack_pages(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse the uncached attempts in `responses`, append them to the cache table and return the new rows."""
    cache_table = warehouse.table(
        TABLE_NAME,
        extract_attempt_cards(responses.limit(0), list(CARD_FIELDS)).schema,
        PARTITION_BY_RUN,
    )
    return cache_table.append(
        extract_attempt_cards(
            _find_new_attempts(responses, cache_table.read_touched(responses)),
            list(CARD_FIELDS),
        )
    )


def read_attempts(inputs: Inputs, fields: Sequence[str]) -> DataFrame:
    """Return `extract_attempt_cards` output for all landed pages, reading cached attempts and parsing the rest."""
    cache_table = Warehouse(inputs.spark, inputs.folder)[TABLE_NAME]
    if not cache_table.exists():
        return extract_attempt_cards(inputs.search_responses, fields)
    cached_attempts = cache_table.read()
    projected_cards = arrays_zip(
        *[col("cards")[field].alias(field) for field in ("page", *fields)]
    )
    new_attempts = extract_attempt_cards(
        _find_new_attempts(inputs.search_responses, cached_attempts), fields
    )
    return cached_attempts.withColumn("cards", projected_cards).unionByName(
        new_attempts
    )


def read_results(inputs: Inputs, fields: Sequence[str]) -> DataFrame:
    """Return `build_search_results` output for all landed pages."""
    return build_search_results(read_attempts(inputs, fields))


def read_cards(inputs: Inputs, fields: Sequence[str]) -> DataFrame:
    """Explode `read_results` output into one row per ranked card."""
    return explode_cards(read_results(inputs, fields))


def _find_new_attempts(responses: DataFrame, cached_attempts: DataFrame) -> DataFrame:
    """Return uncached attempts. Anti-joins on ID first so bodies are read only for the affected runs' time range."""
    missing_keys = (
        filter_by_depth(responses)
        .select("response_id", "created_at")
        .join(cached_attempts, "response_id", "left_anti")
    )
    missing_keys = materialize(missing_keys.distinct())
    return responses.where(col("created_at").between(*Span.of(missing_keys))).join(
        missing_keys, "response_id", "left_semi"
    )
