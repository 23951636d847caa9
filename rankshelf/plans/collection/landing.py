"""Land raw responses before parsing so that runs can be resumed, audited and reprocessed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    octet_length,
    pmod,
    posexplode,
    reverse,
    shiftright,
    xxhash64,
)

from rankshelf.functions import payload
from rankshelf.model import LOOKUP_KEY, PAGE_DEPTH, REQUEST_KEY, SCHEMAS
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.ingest.cards import parse_attempts
from rankshelf.sources.runs import Runs
from rankshelf.sources.scratch import materialize
from rankshelf.sources.table import PARTITION_BY_DAY, PARTITION_BY_RUN
from rankshelf.sources.transport import Transport
from rankshelf.sources.warehouse import Warehouse

LANDED_PAGES_SCHEMA = f"{SCHEMAS['search_responses']}, earlier_attempts array<struct<status int, error string, fetched_at timestamp_ntz>>"


def land_lookups(
    requests: DataFrame, runs: Runs, transport: Transport, warehouse: Warehouse
) -> DataFrame:
    """Fetch and append city lookups missing from `geo_responses`, and return all landed responses for `runs`."""
    table = warehouse.table("geo_responses", SCHEMAS["geo_responses"], PARTITION_BY_DAY)
    landed = runs.read(table)
    table.append(
        _to_landing_rows(
            landed,
            transport(requests.join(landed, list(LOOKUP_KEY), "left_anti")),
            LOOKUP_KEY,
            "lookup_id",
        )
    )
    return runs.read(table)


def land_pages(
    requests: DataFrame,
    runs: Runs,
    transport: Transport,
    warehouse: Warehouse,
    slices: int = 1,
) -> DataFrame:
    """Fetch and append pages missing from `search_responses`, and return all landed responses for `runs`.

    Requests are hashed by query into `slices` batches that are fetched and committed sequentially, so an
    interruption loses at most one batch. A retried task resends its requests, but only one attempt is committed.
    """
    table = warehouse.table("search_responses", LANDED_PAGES_SCHEMA, PARTITION_BY_RUN)
    landed = runs.read(table)
    pending = materialize(requests.join(landed, list(REQUEST_KEY), "left_anti"))
    batch_expr = pmod(xxhash64("query"), slices)
    for (batch_id,) in sorted(pending.select(batch_expr).distinct().collect()):
        responses = transport(pending.where(batch_expr == batch_id))
        table.append(
            _to_landing_rows(landed, responses, REQUEST_KEY, "response_id"),
            rebalance=False,
        )
    return runs.read(table)


def build_attempt_log(responses: DataFrame) -> DataFrame:
    """Return one row per request attempt, including attempts that were retried, without response bodies."""
    latest = responses.select(
        *REQUEST_KEY, "response_id", "status", "error", "fetched_at"
    )
    if "earlier_attempts" not in responses.columns:
        return latest
    earlier = responses.select(
        "*", posexplode(reverse("earlier_attempts")).alias("back", "attempt")
    )
    return latest.unionByName(
        earlier.selectExpr(
            *REQUEST_KEY, "response_id - back - 1 as response_id", "attempt.*"
        )
    )


def describe_pages(responses: DataFrame, depth: int = PAGE_DEPTH) -> DataFrame:
    """Summarize each landed response: status, error, body size in bytes and product card count."""
    n_cards = array_size(payload.products("parsed", payload.card_schema()))
    return parse_attempts(responses, depth).select(
        *REQUEST_KEY,
        "status",
        "error",
        octet_length("body").cast("bigint").alias("body_bytes"),
        coalesce(n_cards, lit(0)).alias("n_cards"),
    )


def _to_landing_rows(
    landed: DataFrame, responses: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Assign IDs to `responses` and align them with the schema of `landed`.

    Each request lands once, so its key hash can serve as its ID. The hash is halved so that lower IDs can be
    derived for earlier attempts without overflow.
    """
    with_ids = responses.withColumn(id_col, shiftright(xxhash64(*key_cols), 1))
    return union_by_name(landed.limit(0), with_ids).select(*landed.columns)
