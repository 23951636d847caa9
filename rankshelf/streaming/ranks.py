"""Track each placement's latest rank and price from a stream of impressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from rankshelf.functions.clock import epoch_micros
from rankshelf.model import PLACEMENT_KEY
from rankshelf.plans.ranking.placements import sightings
from rankshelf.sources.warehouse import Warehouse
from rankshelf.streaming.plumbing import (
    for_each_batch,
    phrase_bucket_expr,
    make_upsert_handler,
)

# Subtracting any 32-bit integer from this gives a positive number of at most ten digits.
INT_UPPER_BOUND = 1 << 31
PACKING_BASE = 10**10


def start_latest_positions(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `latest_positions`: when each placement was first and last seen, and its latest rank and price.

    Ties on the latest timestamp are broken by lowest position, then lowest price (nulls last). The state is one
    row per placement. A micro-batch emits only the placements it contains and rewrites only their phrase buckets.
    """
    max_sort_key = F.max(_packed_sort_key()).alias("best")
    latest_df = (
        sightings(positions)
        .groupBy(*PLACEMENT_KEY)
        .agg(
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            max_sort_key,
        )
        .selectExpr(
            *PLACEMENT_KEY,
            "first_seen",
            "last_seen",
            f"int({INT_UPPER_BOUND} - pmod(best, {PACKING_BASE**2}BD) div {PACKING_BASE}) as position",
            f"int({INT_UPPER_BOUND} - nullif(pmod(best, {PACKING_BASE}), 0)) as price",
        )
    )
    table = warehouse.table(
        "latest_positions", latest_df.schema, phrase_bucket_expr(warehouse.spark)
    )
    return for_each_batch(
        latest_df,
        make_upsert_handler(table, PLACEMENT_KEY),
        warehouse.checkpoint("latest_positions"),
        every,
    )


def _packed_sort_key() -> Column:
    """Pack a row's timestamp, position and price into one decimal that is largest for the row to keep.

    Spark computes a numeric max with one entry per placement, whereas a max over structs would sort all rows.
    """
    time_component = epoch_micros("created_at") * expr(f"{PACKING_BASE**2}BD")
    return time_component + expr(
        f"({INT_UPPER_BOUND} - position) * {PACKING_BASE}BD + coalesce({INT_UPPER_BOUND} - price, 0)"
    )
