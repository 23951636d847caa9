"""Brand reach (distinct placements), estimated from one HyperLogLog sketch per brand and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from rankshelf.functions.clock import truncate_to_day, truncate_to_week
from rankshelf.model import PLACEMENT_KEY
from rankshelf.sources.table import Table
from rankshelf.sources.warehouse import Warehouse

# 2**14 registers: 16 KB at most per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def merge_into_daily_reach(
    impressions: DataFrame, load_id: str, warehouse: Warehouse
) -> Table:
    """Merge a batch of impressions into the `daily_reach` table. Idempotent per `load_id`."""
    updates = (
        impressions.dropna(subset=[*PLACEMENT_KEY, "created_at"])
        .groupBy("brand", truncate_to_day("created_at").alias("day"))
        .agg(
            count("*").alias("impressions"),
            hll_sketch_agg(xxhash64("name", "query", "city"), REGISTER_BITS).alias(
                "sketch"
            ),
        )
    )

    def merge_updates(existing: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy("brand", "day")
        return grouped.agg(
            F.sum("impressions").alias("impressions"),
            hll_union_agg("sketch").alias("sketch"),
        )

    table = warehouse.table("daily_reach", updates.schema, partition_by="day")
    table.rewrite(updates, merge_updates, load_id)
    return table


def estimate_brand_reach(daily_reach: DataFrame) -> DataFrame:
    """Return impressions and estimated distinct placements per brand and week. All-time totals have a null week."""
    return (
        daily_reach.withColumn("week", truncate_to_week("day"))
        .groupingSets([["brand", "week"], ["brand"]], "brand", "week")
        .agg(
            F.sum("impressions").alias("impressions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("placements"),
        )
    )
