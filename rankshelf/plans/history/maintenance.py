"""Write operations on the history table. Each is a single commit, so an interrupted write leaves the table unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, struct

from rankshelf.functions.clock import truncate_to_day
from rankshelf.model import IMPRESSION_COLUMNS, RUN_KEY, SLOT_KEY
from rankshelf.operators.repeats import aggregate_duplicates
from rankshelf.operators.stacking import union_by_name
from rankshelf.sources.scratch import materialize
from rankshelf.sources.table import PARTITION_BY_DAY, Table
from rankshelf.sources.warehouse import Warehouse

SLOT_VALUE_COLUMNS = ("brand", "name", "price")
SORT_COLUMNS = ("query", "city", "created_at", "position")


def append_runs(history: Table, impressions: DataFrame, runs: DataFrame) -> DataFrame:
    """Append `impressions` unchanged and return the before, appended and after row counts for each run.

    Every run in `runs` is reported, even if it has no rows.
    """
    before_df = history.read()
    history.append(impressions)
    dfs_by_metric = {
        "rows_before": before_df,
        "rows_appended": impressions,
        "rows_after": history.read(),
    }
    flagged_dfs = [
        df.select(*RUN_KEY, lit(True).alias(metric))
        for metric, df in dfs_by_metric.items()
    ]
    return (
        union_by_name(runs.select(*RUN_KEY), *flagged_dfs)
        .groupBy(*RUN_KEY)
        .agg(*[count(metric).alias(metric) for metric in dfs_by_metric])
    )


def upsert_slots(history: Table, impressions: DataFrame) -> None:
    """Upsert replayed `impressions`, replacing all existing rows with the same slot key.

    Only the partitions of the replayed runs are rewritten. The operation is idempotent.
    """
    history.upsert(materialize(impressions), SLOT_KEY)


def deduplicate_slots(positions: DataFrame) -> DataFrame:
    """Return the most complete row for each slot, with the slot's original row count in `copies`.

    The row with the fewest nulls is kept; ties are broken by brand, name and price ascending, nulls last. The result
    is range-partitioned by day and query, so it can be written by day without repartitioning and compresses well.
    """
    null_count = sum(isnull(column).cast("int") for column in SLOT_VALUE_COLUMNS)
    tie_breakers = [
        sort_key
        for column in SLOT_VALUE_COLUMNS
        for sort_key in (isnull(column), column)
    ]
    candidates_df = positions.where(_slot_not_null_predicate()).select(
        truncate_to_day("created_at").alias("day"),
        *SORT_COLUMNS,
        struct(null_count, *tie_breakers).alias("best"),
        lit(1).cast("long").alias("copies"),
    )
    deduplicated_df = aggregate_duplicates(
        candidates_df,
        {"best": F.min, "copies": F.sum},
        ["day", *SORT_COLUMNS],
        in_ranges=True,
    )
    return deduplicated_df.select("*", "best.*").select(*IMPRESSION_COLUMNS, "copies")


def compact(positions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the output of `deduplicate_slots` partitioned by day and read it back.

    Rows with a null in any slot key column are written to a quarantine table.
    """
    warehouse["quarantined_positions"].overwrite(
        positions.where(f"not ({_slot_not_null_predicate()})")
    )
    compacted_df = deduplicate_slots(positions)
    return warehouse.table(
        "compacted_positions", compacted_df.schema, PARTITION_BY_DAY
    ).overwrite(compacted_df, rebalance=False)


def _slot_not_null_predicate() -> str:
    return " and ".join(f"{column} is not null" for column in SLOT_KEY)
