"""Alerts for placements that drop out of the top ten, computed from a stream of impressions.

A late row can add, change or retract alerts, but only for its own placement and from its own day onward. Each
micro-batch therefore recomputes only its placements, each from its earliest day in the batch (normally
today), and writes only the days that changed. Partitioning by day and phrase bucket leaves unaffected
partitions untouched. State is stored in two tables:

- `rank_trail` has one row per placement and day, with its chronological observations in `sightings` and
  the last observation before that day in `lead_in`;
- `rank_trail_ends` has each placement's latest observation, for placements that reappear after a long gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rankshelf.functions.clock import truncate_to_day
from rankshelf.model import PLACEMENT_KEY, TOP_TEN
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.ranking.placements import sightings
from rankshelf.sources.table import PARTITION_BY_DAY, Table
from rankshelf.sources.warehouse import Warehouse
from rankshelf.streaming.plumbing import cached, for_each_batch, phrase_bucket_expr

PLACEMENT_DAY_KEY = (*PLACEMENT_KEY, "day")
# Spark sorts on an eight-byte key prefix and falls back to a slow full-row comparison on ties. With the brand
# first, nearly every prefix would tie, so aggregations, windows and joins lead with the placement's hash.
HASHED_PLACEMENT_KEY = ("hash", *PLACEMENT_KEY)
HASHED_PLACEMENT_DAY_KEY = (*HASHED_PLACEMENT_KEY, "day")


def start_rank_drop_alerts(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `rank_drop_alerts`: observations outside the top ten whose previous observation was inside it."""
    trail_template = _aggregate_by_day(positions).select(
        *PLACEMENT_DAY_KEY, "sightings", col("last").alias("lead_in")
    )
    bucket = phrase_bucket_expr(warehouse.spark)
    daily_bucket = phrase_bucket_expr(warehouse.spark, daily=True)
    trail_table = warehouse.table(
        "rank_trail", trail_template.schema, f"day || '_' || {daily_bucket}"
    )
    latest_table = warehouse.table(
        "rank_trail_ends",
        trail_template.selectExpr(*PLACEMENT_KEY, "lead_in as last").schema,
        bucket,
    )
    alerts_table = warehouse.table(
        "rank_drop_alerts",
        _detect_rank_drops(trail_template).schema,
        f"{PARTITION_BY_DAY} || '_' || {daily_bucket}",
    )

    def write_changes(changed_df: DataFrame) -> None:
        def replace_alerts(existing_df: DataFrame) -> DataFrame:
            unchanged_df = _exclude_placement_days(
                existing_df.withColumn("day", truncate_to_day("created_at")), changed_df
            )
            return unchanged_df.drop("day").unionByName(_detect_rank_drops(changed_df))

        # Write the alerts first: if `rank_trail` were already updated, a retried batch would detect no changes.
        alerts_table.rewrite(
            changed_df.withColumn("created_at", col("day").cast("timestamp_ntz")),
            replace_alerts,
        )
        trail_table.rewrite(
            changed_df,
            lambda existing_df: _exclude_placement_days(
                existing_df, changed_df
            ).unionByName(changed_df),
        )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(_aggregate_by_day(batch_df)) as incoming_df, cached(
            _compute_placement_bounds(
                incoming_df, latest_table.read_touched(incoming_df)
            )
        ) as bounds_df:
            with cached(
                _find_changed_days(incoming_df, trail_table, bounds_df)
            ) as changed_df:
                write_changes(changed_df)
            latest_table.rewrite(
                bounds_df, lambda _: bounds_df.select(*PLACEMENT_KEY, "last")
            )

    return for_each_batch(
        positions, process_batch, warehouse.checkpoint("rank_drop_alerts"), every
    )


def _aggregate_by_day(positions: DataFrame) -> DataFrame:
    """Collect `sightings` and the `last` one per placement and day. Duplicates use no extra memory."""
    observations = sightings(positions).withColumn("day", truncate_to_day("created_at"))
    return (
        observations.groupBy(xxhash64(*PLACEMENT_DAY_KEY), *PLACEMENT_DAY_KEY)
        .agg(
            sort_array(collect_set(struct("created_at", "position"))).alias("sightings")
        )
        .select(*PLACEMENT_DAY_KEY, _deduplicate_by_run("sightings").alias("sightings"))
        .withColumn("last", element_at("sightings", -1))
    )


def _compute_placement_bounds(
    incoming_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Return each placement's incoming `first_day`, if any, and its latest observation before and after the batch."""
    combined_df = union_by_name(
        incoming_df.drop("sightings"), latest_df.withColumn("stored_last", col("last"))
    )
    return (
        _with_placement_hash(combined_df)
        .groupBy(*HASHED_PLACEMENT_KEY)
        .agg(
            F.min("day").alias("first_day"),
            any_value("stored_last", True).alias("stored_last"),
            expr(
                "max_by(last, struct(last.created_at, -bigint(last.position))) as last"
            ),
        )
        .drop("hash")
    )


def _find_changed_days(
    incoming_df: DataFrame, trail_table: Table, bounds_df: DataFrame
) -> DataFrame:
    """Return the `rank_trail` rows that `incoming_df` inserts or updates, using one shuffle and one sort."""
    known_placements = bounds_df.where(
        "first_day is not null and stored_last is not null"
    )
    last_day = truncate_to_day("stored_last.created_at")
    affected_days = known_placements.where(last_day >= col("first_day")).select(
        "query", explode(sequence("first_day", last_day)).alias("day")
    )
    # A placement's latest observation is the `lead_in` for any later day. Add it as a null-day sentinel row, sorted last.
    existing_df = union_by_name(
        trail_table.read_touched(affected_days),
        known_placements.selectExpr(*PLACEMENT_KEY, "stored_last as lead_in"),
    )
    combined_df = union_by_name(
        incoming_df.withColumn("is_stored", lit(False)),
        existing_df.withColumn("is_stored", lit(True)),
    )

    placement_window = Window.partitionBy(*HASHED_PLACEMENT_KEY).orderBy(
        asc_nulls_last("day"), "is_stored"
    )
    window_columns = {
        "added": when(
            lag("day").over(placement_window) == col("day"),
            lag("sightings").over(placement_window),
        ),
        "next_day": lead("day").over(placement_window),
        "is_earlier": F.min("is_stored").over(placement_window),
    }
    merged_df = (
        _with_placement_hash(combined_df)
        .withColumns(window_columns)
        .where("not is_earlier and (is_stored or not day <=> next_day)")
        .withColumn("merged", sort_array(concat("sightings", "added")))
        .withColumn("merged", coalesce(_deduplicate_by_run("merged"), "sightings"))
    )
    # The first remaining day inherits the earliest stored `lead_in`. Wrap it in a struct so that min() does not skip nulls.
    unbounded_window = placement_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_lead_in = F.min(when(col("is_stored"), struct("lead_in"))).over(
        unbounded_window
    )["lead_in"]
    return (
        merged_df.withColumn(
            "before",
            coalesce(
                lag(element_at("merged", -1)).over(placement_window), earliest_lead_in
            ),
        )
        .where(
            "day is not null and not (is_stored and merged = sightings and before <=> lead_in)"
        )
        .selectExpr(*PLACEMENT_DAY_KEY, "merged as sightings", "before as lead_in")
    )


def _deduplicate_by_run(sorted_column: str) -> Column:
    return expr(
        f"filter({sorted_column}, (seen, i) -> i = 0 or seen.created_at != {sorted_column}[i - 1].created_at)"
    )


def _with_placement_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("hash", xxhash64(*PLACEMENT_KEY))


def _exclude_placement_days(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return (
        _with_placement_hash(df)
        .join(
            _with_placement_hash(excluded_df),
            list(HASHED_PLACEMENT_DAY_KEY),
            "left_anti",
        )
        .drop("hash")
    )


def _detect_rank_drops(daily_df: DataFrame) -> DataFrame:
    observations = daily_df.select("*", posexplode("sightings").alias("index", "seen"))
    return (
        observations.withColumn(
            "before", expr("if(index = 0, lead_in, sightings[index - 1])")
        )
        .where(f"seen.position > {TOP_TEN} and before.position <= {TOP_TEN}")
        .selectExpr(
            *PLACEMENT_KEY,
            "seen.*",
            "before.created_at as previous_run",
            "before.position as previous_position",
        )
    )
