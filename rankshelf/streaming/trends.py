"""Running aggregates that upsert only the rows that changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, expr, lit, sequence, window
from pyspark.sql.streaming import StreamingQuery

from rankshelf.functions.clock import (
    SECONDS_PER_HOUR,
    add_hours,
    truncate_to_hour,
    seconds_between,
)
from rankshelf.functions.numbers import round_to_int
from rankshelf.model import HTTP_OK, HTTP_THROTTLED
from rankshelf.sources.warehouse import Warehouse
from rankshelf.streaming.plumbing import for_each_batch, make_upsert_handler


def start_hourly_trends(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_trends`: impressions and rounded mean price per hour. The state is one row per hour."""
    hourly_df = (
        positions.where("created_at is not null")
        .groupBy(truncate_to_hour("created_at").alias("hour"))
        .agg(
            count("*").alias("impressions"),
            round_to_int(avg("price")).alias("avg_price"),
        )
    )
    table = warehouse.table("hourly_trends", hourly_df.schema)
    return for_each_batch(
        hourly_df,
        make_upsert_handler(table, ["hour"]),
        warehouse.checkpoint("hourly_trends"),
        every,
    )


def start_failure_rates(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    period: str = "30 minutes",
    slide: str = "10 minutes",
) -> StreamingQuery:
    """Maintain `fetch_failure_rates`: attempts, failures and throttling per city and sliding window, in UTC.

    Each attempt is counted once, even with duplicate or late delivery. Duplicates share a `fetched_at`, so they
    are deduplicated against `fetch_attempts`, which is partitioned by hour, and the stream itself is stateless.
    A micro-batch reads only the hourly partitions covering its windows and recomputes those windows.
    """
    attempts = responses.select("response_id", "city", "status", "fetched_at")

    def assign_windows(df: DataFrame) -> DataFrame:
        return df.select("*", window("fetched_at", period, slide))

    attempts_table = warehouse.table(
        "fetch_attempts", attempts.schema, partition_by="left(string(fetched_at), 13)"
    )
    rates_table = warehouse.table(
        "fetch_failure_rates",
        _aggregate_attempt_rates(assign_windows(attempts)).schema,
        "date(period_start)",
    )

    def process_batch(batch_df: DataFrame) -> None:
        attempts_table.append(
            batch_df.distinct().join(
                attempts_table.read_touched(batch_df), "response_id", "left_anti"
            )
        )
        affected_windows = assign_windows(batch_df).select("city", "window").distinct()
        span_hours = (
            seconds_between(truncate_to_hour("window.start"), "window.end")
            / SECONDS_PER_HOUR
        ).cast("int")
        hour_offsets = affected_windows.withColumn(
            "later", explode(sequence(lit(0), span_hours))
        )
        candidate_attempts = attempts_table.read_touched(
            hour_offsets.select(
                add_hours("window.start", col("later")).alias("fetched_at")
            )
        )
        updated_rates = _aggregate_attempt_rates(
            assign_windows(candidate_attempts).join(
                affected_windows, ["city", "window"], "left_semi"
            )
        )
        make_upsert_handler(rates_table, ["city", "period_start"])(updated_rates)

    return for_each_batch(
        attempts, process_batch, warehouse.checkpoint("fetch_failure_rates"), every
    )


def _aggregate_attempt_rates(attempts: DataFrame) -> DataFrame:
    return (
        attempts.groupBy("city", col("window.start").alias("period_start"))
        .agg(
            count("*").alias("attempts"),
            expr(f"count_if(not status <=> {HTTP_OK}) as failed"),
            expr(f"count_if(status = {HTTP_THROTTLED}) as throttled"),
        )
        .withColumn("failure_rate", col("failed") / col("attempts"))
    )
