"""Timestamp indexing and cumulative event counts, partitioned by day to avoid a single-task sort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, row_number

from rankshelf.functions.clock import truncate_to_day
from rankshelf.operators.stacking import union_by_name
from rankshelf.session import create_local_df
from rankshelf.sources.scratch import materialize

MICROS_PER_DAY = 86_400_000_000
MAX_BROADCAST_TIMESTAMPS = 500_000


def index_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null timestamps in `column`, each with its 1-based index (`tick`) and the `last_tick`.

    Timestamps are numbered within each day, in parallel, then offset by the number of timestamps on earlier days.
    Only one count per day is collected, so nothing is sorted in a single task. Unless the result is too large,
    it gets a broadcast hint so that it can be joined without a shuffle.
    """
    timestamps = materialize(df.select(column).dropna().distinct()).withColumn(
        "day", truncate_to_day(column)
    )
    daily_counts = dict(sorted(timestamps.groupBy("day").count().collect()))
    *prior_counts, total = accumulate(daily_counts.values(), initial=0)
    offsets = create_local_df(
        df.sparkSession,
        list(zip(daily_counts, prior_counts)),
        "day date, earlier bigint",
    )
    index = col("earlier") + row_number().over(
        Window.partitionBy("day").orderBy(column)
    )
    indexed = timestamps.join(offsets, "day").select(
        column, index.alias("tick"), lit(total).alias("last_tick")
    )
    return broadcast(indexed) if total <= MAX_BROADCAST_TIMESTAMPS else indexed


def count_prior_events(events: DataFrame, probes: DataFrame, key_col: str) -> DataFrame:
    """Add an `earlier` column to `probes` that counts the strictly earlier `events` with the same `key_col`.

    Both inputs have a `moment` column in microseconds. Running totals are computed within each day and then across
    days, so a hot key is partitioned by day. `probes` is read twice.
    """
    counts = union_by_name(
        events.selectExpr(key_col, "moment", "1 as events"),
        probes.selectExpr(key_col, "moment", "0 as events"),
    )
    counts = counts.groupBy(key_col, "moment").agg(F.sum("events").alias("events"))
    counts = materialize(counts.withColumn("day", expr(f"moment div {MICROS_PER_DAY}")))
    daily_counts = counts.groupBy(key_col, "day").agg(F.sum("events").alias("events"))

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("events").over(
            Window.partitionBy(key_col, *partition_cols).orderBy(order_col)
        ) - col("events")

    daily_counts = daily_counts.select(
        key_col, "day", sum_preceding("day").alias("on_earlier_days")
    )
    prior_count = (col("on_earlier_days") + sum_preceding("moment", "day")).alias(
        "earlier"
    )
    return probes.join(
        counts.join(daily_counts, [key_col, "day"]).select(
            key_col, "moment", prior_count
        ),
        [key_col, "moment"],
    )
