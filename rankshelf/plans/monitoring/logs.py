"""Audit records and phase timings from the collection workers' log files.

Entries have the format `YYYY-MM-DD HH:MM:SS,mmm LEVEL [Component]: message`. Other lines, such as continuation
lines that quote a message, are counted but not parsed. Each worker writes one file per run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    substring,
    translate,
    when,
)

from rankshelf.functions.clock import truncate_to_minute, seconds_between
from rankshelf.functions.numbers import sum_or_zero
from rankshelf.operators.groups import exact_quantiles
from rankshelf.sources.table import Table
from rankshelf.sources.warehouse import Warehouse

LOG_FILE_KEY = ("worker_id", "file_name")
HEADER_PATTERN = (
    r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} (INFO|WARNING|ERROR) \[[A-Za-z]+\]: "
)
TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS,mmm")
FILE_NAME_PATTERN = r"^(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)\.txt\z"

# Message patterns by event. Each must match the entire message and contain at most one number.
EVENTS = {
    "geo_started": "resolving cities",
    "geo_finished": "cities resolved",
    "fetch_started": "fetching pages",
    "page_failed": r"page failed: status \d+",
    "collected": r"collected \d+ rows",
    "inserted": r"inserted \d+ rows",
    "finished": r"run finished in \d+(\.\d+)? s",
}
PHASES = {
    "geo": ("geo_started", "geo_finished"),
    "fetch": ("fetch_started", "collected"),
    "insert": ("collected", "inserted"),
}


def parse_log_entries(run_logs: DataFrame) -> DataFrame:
    """Parse each line into `logged_at`, `event`, `number` and `error`. All are null for unparseable lines."""
    level = regexp_extract("line", HEADER_PATTERN, 1)
    timestamp = translate(substring("line", 1, TIMESTAMP_LENGTH), ",", ".").try_cast(
        "timestamp_ntz"
    )
    message = col("message")
    event = coalesce(
        *[
            when(message.rlike(rf"^{pattern}\z"), name)
            for name, pattern in EVENTS.items()
        ]
    )
    return (
        run_logs.withColumn("level", level)
        .withColumn("logged_at", when(col("level") != "", timestamp))
        .withColumn(
            "message",
            when(
                col("logged_at").isNotNull(), regexp_replace("line", HEADER_PATTERN, "")
            ),
        )
        .select(
            *LOG_FILE_KEY,
            "line_no",
            "logged_at",
            event.alias("event"),
            regexp_extract(message, r"[\d.]+", 0).alias("number"),
            when(col("level") == "ERROR", message).alias("error"),
        )
    )


def audit_log_files(run_logs: DataFrame) -> DataFrame:
    """Build one audit record per worker and run: row counts, failed pages, duration, first error and outcome."""

    def get_last_number(event: str) -> Column:
        return max_by("number", _when_event(event, "line_no"))

    file_stats = (
        parse_log_entries(run_logs)
        .distinct()
        .groupBy(*LOG_FILE_KEY)
        .agg(
            F.min("logged_at").alias("started_at"),
            get_last_number("collected").try_cast("bigint").alias("rows_collected"),
            sum_or_zero(_when_event("inserted", "number").try_cast("bigint")).alias(
                "rows_inserted"
            ),
            count(_when_event("page_failed", "line_no")).alias("pages_failed"),
            get_last_number("finished").cast("double").alias("duration_s"),
            min_by("error", when(col("error").isNotNull(), col("line_no"))).alias(
                "error"
            ),
            count_if(col("logged_at").isNull()).alias("other_lines"),
        )
    )
    outcome = (
        when(isnotnull("error"), "failed")
        .when(isnull("duration_s"), "unfinished")
        .otherwise("ok")
    )
    return file_stats.select(
        *file_stats.columns[:-1], outcome.alias("outcome"), "other_lines"
    )


def store_log_audit(run_logs: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert one audit record per log file into `run_log_audit`, so the records are retained after the logs expire."""
    records = audit_log_files(run_logs)
    partition_expr = "try_cast(left(file_name, 10) as date)"
    table = warehouse.table("run_log_audit", records.schema, partition_expr)
    table.upsert(records, LOG_FILE_KEY)
    return table


def compute_phase_durations(
    run_logs: DataFrame, stall_threshold_s: float = 60
) -> DataFrame:
    """Compute the median, p95 and maximum duration and the stall count per phase and starting hour of day."""
    events = dict.fromkeys(
        event for boundaries in PHASES.values() for event in boundaries
    )
    first_timestamps = [
        min_by("logged_at", _when_event(event, "line_no")).alias(event)
        for event in events
    ]
    phases = [
        struct(
            lit(phase).alias("phase"),
            hour(start).alias("hour_of_day"),
            seconds_between(start, end).alias("seconds"),
        )
        for phase, (start, end) in PHASES.items()
    ]
    histogram = (
        parse_log_entries(run_logs)
        .groupBy(*LOG_FILE_KEY)
        .agg(*first_timestamps)
        .select(inline(array(*phases)))
        .where("seconds is not null")
        .groupBy("phase", "hour_of_day", "seconds")
        .count()
    )
    duration_stats = exact_quantiles(
        histogram,
        ["phase", "hour_of_day"],
        "seconds",
        {"median_s": 0.5, "p95_s": 0.95},
        F.sum("count").alias("n"),
        F.max("seconds").alias("max_s"),
        sum_or_zero(when(col("seconds") > stall_threshold_s, col("count"))).alias(
            "stalled"
        ),
    )
    return duration_stats.select(
        "phase", "hour_of_day", "n", "median_s", "p95_s", "max_s", "stalled"
    )


def reconcile_loads(log_audit: DataFrame, positions: DataFrame) -> DataFrame:
    """Reconcile each logged run's collected and inserted row counts with the rows stored in the position history."""
    run_timestamp = regexp_replace(
        regexp_substr("file_name", lit(FILE_NAME_PATTERN)),
        FILE_NAME_PATTERN,
        "$1 $2:$3",
    )
    logged_counts = log_audit.groupBy(
        run_timestamp.try_cast("timestamp_ntz").alias("run_minute")
    ).agg(
        count("*").alias("workers"),
        count_if(col("outcome") != "ok").alias("workers_not_ok"),
        sum_or_zero("rows_collected").alias("collected"),
        sum_or_zero("rows_inserted").alias("inserted"),
    )
    run_counts = positions.groupBy("created_at").count()
    stored_counts = run_counts.groupBy(
        truncate_to_minute("created_at").alias("run_minute")
    ).agg(F.sum("count").alias("stored"))
    status = (
        when(expr("stored < collected"), "short")
        .when(expr("stored > collected"), "surplus")
        .when(expr("inserted = collected"), "match")
        .otherwise("misreported")
    )
    joined_counts = (
        logged_counts.dropna(subset="run_minute")
        .join(stored_counts, "run_minute", "left")
        .fillna(0)
    )
    return joined_counts.withColumn("verdict", status)


def _when_event(event: str, column: str) -> Column:
    return when(col("event") == event, col(column))
