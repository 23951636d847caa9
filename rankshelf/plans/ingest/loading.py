"""Write validated runs to the warehouse's history, rejection, audit and quarantine tables.

Each step replaces any earlier output for the same runs, so jobs can be safely rerun or resumed.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from rankshelf.functions.clock import seconds_between, utc_to_moscow
from rankshelf.functions.numbers import sum_or_zero
from rankshelf.model import HTTP_OK, PAGE_DEPTH
from rankshelf.operators.stacking import union_by_name
from rankshelf.plans.ingest import screening
from rankshelf.session import run_concurrently
from rankshelf.sources.runs import Runs
from rankshelf.sources.scratch import materialize
from rankshelf.sources.table import PARTITION_BY_DAY, Table
from rankshelf.sources.warehouse import Warehouse

AUDIT_SCHEMA = (
    "created_at timestamp_ntz, pages bigint, pages_failed bigint, rows_collected bigint, rows_inserted bigint, "
    "duration_s double, outcome string, error string"
)


def store_runs(pages: DataFrame, runs: Runs, warehouse: Warehouse) -> DataFrame:
    """Write each accepted run in full and record rejected runs. `pages` must contain all validated pages for `runs`.

    Returns the impressions read back from the files that this load added to the history.
    """

    def store_accepted() -> DataFrame:
        history = warehouse.history()
        impressions = screening.impressions(pages)
        return (
            history.append(impressions)
            if runs.read(history).isEmpty()
            else runs.replace(history, impressions)
        )

    def store_rejected() -> DataFrame:
        rejections = screening.rejected_runs(pages)
        return runs.replace(
            warehouse.table("rejected_runs", rejections.schema, PARTITION_BY_DAY),
            rejections,
        )

    stored_impressions, _ = run_concurrently(
        warehouse.spark, [store_accepted, store_rejected]
    )
    return stored_impressions


def load_runs(
    responses: DataFrame,
    brands: DataFrame,
    warehouse: Warehouse,
    runs: Runs | None = None,
    depth: int = PAGE_DEPTH,
) -> DataFrame:
    """Validate and store `runs` (default: all runs in `responses`), then write and return an audit record for each."""
    runs = runs or Runs.found_in(responses)
    responses = runs.keep(responses)
    pages = materialize(screening.validate_pages(responses, brands, depth))
    audit_records = build_audit_records(
        runs.stamps, responses, pages, store_runs(pages, runs, warehouse)
    )
    return runs.replace(get_audit_table(warehouse), audit_records)


@contextmanager
def auditing_failure(runs: Runs, *tables: Table) -> Iterator[None]:
    """On exception, record `runs` as 'failed' in `tables` with the error and elapsed time, then re-raise."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}".splitlines()[0]
        failure_fields = {
            "duration_s": time.monotonic() - start_time,
            "outcome": "failed",
            "error": error,
        }
        audit_records = runs.stamps.withColumns(
            {column: lit(value) for column, value in failure_fields.items()}
        )
        for table in tables:
            runs.replace(table, union_by_name(table.read().limit(0), audit_records))
        raise


def build_audit_records(
    runs: DataFrame,
    responses: DataFrame,
    pages: DataFrame,
    stored_impressions: DataFrame,
) -> DataFrame:
    """Return each run's page and failure counts, rows collected and inserted, time to last response, and outcome."""
    audit_inputs = union_by_name(
        runs,
        responses.select("created_at", "fetched_at"),
        pages.selectExpr(
            "created_at", "response_id", "status", "reason", "size(hits) as hits"
        ),
        stored_impressions.selectExpr("created_at", "true as inserted"),
    )
    totals = audit_inputs.groupBy("created_at").agg(
        count("response_id").alias("pages"),
        count_if(col("status") != HTTP_OK).alias("pages_failed"),
        sum_or_zero("hits").alias("hits"),
        count("inserted").alias("rows_inserted"),
        F.max("fetched_at").alias("last_answer"),
        screening.earliest_fault("reason").alias("error"),
    )
    is_rejected = col("error").isNotNull()
    return totals.select(
        "created_at",
        "pages",
        "pages_failed",
        when(is_rejected, 0).otherwise(col("hits")).alias("rows_collected"),
        "rows_inserted",
        seconds_between("created_at", utc_to_moscow("last_answer")).alias("duration_s"),
        when(is_rejected, "rejected")
        .when(col("hits") == 0, "empty")
        .otherwise("loaded")
        .alias("outcome"),
        "error",
    )


def quarantine_pages(
    responses: DataFrame, brands: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine the invalid pages in `responses` with their failure reason and raw body, and read them back."""
    invalid_pages = materialize(
        screening.get_invalid_pages(screening.validate_pages(responses, brands))
    )
    bodies = (
        responses.join(invalid_pages, "response_id", "left_semi")
        .select("response_id", "body", "error")
        .distinct()
    )
    quarantine_records = invalid_pages.join(bodies, "response_id").select(
        *invalid_pages.columns, "body", "error"
    )
    return Runs.found_in(responses).replace(
        warehouse.table(
            "quarantined_pages", quarantine_records.schema, PARTITION_BY_DAY
        ),
        quarantine_records,
    )


def extract_accepted_impressions(responses: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the impressions of the accepted runs in `responses` without writing to the warehouse."""
    return screening.impressions(
        materialize(screening.validate_pages(responses, brands))
    )


def get_audit_table(warehouse: Warehouse) -> Table:
    """Return the `run_audit` table, creating it if it does not exist."""
    return warehouse.table("run_audit", AUDIT_SCHEMA, PARTITION_BY_DAY)
