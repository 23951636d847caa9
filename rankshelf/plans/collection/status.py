"""Final status of each collection run. `run_audit` covers a run's pages; this also covers the upstream steps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    format_string,
    isnull,
    lit,
    nullif,
    sort_array,
    when,
)

from rankshelf.functions.numbers import sum_or_zero
from rankshelf.model import LOOKUP_KEY
from rankshelf.operators.stacking import union_by_name
from rankshelf.sources.runs import Runs
from rankshelf.sources.table import PARTITION_BY_DAY, Table
from rankshelf.sources.warehouse import Warehouse

STATUS_SCHEMA = (
    "created_at timestamp_ntz, cities bigint, resolved bigint, lookups_failed bigint, requests bigint, "
    "faulty_pages bigint, rows_stored bigint, outcome string, error string, duration_s double, "
    "warnings array<string>"
)
FAILED_LOOKUPS = ("no_answer", "bad_status")


def get_status_table(warehouse: Warehouse) -> Table:
    """Return the `run_status` table, creating it if it does not exist."""
    return warehouse.table("run_status", STATUS_SCHEMA, PARTITION_BY_DAY)


def record_status(runs: Runs, warehouse: Warehouse, duration_s: float) -> DataFrame:
    """Write one status record per completed run and return the stored records.

    `outcome` is the first match among 'rejected' (an invalid page), 'outage' (lookups failed and no city
    resolved), 'partial' (some lookups failed), 'empty' and 'loaded'. `error` lists the page rejection reason and
    every failed lookup with its status. Cities skipped for other reasons are listed in `warnings`.
    """
    lookups = runs.read(warehouse["geo_responses"]).select(
        *LOOKUP_KEY, "status", "error"
    )
    lookup_failed = col("outcome").isin(*FAILED_LOOKUPS)
    failure_reason = expr("coalesce('status ' || status, error, 'no answer')")
    skip_message = format_string("skipped %s: %s", "city", "outcome")
    cities = runs.read(warehouse["city_params"]).join(lookups, list(LOOKUP_KEY), "left")
    run_details = union_by_name(
        runs.read(warehouse["run_audit"]).select(
            "created_at", "pages", "rows_inserted"
        ),
        runs.read(warehouse["rejected_runs"]).select(
            "created_at", "faulty_pages", "reason"
        ),
        cities.select(
            *LOOKUP_KEY,
            "xinfo",
            when(
                lookup_failed,
                format_string("lookup of %s failed: %s", "city", failure_reason),
            ).alias("failure"),
            when(~lookup_failed & isnull("xinfo"), skip_message).alias("warning"),
        ),
    )
    errors = concat_ws(
        "; ",
        expr("'faulty page: ' || max(reason)"),
        sort_array(collect_list("failure")),
    )
    records = run_details.groupBy("created_at").agg(
        count("city").alias("cities"),
        count("xinfo").alias("resolved"),
        count("failure").alias("lookups_failed"),
        sum_or_zero("pages").alias("requests"),
        sum_or_zero("faulty_pages").alias("faulty_pages"),
        sum_or_zero("rows_inserted").alias("rows_stored"),
        nullif(errors, lit("")).alias("error"),
        sort_array(collect_list("warning")).alias("warnings"),
    )
    outcome = (
        when(expr("faulty_pages > 0"), "rejected")
        .when(expr("lookups_failed > 0"), expr("if(resolved = 0, 'outage', 'partial')"))
        .otherwise(expr("if(rows_stored = 0, 'empty', 'loaded')"))
    )
    records = records.withColumns({"outcome": outcome, "duration_s": lit(duration_s)})
    return runs.replace(get_status_table(warehouse), records)
