"""Monitoring report entry points for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.collection.landing import build_attempt_log
from rankshelf.plans.collection.queries import search_request_grid
from rankshelf.plans.ingest.screening import validate_pages
from rankshelf.plans.monitoring import coverage, drift, logs
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.scratch import materialize
from rankshelf.sources.warehouse import Warehouse


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one audit record per worker and run to a temporary warehouse, and read them back."""
    return logs.store_log_audit(
        Inputs.tuned(spark, data_dir).run_logs, Warehouse.temporary(spark)
    ).read()


def run_phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report durations and stalls by hour of day for each collection phase, including city lookups."""
    return logs.compute_phase_durations(Inputs.tuned(spark, data_dir).run_logs)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's row counts between the logs and the position history."""
    inputs = Inputs.tuned(spark, data_dir)
    return logs.reconcile_loads(logs.audit_log_files(inputs.run_logs), inputs.positions)


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and received pages per run and city."""
    responses = Inputs.tuned(spark, data_dir).search_responses
    return coverage.collection_coverage(search_request_grid(spark, data_dir), responses)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry outcomes by first-attempt status to show which failures are worth retrying."""
    return coverage.retry_outcomes(
        build_attempt_log(Inputs.tuned(spark, data_dir).search_responses)
    )


def shifted_rank_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much missing first pages bias each tracked brand's mean position."""
    inputs = Inputs.tuned(spark, data_dir)
    return coverage.shifted_rank_bias(
        materialize(validate_pages(inputs.search_responses, inputs.watch_brands))
    )


def missed_run_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours with no stored rows for each city."""
    return coverage.find_coverage_gaps(Inputs.tuned(spark, data_dir).positions)


def moscow_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's arrival in Moscow local time and its lag from the start of its run."""
    return coverage.compute_response_delays(
        Inputs.tuned(spark, data_dir).search_responses
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the card keys and value types the search service returns, and when each first appeared."""
    return drift.compute_payload_key_drift(
        Inputs.tuned(spark, data_dir).search_responses
    )
