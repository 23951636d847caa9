"""History jobs over a data directory. Jobs that write use a copy in a temporary warehouse."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from rankshelf.functions.clock import timestamp_ntz_literal
from rankshelf.plans.history import maintenance, profile, totals
from rankshelf.plans.ingest.loading import extract_accepted_impressions
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.table import PARTITION_BY_DAY, Table
from rankshelf.sources.warehouse import Warehouse

JDBC_URL_SETTING = "spark.rankshelf.jdbcUrl"
SHIFTS = {"night": (0, 7), "day": (8, 15), "evening": (16, 23)}

log = logging.getLogger(__name__)


def history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's row count, distinct counts and time range."""
    return profile.history_totals(Inputs.tuned(spark, data_dir).positions)


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily data quality metrics for the history."""
    inputs = Inputs.tuned(spark, data_dir)
    return profile.build_quality_report(inputs.positions, inputs.watch_brands)


def append_runs_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed runs to the history and return each run's row counts before and after."""
    inputs = Inputs.tuned(spark, data_dir)
    impressions = extract_accepted_impressions(
        inputs.search_responses, inputs.watch_brands
    )
    return maintenance.append_runs(
        _copy_history(inputs), impressions, inputs.search_responses
    )


def repair_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed runs by slot key and return the full updated history."""
    inputs = Inputs.tuned(spark, data_dir)
    history = _copy_history(inputs)
    maintenance.upsert_slots(
        history,
        extract_accepted_impressions(inputs.search_responses, inputs.watch_brands),
    )
    return history.read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history with one row per slot, and read it back."""
    return maintenance.compact(
        Inputs.tuned(spark, data_dir).positions, Warehouse.temporary(spark)
    )


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from night, day and evening batches, so later batches update existing days."""
    positions = Inputs.tuned(spark, data_dir).positions
    warehouse = Warehouse.temporary(spark)
    for shift, hour_range in SHIFTS.items():
        totals.merge_into_daily_summary(
            positions.where(hour("created_at").between(*hour_range)), shift, warehouse
        )
    return warehouse["daily_summary"].read()


def _copy_history(inputs: Inputs) -> Table:
    history = Warehouse.temporary(inputs.spark, PARTITION_BY_DAY).history()
    history.append(inputs.positions)
    return history
