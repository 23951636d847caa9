"""Default Spark configuration for the jobs, and session helpers."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULTS = {
    # Hourly snapshots are repetitive, so Parquet compresses them 20x or more. Accounting for this stops
    # the planner from broadcasting a table that is small only on disk.
    "spark.sql.sources.fileCompressionFactor": "20",
    # For the same reason, split files of even a few megabytes across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Number of sketches (a few dozen KB each at most) a task can hold before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
# Stream state never expires here, so a long-running stream should keep it on disk rather than on the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Accept duplicate JSON keys, keeping the last value. They are valid JSON, but Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def apply_defaults(spark: SparkSession, for_streams: bool = False) -> SparkSession:
    """Apply `DEFAULTS` without overriding existing session settings. Only entry points call this."""
    allow_duplicate_json_keys(spark)
    defaults = DEFAULTS | (STREAM_DEFAULTS if for_streams else {})
    if is_local_mode(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        # Spark's default of 200 would make every stream open and commit 200 state stores per micro-batch.
        defaults["spark.sql.shuffle.partitions"] = cores
        # By default Spark starts a listing task per directory, and tables have one directory per run, day or bucket.
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently so that small jobs share the cluster, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
