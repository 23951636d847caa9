"""Helpers for streaming file sources and micro-batch processing."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankshelf.model import SCHEMAS
from rankshelf.session import allow_duplicate_json_keys
from rankshelf.sources.folder import Folder
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.scratch import scratch_folder
from rankshelf.sources.table import Table

FILES_PER_REPLAYED_BATCH = 3
# A row group is read by one task, so with Parquet's default 128 MB a batch of a few files would leave most cores idle.
REPLAYED_ROW_GROUP = 500_000
BUCKETS_SETTING = "spark.rankshelf.phraseBuckets"
TASKS_PER_DAILY_BUCKET = 16


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the declared schema of the input table `table_name`."""
    if "body" in SCHEMAS[table_name]:
        allow_duplicate_json_keys(spark)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    inputs: Inputs, table_name: str, num_batches: int = 3, without: Sequence[str] = ()
) -> DataFrame:
    """Replay a stored table for a backfill, emitting each row once over roughly `num_batches` micro-batches.

    The rows are copied to a scratch folder to form the batches. Columns in `without` are skipped and read as null.
    """
    df = inputs.read(table_name).drop(*without)
    folder = f"{scratch_folder(inputs.spark, 'replay')}/{table_name}"
    rows_per_file = math.ceil(df.count() / (num_batches * FILES_PER_REPLAYED_BATCH))
    writer = df.write.option("maxRecordsPerFile", rows_per_file)
    writer.option("parquet.block.row.count.limit", REPLAYED_ROW_GROUP).parquet(folder)
    num_files = sum(
        name.endswith(".parquet") for name in Folder(inputs.spark, folder).names()
    )
    return read_stream(
        inputs.spark, folder, table_name, math.ceil(num_files / num_batches)
    )


def phrase_bucket_expr(spark: SparkSession, daily: bool = False) -> str:
    """Return a partition expression that hashes phrases into buckets. A table's bucket count is fixed at creation.

    The count is `spark.rankshelf.phraseBuckets`, defaulting to the number of shuffle partitions so that each
    bucket holds about one task's worth of data at any scale. Tables that are also partitioned by day (`daily`)
    default to fewer buckets, to avoid the overhead of opening thousands of small files.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default_buckets = (
        max(math.ceil(shuffle_partitions / TASKS_PER_DAILY_BUCKET), 2)
        if daily
        else shuffle_partitions
    )
    return f"pmod(xxhash64(query), {int(spark.conf.get(BUCKETS_SETTING, None) or default_buckets)})"


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` is a trigger interval such as "5 minutes". Without it, the query processes all available input and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()


def make_upsert_handler(
    table: Table, key: Sequence[str]
) -> Callable[[DataFrame], None]:
    """Return a micro-batch handler that upserts the changed rows of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame) -> None:
        # Cache the batch: an upsert reads it more than once, and each read would otherwise update the state again.
        # Repartition first because Spark 4.1 cannot reuse a cached batch that is still sorted.
        with cached(batch_df.repartition(*key)) as cached_df:
            table.upsert(cached_df, key)

    return upsert_batch


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for one micro-batch. Scratch files would accumulate for as long as the stream runs."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
