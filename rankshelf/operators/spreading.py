"""Rebalancing of skewed partitions before expensive per-row processing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

# A partition is a straggler if it exceeds this multiple of the mean rows per core and has enough rows to matter.
STRAGGLER_FACTOR = 2
MIN_STRAGGLER_ROWS = 5000


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a file scan evenly, but only if it would otherwise produce a straggler task.

    Files are split by compressed size and never within a row group, so one huge row group or many
    duplicates can put most rows into one split. Counting the rows per split reads none of the wide columns.
    """
    partition_counts = df.groupBy(spark_partition_id()).count()
    num_partitions, max_rows, total_rows = partition_counts.agg(
        count("*"), F.max("count"), F.sum("count")
    ).first()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_partitions and max_rows > max(
        STRAGGLER_FACTOR * total_rows / num_cores, MIN_STRAGGLER_ROWS
    ):
        return df.repartition(max(num_partitions, num_cores))
    return df
