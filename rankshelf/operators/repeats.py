"""High-cardinality aggregation, where nearly every group has a single row.

A plain `groupBy` aggregates map-side, so a task buffers or sorts all groups of its input split. That saves
nothing for single-row groups, and a split of highly compressed snapshots expands to gigabytes. Here the rows are
repartitioned first. Only hot keys, which would overload a task, are pre-aggregated map-side.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 1_000_000
NUM_HASH_BUCKETS = 1024


def aggregate_duplicates(
    df: DataFrame,
    metrics: Mapping[str, Callable[[str], Column]],
    partition_cols: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Merge rows that differ only in their `metrics` columns, combining each with an aggregate like `min` or `sum`.

    Rows are hash-partitioned on `partition_cols`, or range-partitioned if `in_ranges`, at about `ROWS_PER_TASK` per
    task. Windows and groupings that include those columns then need no further shuffle. `df` is read more than once.
    """

    def aggregate_metrics(input_df: DataFrame) -> DataFrame:
        grouped = input_df.groupBy(df.drop(*metrics).columns)
        return grouped.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in metrics.items()]
        )

    reduced, row_count = reduce_hot_keys(
        df, partition_cols, aggregate_metrics, ROWS_PER_TASK
    )
    num_partitions = max(
        ceil(row_count / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
    repartition = reduced.repartitionByRange if in_ranges else reduced.repartition
    return aggregate_metrics(repartition(num_partitions, *partition_cols))


def reduce_hot_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    max_excess_rows: int,
) -> tuple[DataFrame, int]:
    """Apply `reduce_fn` to the rows of hot keys, leaving the rest unchanged. Also returns the input row count.

    Keys are hashed into a fixed number of buckets. All keys in a bucket count as hot if its size exceeds twice
    the median by more than `max_excess_rows`, so `reduce_fn` must also be safe to apply to ordinary keys.
    """
    bucket = pmod(xxhash64(*key_cols), lit(NUM_HASH_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    median = sorted(
        bucket_counts.get(bucket_id, 0) for bucket_id in range(NUM_HASH_BUCKETS)
    )[NUM_HASH_BUCKETS // 2]
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > 2 * median + max_excess_rows
    ]
    if hot_buckets:
        df = df.where(~bucket.isin(hot_buckets)).unionByName(
            reduce_fn(df.where(bucket.isin(hot_buckets)))
        )
    return df, sum(bucket_counts.values())
