"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
)

from rankshelf.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 500_000
# Number of low bits in which `monotonically_increasing_id` stores the row index within a partition.
ROW_BITS = 33


def word_count(text_col: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD)), lit(0)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a prefix of any column in `df`."""
    while any(column.lower().startswith(name) for column in df.columns):
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any column of the same name."""
    struct_col = unique_column_name(df, "packed")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and broadcast it if it is small enough. Otherwise its join shuffles."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_row_index(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index by `order_by`, avoiding a single-partition sort. Also returns the row count."""
    partitioned, row_id_col = _materialize_range_partitions(df, order_by)
    partition_id = shiftright(row_id_col, ROW_BITS)
    offset, total = _compute_partition_offsets(partitioned, partition_id, lit(1))
    index = offset + col(row_id_col).bitwiseAND((1 << ROW_BITS) - 1)
    return partitioned.withColumn(output_col, index).drop(row_id_col), total


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of `value_col` by `order_by`, using range partitions. Also returns the total."""
    partitioned, row_id_col = _materialize_range_partitions(df, order_by)
    partition_id = shiftright(row_id_col, ROW_BITS)
    offset, total = _compute_partition_offsets(
        partitioned, partition_id, col(value_col)
    )
    running_sum = F.sum(value_col).over(
        Window.partitionBy(partition_id).orderBy(row_id_col)
    )
    return (
        partitioned.withColumn(output_col, offset + running_sum - col(value_col)).drop(
            row_id_col
        ),
        total,
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column]
) -> tuple[DataFrame, str]:
    """Sort and materialize `df` with row ids. Range bounds are sampled, so recomputing could give different ids."""
    row_id_col = unique_column_name(df, "range_place")
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return (
        materialize(sorted_df.withColumn(row_id_col, monotonically_increasing_id())),
        row_id_col,
    )


def _compute_partition_offsets(
    df: DataFrame, partition_id: Column, value: Column
) -> tuple[Column, int]:
    """Sum `value` over preceding partitions and over all rows. Collects one row per partition to the driver."""
    sums = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = [
        0,
        *accumulate(sums.get(idx, 0) for idx in range(max(sums, default=0) + 1)),
    ]
    return (
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
            partition_id.cast("int")
        ],
        offsets[-1],
    )
