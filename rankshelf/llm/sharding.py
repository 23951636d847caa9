"""Hilbert curve sharding, so that a filter on any of the clustering columns can skip most files.

Each dimension is quantised into buckets with roughly equal row counts. A row's buckets determine its Hilbert
index, and rows are sorted by that index and split into equal-sized ranges. Rows that are close on the curve
are close in every dimension, so each shard has a small bounding box. Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    col,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    transform,
    when,
)

from rankshelf.llm.frames import unique_column_name, with_row_index, with_running_total
from rankshelf.session import run_concurrently

INDEX_BITS = 63


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breaker: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` (zero-based) and `slot` (a gapless, zero-based row index within the shard).

    Shard row counts differ by at most one. `dimensions` may be of any orderable type, and each is quantised
    into `2 ** bits` buckets, with nulls in bucket 0. Rows with the same curve index are ordered by `tie_breaker`,
    nulls first, and may span multiple tasks and shards; duplicate rows get adjacent slots. With fewer rows
    than shards, the last shards are empty. Existing columns with the same names as the new ones are replaced.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) <= INDEX_BITS:
        raise ValueError(
            f"need at least one shard, and 1 to {INDEX_BITS} bits over all dimensions"
        )
    quantizers = [
        lambda name=name: quantize_by_rank(df, name, 1 << bits) for name in dimensions
    ]
    indexed = df.withColumn(
        "curve_index",
        hilbert_index(run_concurrently(df.sparkSession, quantizers), bits),
    )
    rank_col = unique_column_name(indexed, "curve_rank")
    ranked, n_rows = with_row_index(
        indexed, [col("curve_index"), col(tie_breaker)], rank_col
    )

    size, remainder = divmod(n_rows, n_shards)
    in_larger_shard = f"{rank_col} < {remainder * (size + 1)}"
    shard = expr(
        f"if({in_larger_shard}, {rank_col} div {size + 1}, ({rank_col} - {remainder}) div {max(size, 1)})"
    )
    slot = col(rank_col) - shard * size - least(shard, lit(remainder))
    return ranked.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(rank_col)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write Parquet to a new `path`, partitioned by shard with each file in curve order, without another shuffle."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: `n_rows`, and `min_` and `max_` columns for each dimension."""
    agg_funcs = {"min": F.min, "max": F.max}
    bounds = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in agg_funcs.items()
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def quantize_by_rank(df: DataFrame, dimension: str, n_buckets: int) -> Column:
    """Return each row's quantile bucket: the midrank of its value, scaled to `0 .. n_buckets - 1`."""
    histogram = (
        df.select(col(dimension).alias("value"))
        .where("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    histogram, total = with_running_total(histogram, [col("value")], "count", "before")
    if not total:
        return lit(0)
    bucket = floor((col("before") + col("count") / 2) / total * n_buckets)
    bucket_ids, min_values = zip(
        *sorted(histogram.groupBy(bucket).agg(F.min("value")).collect())
    )
    lower_bounds = array(
        *[lit(value).cast(df.schema[dimension].dataType) for value in min_values]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step) <= col(dimension), index + step
        ).otherwise(index)

    step_sizes = lit(
        [1 << bit for bit in reversed(range(len(min_values).bit_length()))]
    )
    return get(lit(list(bucket_ids)), aggregate(step_sizes, lit(0), binary_search_step))


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the index of the point `coords` on the Hilbert curve through a hypercube of side `2 ** bits`.

    Implements Skilling's transform (Programming the Hilbert curve, 2004). It makes two passes over the point's
    bits, starting with the most significant bit of each axis: one to undo the curve's reflections and rotations,
    and one to decode the bits as a Gray code.
    """
    bit_indices = lit(list(range(bits * len(coords))))

    def locate_bit(point: Column, bit_index: Column) -> tuple[Column, Column, Column]:
        axis = bit_index % len(coords)
        level = (bits - 1 - floor(bit_index / len(coords))).cast("int")
        return (
            axis,
            call_function("shiftleft", lit(1).cast("long"), level) - 1,
            bit_get(point[axis], level),
        )

    def undo_rotation(point: Column, bit_index: Column) -> Column:
        axis, low_mask, bit = locate_bit(point, bit_index)
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(low_mask)

        def reflect_or_swap(coord: Column, coord_axis: Column) -> Column:
            reflect = (bit == 1) & (coord_axis == 0)
            swap = (bit == 0) & coord_axis.isin(0, axis)
            return coord.bitwiseXOR(
                when(reflect, low_mask).when(swap, swap_mask).otherwise(0)
            )

        return transform(point, reflect_or_swap)

    def decode_gray_code(point: Column) -> Column:
        def append_bit(acc: Column, bit_index: Column) -> Column:
            return 2 * acc + (acc % 2).bitwiseXOR(locate_bit(point, bit_index)[2])

        return aggregate(bit_indices, lit(0).cast("long"), append_bit)

    return aggregate(
        bit_indices, array(*coords).cast("array<long>"), undo_rotation, decode_gray_code
    )
