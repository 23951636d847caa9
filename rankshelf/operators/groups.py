"""Per-group aggregates that avoid shuffling all of a group's rows to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when


def aggregate_for_skew_join(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `groupBy(key_cols).agg(agg_exprs)` for use in a join whose key may be skewed.

    Adaptive query execution splits a skewed join only if both sides are shuffled. A plain aggregate would
    keep its partitioning and prevent that, so a redundant hash is added to the grouping to force a shuffle.
    """
    return (
        df.groupBy(*key_cols, F.hash(*key_cols).alias("key_hash"))
        .agg(*agg_exprs)
        .drop("key_hash")
    )


def with_group_size(
    df: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of rows that share each row's non-null key. A window would shuffle them all to one task."""
    return df.join(
        aggregate_for_skew_join(df, key_cols, count("*").alias(output_col)),
        list(key_cols),
    )


def exact_quantiles(
    histogram: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *agg_exprs: Column
) -> DataFrame:
    """Compute exact quantiles of `value_col` per group, interpolated linearly at rank q * (n - 1).

    `histogram` has one row per group and distinct value, with the value's frequency in `count`, so only
    distinct values are sorted and no group is held in memory. `quantiles` maps output column names to q.
    Additional aggregates over the histogram can be passed as `agg_exprs`.
    """
    running_window = Window.partitionBy(*key_cols).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "seen": F.sum("count").over(running_window),
            "total": F.sum("count").over(full_window),
        }
    )

    def quantile(q: float) -> Column:
        rank = (col("total") - 1) * q
        lower = F.min(when(col("seen") > floor(rank), col(value_col)))
        upper = F.min(when(col("seen") > ceil(rank), col(value_col)))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*key_cols).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()], *agg_exprs
    )
