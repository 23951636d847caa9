"""Product-by-query position matrix. Products are keyed by label, so those with the same label are merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from rankshelf.functions.numbers import round_to_int
from rankshelf.functions.text import product_label
from rankshelf.plans.history.totals import roll_up
from rankshelf.sources.warehouse import Warehouse

CELL_KEY = ("product", "query")

# Floating-point error can leave a mean of means just below .5. Rounding to this precision first restores the tie.
TIE_DECIMALS = 9


def compute_running_avg_position(totals: DataFrame) -> DataFrame:
    """Compute daily impressions and the cumulative mean position per product, query and day.

    The window runs over daily totals, so each partition has at most one row per calendar day.
    """
    daily_totals = roll_up(totals, product_label().alias("product"), "query", "day")
    window = (
        Window.partitionBy(*CELL_KEY)
        .orderBy(asc_nulls_last("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_avg = try_divide(
        F.sum("position_sum").over(window), F.sum("position_count").over(window)
    )
    return daily_totals.select(
        *CELL_KEY, "day", "impressions", running_avg.alias("running_avg")
    )


def product_query_position(totals: DataFrame) -> DataFrame:
    """Compute the rounded mean of the running averages per product and query, weighted by daily impressions."""
    weight = when(col("running_avg").isNotNull(), col("impressions"))
    weighted_mean = F.sum(col("running_avg") * weight) / F.sum(weight)
    grouped = compute_running_avg_position(totals).groupBy(*CELL_KEY)
    return grouped.agg(
        round_to_int(F.round(weighted_mean, TIE_DECIMALS)).alias("avg_position")
    )


def build_sparse_matrix(cells: DataFrame) -> DataFrame:
    """One line per product of `product_query_position`, with its filled cells in phrase order."""
    return (
        cells.where("query is not null")
        .groupBy("product")
        .agg(sort_array(collect_list(struct("query", "avg_position"))).alias("cells"))
        .select("product", size("cells").alias("n_queries"), "cells")
    )


def build_wide_matrix(cells: DataFrame, queries: Sequence[str]) -> DataFrame:
    """One line per product of `product_query_position`, with one column for each of `phrases`."""
    queries = list(dict.fromkeys(queries))
    pivoted = (
        cells.where("query is not null")
        .groupBy("product")
        .pivot("query", queries)
        .max("avg_position")
    )
    return pivoted.toDF(*_make_unique_column_names(["product", *queries]))


def publish_matrix(
    cells: DataFrame, warehouse: Warehouse, queries: Sequence[str] | None = None
) -> DataFrame:
    """Write the matrix of `product_query_position`, and read its cells back.

    `dashboard/product_query_cells` gets every cell as a row. If `phrases` are given,
    `dashboard/product_query_pivot` also gets the wide form, with one column for each of them.
    """
    stored_cells = warehouse["dashboard/product_query_cells"].overwrite(
        cells.where("query is not null")
    )
    if queries is not None:
        warehouse["dashboard/product_query_pivot"].overwrite(
            build_wide_matrix(stored_cells, queries)
        )
    return stored_cells


def _make_unique_column_names(base_names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate or empty names, ignoring case as Spark does: `hat`, `Hat (2)`."""
    unique_names: dict[str, str] = {}
    for base_name in base_names:
        name, suffix = base_name, 1
        while not name or name.lower() in unique_names:
            suffix += 1
            name = f"{base_name} ({suffix})"
        unique_names[name.lower()] = name
    return list(unique_names.values())
