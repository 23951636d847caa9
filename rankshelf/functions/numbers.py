"""Rounding and null handling for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from rankshelf.functions import ColumnOrName


def round_to_int(column: ColumnOrName) -> Column:
    """Round to the nearest 32-bit integer, with ties away from zero. Return null if it is not representable."""
    return F.round(column).try_cast("int")


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
