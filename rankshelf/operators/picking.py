"""Latest-row and top-k selection per group. Both operators prune rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from rankshelf.functions import ColumnOrName


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the row with the greatest `order_col`."""
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), order_col).alias("latest")
    )
    return latest.select(*key_cols, "latest.*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based row number in a new `place` column."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).where(col("place") <= k)
