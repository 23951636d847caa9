"""Unions of DataFrames with differing schemas."""

from pyspark.sql import DataFrame


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation replaces several aggregations and outer joins with a single shuffle.
    """
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
