"""Watchlists of cities, search queries and brands. Entries are plain text and are matched exactly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rankshelf.functions.text import normalize_spelling
from rankshelf.functions.urls import (
    has_unsafe_url_chars,
    percent_encode,
    remove_spaces_and_newlines,
)
from rankshelf.operators.groups import with_group_size
from rankshelf.operators.stacking import union_by_name
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Watchlists:
    """Three single-column DataFrames: `city`, `query` and `brand`. They may contain duplicates."""

    cities: DataFrame
    queries: DataFrame
    brands: DataFrame

    @classmethod
    def read(cls, inputs: Inputs) -> "Watchlists":
        """Read the watchlists from a data directory."""
        return cls(inputs.watch_cities, inputs.watch_queries, inputs.watch_brands)

    @classmethod
    def from_text(
        cls, spark: SparkSession, cities_path: str, queries_path: str, brands_path: str
    ) -> "Watchlists":
        """Read the watchlists from three text files with one entry per line, skipping empty lines."""
        paths = {"city": cities_path, "query": queries_path, "brand": brands_path}
        return cls(
            *[
                spark.read.text(path).where("value != ''").toDF(column)
                for column, path in paths.items()
            ]
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the watchlists keyed by name."""
        return {"cities": self.cities, "queries": self.queries, "brands": self.brands}


def store_watchlists(watchlists: Watchlists, warehouse: Warehouse) -> None:
    """Overwrite the warehouse's watchlist tables with the deduplicated entries."""
    for name, entries in watchlists.by_name().items():
        warehouse[f"watch_{name}"].overwrite(entries.distinct())


def check_entries(watchlists: Watchlists) -> DataFrame:
    """Count each distinct entry's occurrences and its near-duplicates that differ only in case or spacing."""
    dfs = [
        df.toDF("entry").withColumn("list_name", lit(name))
        for name, df in watchlists.by_name().items()
    ]
    entries = (
        union_by_name(*dfs)
        .groupBy("list_name", "entry")
        .agg(count("*").alias("times_listed"))
    )
    variants = with_group_size(
        entries.withColumn("key", normalize_spelling("entry")),
        ["list_name", "key"],
        "variants",
    )
    return variants.selectExpr(
        "list_name", "entry", "times_listed", "variants - 1 as lookalikes"
    )


def check_phrase_urls(queries: DataFrame) -> DataFrame:
    """Return each query as sent and percent-encoded, with an unsafe character flag and a collision count."""
    sent_queries = (
        queries.select("query")
        .distinct()
        .withColumn("sent_as", remove_spaces_and_newlines("query"))
    )
    return with_group_size(sent_queries, ["sent_as"], "sharing").select(
        "query",
        "sent_as",
        percent_encode("query").alias("encoded"),
        has_unsafe_url_chars("query").alias("unsafe"),
        (col("sharing") - 1).alias("collisions"),
    )
