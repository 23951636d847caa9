"""Detect sellers' brand spelling variants that the exact-match brand filter misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rankshelf.functions.text import normalize_spelling


def find_missed_brand_spellings(cards: DataFrame, brands: DataFrame) -> DataFrame:
    """Find brands in ranked `cards` that match the watchlist only when case and spaces are ignored."""
    normalized_brands = brands.groupBy(normalize_spelling("brand").alias("key")).agg(
        F.min("brand").alias("watched_brand")
    )
    per_phrase = cards.groupBy("brand", "query").agg(
        count("*").alias("cards"), F.min("position").alias("best")
    )
    spellings = per_phrase.groupBy("brand").agg(
        F.sum("cards").alias("cards"),
        count("*").alias("n_queries"),
        F.min("best").alias("best_position"),
    )
    return (
        spellings.withColumn("key", normalize_spelling("brand"))
        .join(normalized_brands, "key")
        .join(brands, "brand", "left_anti")
        .selectExpr(
            "brand as spelling", "watched_brand", "cards", "n_queries", "best_position"
        )
    )
