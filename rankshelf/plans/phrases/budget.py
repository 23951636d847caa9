"""Phrase activity and product coverage reports for allocating the request budget."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from rankshelf.functions.clock import add_hours
from rankshelf.model import PRODUCT_KEY
from rankshelf.session import create_local_df
from rankshelf.sources.scratch import materialize

COVER_SCHEMA = (
    "pick int, query string, new_products bigint, covered bigint, covered_share double"
)


def silent_phrases(
    positions: DataFrame, queries: DataFrame, inactivity_hours: int = 24
) -> DataFrame:
    """Classify each phrase in the history or the watchlist as 'retired', 'never_hit', 'quiet' or 'active'."""
    timestamped = positions.where("created_at is not null")
    phrase_stats = timestamped.groupBy("query").agg(
        count("*").alias("impressions"), F.max("created_at").alias("last_seen")
    )
    watchlist = queries.select("query").distinct().withColumn("watched", lit(True))
    inactivity_cutoff = timestamped.agg(
        add_hours(F.max("created_at"), -inactivity_hours)
    ).scalar()
    state = (
        when(col("watched").isNull(), "retired")
        .when(col("last_seen").isNull(), "never_hit")
        .when(col("last_seen") < inactivity_cutoff, "quiet")
        .otherwise("active")
    )
    phrases = (
        phrase_stats.where("query is not null")
        .join(watchlist, "query", "full")
        .fillna(0)
    )
    return phrases.select("query", "impressions", "last_seen", state.alias("state"))


def greedy_max_coverage(positions: DataFrame, max_phrases: int = 10) -> DataFrame:
    """Greedily select up to `max_phrases` phrases, each time taking the one that adds the most uncovered products.

    The history is scanned once. Each iteration runs one aggregation over the distinct phrase-product pairs
    and collects only the top row to the driver.
    """
    phrase_products = materialize(
        positions.select("query", *PRODUCT_KEY).dropna().distinct()
    )
    total_products = phrase_products.select(*PRODUCT_KEY).distinct().count()
    rows, selected_phrases, covered_count = [], [], 0
    while len(rows) < max_phrases and covered_count < total_products:
        covered_products = phrase_products.where(col("query").isin(selected_phrases))
        marginal_gains = (
            phrase_products.join(covered_products, list(PRODUCT_KEY), "left_anti")
            .groupBy("query")
            .count()
        )
        phrase, gain = marginal_gains.orderBy(desc("count"), "query").first()
        selected_phrases.append(phrase)
        covered_count += gain
        rows.append(
            (
                len(selected_phrases),
                phrase,
                gain,
                covered_count,
                covered_count / total_products,
            )
        )
    return create_local_df(positions.sparkSession, rows, COVER_SCHEMA)
