"""Track schema drift in the undocumented search payload: which card keys and value types occur, and since when."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode_outer,
    expr,
    inline,
    lit,
    map_entries,
)

from rankshelf.functions import payload
from rankshelf.model import REQUEST_KEY
from rankshelf.operators.picking import latest_per_key
from rankshelf.plans.ingest.cards import parse_attempts, filter_by_depth
from rankshelf.sources.scratch import materialize


def compute_payload_key_drift(responses: DataFrame) -> DataFrame:
    """Return the card count, share of all cards, and first and last run for each card key and JSON type.

    Keys are counted per attempt in the task that parses it. The latest attempt of each request and its
    delivery count, used to correct for duplicates, are computed from the metadata columns alone.
    """
    cards = parse_attempts(responses).select(
        "response_id",
        explode_outer(payload.products("parsed", "map<string, variant>")).alias("card"),
    )
    # Append a null sentinel entry to each card so the null key holds the total card count.
    entries = array_append(
        map_entries("card"), lit(None).cast("struct<key: string, value: variant>")
    )
    per_attempt = (
        cards.select("response_id", inline(entries))
        .groupBy(
            "response_id",
            col("key").alias("card_key"),
            payload.json_type(col("value")).alias("json_type"),
        )
        .count()
    )

    delivery_counts = (
        filter_by_depth(responses)
        .groupBy(*REQUEST_KEY, "response_id")
        .agg(count("*").alias("copies"))
    )
    key_stats = materialize(
        per_attempt.join(
            latest_per_key(delivery_counts, REQUEST_KEY, "response_id"), "response_id"
        )
        .groupBy("card_key", "json_type")
        .agg(
            expr("sum(count div copies) as cards"),
            F.min("created_at").alias("first_run"),
            F.max("created_at").alias("last_run"),
        )
    )
    share = (
        col("cards") / key_stats.where("card_key is null").agg(F.sum("cards")).scalar()
    )
    return key_stats.where("card_key is not null").select(
        "card_key", "json_type", "cards", share.alias("share"), "first_run", "last_run"
    )
