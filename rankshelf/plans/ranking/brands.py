"""Brand-level reports: visibility over time, weekly seasonality, anomalies and head-to-head comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    expr,
    get,
    hour,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
)

from rankshelf.functions.clock import truncate_to_hour, truncate_to_week
from rankshelf.model import CARDS_PER_PAGE, SEARCH_KEY, TOP_TEN
from rankshelf.operators.key_codes import KeyCodes
from rankshelf.operators.repeats import aggregate_duplicates
from rankshelf.operators.timeline import index_timestamps
from rankshelf.plans.history.totals import to_totals, mean_of, roll_up
from rankshelf.sources.scratch import materialize

BRANDS_PER_BLOCK = 64


def compute_weekly_visibility(positions: DataFrame) -> DataFrame:
    """Return weekly impressions by rank band and visibility (sum of 1 / position) per brand, with share and trend."""
    weekly_stats = (
        positions.where(
            "brand is not null and created_at is not null and position >= 1"
        )
        .groupBy("brand", truncate_to_week("created_at").alias("week"))
        .agg(
            expr(f"count_if(position <= {TOP_TEN}) as top_ten"),
            expr(
                f"count_if(position > {TOP_TEN} and position <= {CARDS_PER_PAGE}) as rest_of_page_one"
            ),
            expr(f"count_if(position > {CARDS_PER_PAGE}) as deeper"),
            expr("sum(1 / position) as visibility"),
        )
    )
    window = Window.partitionBy("brand").orderBy("week")
    prev_week = when(
        lag("week").over(window) == date_sub("week", 7), lag("visibility").over(window)
    )
    week_total = F.sum("visibility").over(Window.partitionBy("week"))
    visibility = col("visibility")
    return weekly_stats.withColumns(
        {
            "visibility_share": visibility / week_total,
            "week_ratio": visibility / prev_week,
        }
    )


def build_hour_of_week_profile(positions: DataFrame) -> DataFrame:
    """Return impressions per run and mean position by brand, weekday (1 is Monday) and hour."""
    timestamped = positions.where("created_at is not null")
    hour_of_week = [
        (weekday("created_at") + 1).alias("weekday"),
        hour("created_at").alias("hour_of_day"),
    ]
    run_counts = (
        timestamped.select("created_at")
        .distinct()
        .groupBy(*hour_of_week)
        .agg(count("*").alias("runs"))
    )
    run_totals = roll_up(
        to_totals(timestamped.where("brand is not null")), "brand", "created_at"
    )
    return (
        roll_up(run_totals, "brand", *hour_of_week)
        .join(run_counts, ["weekday", "hour_of_day"])
        .select(
            "brand",
            "weekday",
            "hour_of_day",
            "impressions",
            "runs",
            expr("impressions / runs as impressions_per_run"),
            mean_of("position").alias("avg_position"),
        )
    )


def detect_impression_anomalies(
    positions: DataFrame, lookback: int = 24, min_baseline: float = 5, factor: float = 2
) -> DataFrame:
    """Return the hours in which a brand's impressions are more than `factor` times above or below the trailing median.

    Only hours with collected data count, and a brand missing from such an hour has 0 impressions.
    Gaps are zero-filled for `lookback` hours after each observation; beyond that the baseline is 0 anyway.
    """
    per_run = (
        positions.dropna(subset=["brand", "created_at"])
        .groupBy("brand", "created_at")
        .count()
    )
    hourly = materialize(
        per_run.groupBy("brand", truncate_to_hour("created_at").alias("hour")).agg(
            F.sum("count").alias("n")
        )
    )
    hour_index = index_timestamps(hourly, "hour")

    window = Window.partitionBy("brand").orderBy("tick")
    fill_until = least(
        lead("tick").over(window) - 1, col("tick") + lookback, "last_tick"
    )
    zero_filled = (
        hourly.join(hour_index, "hour")
        .select("brand", "n", sequence("tick", fill_until).alias("ticks"))
        .select("brand", "n", posexplode("ticks").alias("hours_since", "tick"))
        .withColumn("impressions", expr("if(hours_since = 0, n, 0)"))
    )

    # Sort descending so that hours before a brand's first observation are implicit zeros past the end of the array.
    recent_counts = sort_array(
        collect_list("impressions").over(window.rangeBetween(-lookback, -1)), asc=False
    )
    middle_values = [
        coalesce(get("recent", index), lit(0))
        for index in ((lookback - 1) // 2, lookback // 2)
    ]
    impressions = col("impressions")
    baseline = col("baseline")
    anomaly_type = when(impressions * factor < baseline, "drop").when(
        impressions > baseline * factor, "spike"
    )
    return (
        zero_filled.withColumn("recent", recent_counts)
        .withColumn("baseline", sum(middle_values) / 2)
        .withColumn("kind", anomaly_type)
        .where(
            (col("tick") > lookback)
            & (baseline >= min_baseline)
            & col("kind").isNotNull()
        )
        .join(hour_index, "tick")
        .select("brand", "hour", "impressions", "baseline", "kind")
    )


def compute_head_to_head(positions: DataFrame) -> DataFrame:
    """For each brand pair that co-occurs in a search, return how often each ranks higher and `brand_a`'s mean lead.

    To avoid a self-join on impressions, each search is first reduced to an array of each brand's best position,
    whose size is bounded by the brand watchlist regardless of row count. Identical arrays are grouped and
    counted, long arrays are split into blocks for parallelism, and the pairs are aggregated map-side.
    """
    ranked = positions.select(
        *SEARCH_KEY, "brand", col("position").alias("best")
    ).dropna()
    city_query_codes = KeyCodes.of(ranked, ["city", "query"], "shelf")
    search_key = ["shelf", "created_at"]
    ranking_blocks = (
        aggregate_duplicates(
            city_query_codes.encode(ranked), {"best": F.min}, search_key
        )
        .groupBy(*search_key)
        .agg(sort_array(collect_list(struct("brand", "best"))).alias("line_up"))
        .where("size(line_up) > 1")
        .withColumn(
            "block_start",
            expr(f"explode(sequence(1, size(line_up), {BRANDS_PER_BLOCK}))"),
        )
        .groupBy("line_up", "block_start")
        .agg(count("*").alias("searches"))
    )
    brand_pairs = (
        ranking_blocks.selectExpr(
            "*",
            f"posexplode(slice(line_up, block_start, {BRANDS_PER_BLOCK})) as (index, a)",
        )
        .selectExpr(
            "searches",
            "a",
            "explode(slice(line_up, block_start + index + 1, size(line_up))) as b",
        )
        .selectExpr(
            "a.brand as brand_a",
            "b.brand as brand_b",
            "bigint(b.best) - a.best as lead",
            "searches",
        )
    )
    return brand_pairs.groupBy("brand_a", "brand_b").agg(
        expr("sum(searches) as meetings"),
        expr("sum(if(lead > 0, searches, 0)) as a_ahead"),
        expr("sum(if(lead < 0, searches, 0)) as b_ahead"),
        expr("sum(if(lead = 0, searches, 0)) as ties"),
        expr("sum(lead * searches) / sum(searches) as avg_lead"),
    )
