"""Pre-evaluation audit of each campaign: period validity, overlap with other campaigns, and delivery.

Every metric is a difference of cumulative counts. The runs in a period are those before its end minus those before
its start, and the overlapping campaigns are those that start before its end minus those that have ended by its
start. This avoids joining campaigns to runs or to each other, however many share a brand and phrase.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rankshelf.functions.clock import epoch_micros
from rankshelf.model import PLACEMENT_KEY
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.operators.stacking import union_by_name
from rankshelf.operators.timeline import count_prior_events
from rankshelf.plans.campaigns import matching
from rankshelf.plans.collection.watchlists import Watchlists

OPEN_END_MICROS = 1 << 62
DELIVERY_METRICS = ("runs", "runs_shown", "overlaps")


def delivery_audit(
    campaigns: DataFrame, positions: DataFrame, watchlists: Watchlists
) -> DataFrame:
    """Return each campaign's `runs` while active, the runs that showed its product, its `overlaps` and a `verdict`.

    Two campaigns overlap if they are active at the same time for the same brand and phrase, and their title and
    city each match or are null (a wildcard) in either. The verdict is the first that applies of 'bad_period',
    'no_runs', 'shown', 'unwatched_brand', 'unwatched_phrase', 'unwatched_city' and 'never_shown'.
    """
    bounds = {
        "start": epoch_micros("starts_at"),
        "end": coalesce(epoch_micros("ends_at"), lit(OPEN_END_MICROS)),
    }
    valid_campaigns = campaigns.withColumns(bounds).where("end > start")
    runs = positions.select("created_at").dropna().distinct()
    targeting = matching.Targeting.of(valid_campaigns, positions)
    shown_runs = (
        targeting.in_scopes(positions.dropna(subset="created_at"))
        .select(*matching.SCOPE_RUN_KEY)
        .distinct()
    )
    indexed_campaigns = _explode_target_keys(
        valid_campaigns, lambda target: array(_exact_target_key(target), lit("any"))
    )
    probe_campaigns = _explode_target_keys(valid_campaigns, _compatible_target_keys)

    events = union_by_name(
        _to_series_events(runs, "runs", epoch_micros("created_at")),
        _to_series_events(
            targeting.scopes.decode(shown_runs), "shown", epoch_micros("created_at")
        ),
        _to_series_events(indexed_campaigns, "starts", col("start")),
        _to_series_events(indexed_campaigns, "ends", col("end") - 1),
    )
    metric_specs = [
        ("runs", valid_campaigns.drop(*PLACEMENT_KEY), "runs", "runs"),
        ("runs_shown", valid_campaigns, "shown", "shown"),
        ("overlaps", probe_campaigns, "starts", "ends"),
    ]
    probes = [
        _to_series_events(
            df,
            series,
            col(bound),
            "campaign_id",
            lit(metric).alias("figure"),
            lit(sign).alias("sign"),
        )
        for metric, df, added_series, subtracted_series in metric_specs
        for series, bound, sign in (
            (added_series, "end", 1),
            (subtracted_series, "start", -1),
        )
    ]
    counts = (
        count_prior_events(events, union_by_name(*probes), "series")
        .groupBy("campaign_id")
        .pivot("figure", list(DELIVERY_METRICS))
    )
    counts = counts.agg(expr("sum(sign * earlier)")).withColumn(
        "overlaps", col("overlaps") - 1
    )

    audited = campaigns.join(counts, "campaign_id", "left").fillna(
        0, list(DELIVERY_METRICS)
    )
    verdict = when(expr("ends_at <= starts_at"), "bad_period").when(
        expr("runs = 0"), "no_runs"
    )
    verdict = verdict.when(expr("runs_shown > 0"), "shown")
    for dimension, watchlist in {
        "brand": watchlists.brands,
        "phrase": watchlists.queries,
        "city": watchlists.cities,
    }.items():
        (column,) = watchlist.columns
        audited = audited.join(
            aggregate_for_skew_join(
                watchlist, [column], lit(True).alias(f"{dimension}_watched")
            ),
            column,
            "left",
        )
        verdict = verdict.when(
            isnotnull(column) & isnull(f"{dimension}_watched"), f"unwatched_{dimension}"
        )
    return audited.select(
        "campaign_id",
        *DELIVERY_METRICS,
        verdict.otherwise("never_shown").alias("verdict"),
    )


def _exact_target_key(target: Column) -> Column:
    return coalesce(concat(lit("="), target), lit("open"))


def _compatible_target_keys(target: Column) -> Column:
    return when(target.isNull(), array(lit("any"))).otherwise(
        array(_exact_target_key(target), lit("open"))
    )


def _explode_target_keys(
    campaigns: DataFrame, keys_fn: Callable[[Column], Column]
) -> DataFrame:
    """Explode each campaign into one row per combination of the title and city keys returned by `keys_fn`."""
    for column in ("name", "city"):
        campaigns = campaigns.withColumn(column, explode(keys_fn(col(column))))
    return campaigns


def _to_series_events(
    df: DataFrame, kind: str, event_time: Column, *extra_cols: Column | str
) -> DataFrame:
    key_cols = [
        (col(column) if column in df.columns else lit("")).alias(column)
        for column in PLACEMENT_KEY
    ]
    return df.select(
        struct(lit(kind).alias("kind"), *key_cols).alias("series"),
        event_time.alias("moment"),
        *extra_cols,
    )
