"""Match the position history to campaigns without an impression-level join.

A campaign's *scope* is its brand, query, product name and city. A null name or city is a wildcard,
so an impression matches at most four scopes. The history is aggregated to one row per scope and run
before the campaign join. Each campaign therefore joins to at most one row per run in its date range,
regardless of how many impressions or other campaigns share its brand and query.

String keys are compared once per distinct placement. Impressions carry only the surrogate keys `placement` and `scope`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, isnull, struct

from rankshelf.model import PLACEMENT_KEY
from rankshelf.operators.groups import aggregate_for_skew_join
from rankshelf.operators.key_codes import KeyCodes
from rankshelf.operators.periods import Span, join_periods
from rankshelf.sources.scratch import materialize

PLACEMENT_RUN_KEY = ("placement", "created_at")
SCOPE_RUN_KEY = ("scope", "created_at")


@dataclass(frozen=True)
class Targeting:
    """The `campaigns` with their `scope` surrogate key, and the `links` bridge table from placements to scopes."""

    campaigns: DataFrame
    links: DataFrame
    placements: KeyCodes
    scopes: KeyCodes

    @classmethod
    def of(cls, campaigns: DataFrame, df: DataFrame) -> "Targeting":
        """Match the placements in `df` to `campaigns`."""
        placements = KeyCodes.of(df, PLACEMENT_KEY, "placement")
        links = materialize(_join_campaign_scopes(placements.listed(), campaigns))
        scopes = KeyCodes.of_list(
            links.select("scope.*").union(campaigns.select(*PLACEMENT_KEY)), "scope"
        )
        links = scopes.encode(
            links.select("placement", struct(*PLACEMENT_KEY).alias("texts"), "scope.*")
        )
        return cls(
            scopes.encode(campaigns),
            links.select("placement", "scope", "texts.*"),
            placements,
            scopes,
        )

    def in_scopes(self, df: DataFrame, *placement_cols: str) -> DataFrame:
        """Return each row once per matching `scope`, ignoring campaign dates and retaining `placement_cols`."""
        return self.placements.encode(df).join(
            self.links.select("placement", "scope", *placement_cols), "placement"
        )


def _with_scope(campaigns: DataFrame) -> DataFrame:
    """Pack the targeting columns into a `scope` struct, whose fields compare with null-safe equality."""
    return campaigns.withColumn("scope", struct(*PLACEMENT_KEY)).drop(*PLACEMENT_KEY)


def _join_campaign_scopes(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each row once per matching campaign `scope`, ignoring campaign dates.

    Scopes are summarized in one 64-bit Bloom filter per brand, query and targeting type, which drops
    most untargeted rows during the join. False positives get a scope that belongs to no campaign and
    are dropped by the next join.
    """
    scope_bit = expr("shiftleft(1L, pmod(hash(scope), 64))")
    bloom_filters = (
        _with_scope(campaigns)
        .withColumns(
            {"any_name": isnull("scope.name"), "any_city": isnull("scope.city")}
        )
        .groupBy("scope.brand", "scope.query", "any_name", "any_city")
        .agg(bit_or(scope_bit).alias("scope_bits"))
    )
    scope = expr(
        "struct(brand, if(any_name, null, name) as name, query, if(any_city, null, city) as city)"
    )
    return (
        df.join(bloom_filters, ["brand", "query"])
        .where("(any_name or name is not null) and (any_city or city is not null)")
        .withColumn("scope", scope)
        .where(col("scope_bits").bitwiseAND(scope_bit) != 0)
        .select("scope", *df.columns)
    )


def aggregate_active_campaigns(
    df: DataFrame,
    targeting: Targeting,
    agg_func: Callable[[Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Aggregate `value` into `output_col` over the campaigns active for each placement and run.

    `df` has one row per scope, placement and run, and is scanned twice. The result has one row per
    placement and run with an active campaign. `agg_func` is applied within each scope and then across
    scopes, so it must support re-aggregation, like `sum` or `max`.
    """
    runs = df.select(*SCOPE_RUN_KEY).distinct()
    active = join_periods(
        runs,
        targeting.campaigns,
        ["scope"],
        col("starts_at"),
        col("ends_at"),
        Span.of(df),
    )
    matched = df.join(
        aggregate_for_skew_join(
            active, SCOPE_RUN_KEY, agg_func(value).alias(output_col)
        ),
        list(SCOPE_RUN_KEY),
    )
    return matched.groupBy(df.drop("scope").columns).agg(
        agg_func(col(output_col)).alias(output_col)
    )
