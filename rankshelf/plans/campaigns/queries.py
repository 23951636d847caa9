"""Entry points for running campaign reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rankshelf.plans.campaigns import delivery, effect, ledger, returns
from rankshelf.plans.collection.watchlists import Watchlists
from rankshelf.sources.inputs import Inputs


def campaign_rank_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rank during each campaign with the preceding period of equal length."""
    inputs = Inputs.tuned(spark, data_dir)
    return returns.compute_rank_lift(inputs.ad_campaigns, inputs.positions)


def campaign_cost_per_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cost per attributed impression."""
    inputs = Inputs.tuned(spark, data_dir)
    return returns.cost_per_impression(inputs.ad_campaigns, inputs.positions)


def campaign_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's rank effect and uncertainty, controlling for price, daily seasonality and market."""
    inputs = Inputs.tuned(spark, data_dir)
    return effect.causal_effect(inputs.ad_campaigns, inputs.positions)


def campaign_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit campaigns for invalid periods and duplicate bookings, and explain why any had no impressions."""
    inputs = Inputs.tuned(spark, data_dir)
    return delivery.delivery_audit(
        inputs.ad_campaigns, inputs.positions, Watchlists.read(inputs)
    )


def daily_ad_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's daily spend alongside its paid and organic visibility."""
    inputs = Inputs.tuned(spark, data_dir)
    return ledger.build_daily_ledger(inputs.ad_campaigns, inputs.positions)
