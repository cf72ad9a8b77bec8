"""Household graph queries over the raw sources in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.households import history, identities, links, states, weights
from hearthscope.plans.market import Market
from hearthscope.settings import DEFAULTS, Settings


def membership_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return when each device joined and left each household."""
    market = Market.open(spark, data_dir, settings)
    return history.build_membership_history(market.members, market.snapshots)


def shared_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find devices that belong to multiple households and are therefore overcounted in totals."""
    return links.find_shared_devices(Market.open(spark, data_dir, settings).members)


def duplicate_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of household IDs that share most of their devices and are likely duplicates."""
    return links.duplicate_households(Market.open(spark, data_dir, settings).members)


def linked_household_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find connected components of households linked by shared devices. Campaigns should treat each as one unit."""
    return links.find_linked_clusters(Market.open(spark, data_dir, settings).members)


def resolve_household_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve stable home IDs across renames, splits and merges, assigning each shared device to one home."""
    market = Market.open(spark, data_dir, settings)
    return identities.resolve_identities(
        market.members, market.latest_affluence, market.networks, market.snapshots
    )


def fill_unknown_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing home states from the most common state among each household's devices."""
    market = Market.open(spark, data_dir, settings)
    return states.infer_unknown_states(market.members, market.latest_affluence)


def rake_household_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Weight households with telco data to match the size and state marginals of all eligible households."""
    market = Market.open(spark, data_dir, settings)
    return weights.rake_weights(weights.build_telco_panel(market.members, market.telco))


def weighted_network_penetration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate carrier and ISP penetration across all eligible households from the raked panel."""
    market = Market.open(spark, data_dir, settings)
    panel_weights = weights.rake_weights(
        weights.build_telco_panel(market.members, market.telco)
    )
    return weights.estimate_network_penetration(
        panel_weights, market.members, market.networks
    )
