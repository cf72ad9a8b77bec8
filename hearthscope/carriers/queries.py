"""Carrier market queries over the raw sources in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.carriers import shares, switching
from hearthscope.plans.market import Market
from hearthscope.settings import DEFAULTS, Settings


def carrier_switch_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count month-to-month device transitions between mobile carriers."""
    return switching.build_switch_matrix(
        Market.open(spark, data_dir, settings).main_carriers
    )


def project_carrier_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each segment's carrier shares over the next twelve months at the observed switching rates."""
    market = Market.open(spark, data_dir, settings).keep(
        "segment_devices", "main_carriers"
    )
    return switching.project_shares(market.segment_devices, market.main_carriers)


def multi_sim_or_switcher(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify multi-carrier devices as multi-SIM or switchers by comparing the first and last telco months."""
    connections = Market.open(spark, data_dir, settings).connections
    return switching.classify_sim_patterns(
        connections, min(settings.telco_months), max(settings.telco_months)
    )


def carrier_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the device overlap between pairs of mobile carriers in each segment."""
    market = Market.open(spark, data_dir, settings)
    return switching.carrier_pairs(market.segment_devices, market.networks)


def carrier_share_by_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each mobile carrier's market share per segment and home state."""
    market = Market.open(spark, data_dir, settings)
    return shares.compute_share_by_state(market.segments, market.current_carriers)


def fixed_mobile_bundles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count households by decision maker's carrier and home ISP, to size bundle offers."""
    return shares.fixed_mobile_bundles(
        Market.open(spark, data_dir, settings).keep("segments").household_profiles
    )


def wifi_offload_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly share of each segment's traffic that uses Wi-Fi instead of cellular networks."""
    market = Market.open(spark, data_dir, settings)
    return shares.compute_wifi_offload(
        market.segment_devices, market.connection_history
    )
