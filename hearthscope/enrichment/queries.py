"""Device and household enrichment queries over the raw sources in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.enrichment import connections, profiles, sims
from hearthscope.plans.market import Market
from hearthscope.settings import DEFAULTS, Settings


def derive_device_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each handset's release date and age in months, parsed from free text."""
    return connections.compute_device_ages(
        Market.open(spark, data_dir, settings).telco, settings.as_of
    )


def household_wifi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return whether each segmented household has Wi-Fi at home, and whether that was observed or assumed."""
    return Market.open(spark, data_dir, settings).wifi


def multi_sim_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the devices seen on two or more mobile carriers."""
    return sims.multi_sim_devices(Market.open(spark, data_dir, settings).connections)


def multi_sim_per_household(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count multi-SIM devices per segment and household."""
    market = Market.open(spark, data_dir, settings)
    return sims.count_multi_sim_per_household(market.segments, market.connections)


def monthly_main_carrier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each device's top mobile carrier by request volume for every delivered month."""
    return Market.open(spark, data_dir, settings).main_carriers


def device_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a targeting profile per device: age band, handset age, carrier, affluence and top app category."""
    market = Market.open(spark, data_dir, settings)
    return profiles.build_device_profiles(
        market.bands,
        market.telco,
        market.latest_affluence,
        market.app_requests,
        market.current_carriers,
        sims.multi_sim_devices(market.connections),
        settings.as_of,
    )


def household_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a targeting profile per segmented household: segments, decision maker, carrier and ISP."""
    return Market.open(spark, data_dir, settings).keep("segments").household_profiles
