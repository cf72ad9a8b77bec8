"""Standalone queries that compute each per-segment report from the raw sources in `data_dir`.

To run all reports, use the report job, which computes segments, roles and device summaries only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.plans.market import Market
from hearthscope.reports import apps, handsets, households, legacy, networks
from hearthscope.settings import DEFAULTS, Settings


def eligible_household_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the households eligible for segmentation. Does not require age data."""
    return households.eligible_household_count(
        Market.open(spark, data_dir, settings).members
    )


def segment_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count eligible households and the segment table's rows, households and devices."""
    market = Market.open(spark, data_dir, settings)
    return households.segment_totals(market.members, market.segments)


def segment_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count households and devices in each life-stage segment."""
    return households.segment_sizes(Market.open(spark, data_dir, settings).segments)


def role_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count households and devices per segment, split into decision makers and other members."""
    return households.role_counts(
        Market.open(spark, data_dir, settings).keep_role_inputs().roles
    )


def avg_household_size(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's mean household size, averaged over members and over households."""
    return households.avg_household_size(
        Market.open(spark, data_dir, settings).segments
    )


def affluence_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each segment's devices by latest affluence class."""
    return households.affluence_mix(
        Market.open(spark, data_dir, settings).scored_members, settings.top_k
    )


def top_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's top home states by household count."""
    return households.top_states(
        Market.open(spark, data_dir, settings).scored_members, settings.top_k
    )


def known_state_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each segment's households with a known state, as the denominator for regional shares."""
    return households.known_state_households(
        Market.open(spark, data_dir, settings).segments
    )


def mobile_carriers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top mobile carriers by device count per segment and role."""
    market = Market.open(spark, data_dir, settings).keep_role_inputs()
    return networks.mobile_carriers(
        market.role_devices, market.networks, settings.top_k
    )


def multi_sim_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each segment's households with at least one multi-SIM device, and those with at least two."""
    market = Market.open(spark, data_dir, settings)
    return networks.multi_sim_households(market.segments, market.connections)


def avg_device_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean handset age in months per segment and role."""
    market = Market.open(spark, data_dir, settings).keep_role_inputs()
    return handsets.avg_device_age(market.role_devices, market.handsets)


def device_category_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the device category breakdown per segment and role."""
    market = Market.open(spark, data_dir, settings).keep_role_inputs()
    return handsets.device_category_mix(
        market.role_devices, market.handsets, settings.top_k
    )


def device_vendor_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top handset vendors per segment and role."""
    market = Market.open(spark, data_dir, settings).keep_role_inputs()
    return handsets.device_vendor_mix(
        market.role_devices, market.handsets, settings.top_k
    )


def platform_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the OS platform breakdown per segment and role."""
    market = Market.open(spark, data_dir, settings).keep_role_inputs()
    return handsets.platform_mix(market.role_devices, market.handsets, settings.top_k)


def top_app_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top app categories by request count per segment and role."""
    market = Market.open(spark, data_dir, settings).keep_role_inputs()
    return apps.top_app_categories(
        market.role_devices, market.app_requests, settings.top_k
    )


def app_request_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum app requests per segment and role."""
    market = Market.open(spark, data_dir, settings).keep_role_inputs()
    return apps.app_request_totals(market.role_devices, market.app_requests)


def connection_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count Wi-Fi and cellular connections per segment."""
    market = Market.open(spark, data_dir, settings)
    return networks.connection_counts(market.segment_devices, market.handsets)


def requests_by_connection_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum request volume per segment and connection type."""
    market = Market.open(spark, data_dir, settings)
    return networks.requests_by_connection_type(market.segment_devices, market.networks)


def home_isps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's top Wi-Fi providers by device count."""
    market = Market.open(spark, data_dir, settings)
    return networks.home_isps(market.segment_devices, market.networks, settings.top_k)


def no_wifi_connection_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the connection types used by households without Wi-Fi, as a sanity check on the Wi-Fi flag."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    return networks.no_wifi_connection_types(
        market.segments, market.wifi, market.connections
    )


def no_wifi_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each segment's devices and households without home Wi-Fi."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    return networks.no_wifi_reach(market.segments, market.wifi, market.connections)


def reconcile_legacy_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy and current value of every report figure, with their difference and its possible causes."""
    return legacy.reconcile(Market.open(spark, data_dir, settings))
