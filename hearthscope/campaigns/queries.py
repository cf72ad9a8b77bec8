"""Campaign planning queries over the raw sources in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.campaigns import audiences, coverage, interests, prospects
from hearthscope.enrichment.connections import get_newest_handsets
from hearthscope.enrichment.wifi import with_wifi_flag
from hearthscope.plans.market import Market
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.workspace import new_run_folder


def segment_audience_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute audience sizes for every combination of segment, state, affluence class and role."""
    return audiences.build_audience_cube(
        Market.open(spark, data_dir, settings)
        .keep("scored_members")
        .keep("roles")
        .roles
    )


def campaign_control_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, seed: int = 0
) -> DataFrame:
    """Hold out a reproducible random 10% of each segment's households to measure campaign lift."""
    return audiences.assign_control_groups(
        Market.open(spark, data_dir, settings).segments, seed=seed
    )


def export_audiences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export device lists per segment, role and Wi-Fi flag to the workspace and read them back."""
    market = (
        Market.open(spark, data_dir, settings).keep("segments").keep("scored_members")
    )
    return audiences.export_audience_lists(
        with_wifi_flag(market.roles, market.wifi), new_run_folder(spark, "audiences")
    )


def broadband_prospects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank households without Wi-Fi by cellular traffic, with the device to target for home broadband offers."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    return prospects.broadband_prospects(
        market.segments, market.wifi, market.decision_makers, market.connections
    )


def handset_upgrade_audience(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find decision makers whose newest handset is at least two years old."""
    market = Market.open(spark, data_dir, settings).keep("scored_members")
    handsets = get_newest_handsets(market.telco, settings.as_of)
    return prospects.build_upgrade_audience(
        market.roles, handsets, market.current_carriers
    )


def family_plan_prospects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find families on multiple carriers, as family plan prospects for the decision maker's carrier."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    family_segments = [rule.name for rule in settings.rules.household_rules]
    return prospects.family_plan_prospects(
        market.segments,
        market.decision_makers,
        market.current_carriers,
        family_segments,
    )


def win_back_audience(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find members who just churned from a carrier that others in their household still use."""
    market = Market.open(spark, data_dir, settings).keep("main_carriers")
    return prospects.build_win_back_audience(market.segments, market.main_carriers)


def segment_active_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's app activity by hour of day, for campaign scheduling."""
    market = Market.open(spark, data_dir, settings)
    return interests.compute_hourly_activity(market.segment_devices, market.apps)


def app_affinity_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each segment's app category affinity relative to all segmented devices."""
    market = Market.open(spark, data_dir, settings)
    return interests.affinity_index(market.segments, market.categories_used)


def app_category_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine association rules for app categories that co-occur within households, for cross-promotion."""
    market = Market.open(spark, data_dir, settings)
    return interests.mine_association_rules(market.members, market.categories_used)


def plan_app_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, n_picks: int = 20
) -> DataFrame:
    """Greedily select the apps with the highest incremental household reach for each segment."""
    market = Market.open(spark, data_dir, settings).keep("segments")
    return coverage.plan_reach(market.segments, market.apps, n_picks)
