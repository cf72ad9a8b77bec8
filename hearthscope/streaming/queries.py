"""Run each streaming job once over all files in `data_dir`, writing its tables to a new workspace folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.plans.market import Market
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.readers import open_sources
from hearthscope.sources.workspace import new_run_folder
from hearthscope.streaming.devices import (
    CarrierAffluence,
    LatestAffluence,
    MultiSimDevices,
)
from hearthscope.streaming.households import (
    DailySegmentUsage,
    HouseholdWifi,
    SegmentAssignments,
)
from hearthscope.streaming.ingest import ConnectionIngest


def stream_connection_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, devices and requests per country, month and connection type in the ingested connection table."""
    return ConnectionIngest(
        open_sources(spark, data_dir), new_run_folder(spark, "ingest")
    ).catch_up()


def stream_latest_affluence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest affluence estimate across all countries and months."""
    return LatestAffluence(
        open_sources(spark, data_dir), new_run_folder(spark, "affluence")
    ).catch_up()


def stream_multi_sim_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return devices with two or more mobile carriers, and the month in which the second carrier first appeared."""
    return MultiSimDevices(
        open_sources(spark, data_dir), new_run_folder(spark, "multi-sim"), settings
    ).catch_up()


def stream_carrier_affluence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per carrier, month and affluence class by joining two sources that arrive independently."""
    return CarrierAffluence(
        open_sources(spark, data_dir), new_run_folder(spark, "carrier-affluence")
    ).catch_up()


def stream_segment_assignments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each household member's segments after processing all age predictions."""
    return SegmentAssignments(
        open_sources(spark, data_dir), new_run_folder(spark, "assignments"), settings
    ).catch_up()


def stream_household_wifi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segmented household's all-time Wi-Fi flag, when Wi-Fi first appeared and when it was last seen."""
    market = Market.open(spark, data_dir, settings)
    return HouseholdWifi(
        market.sources, new_run_folder(spark, "wifi"), market.segments, settings
    ).catch_up()


def stream_daily_segment_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count app rows and requests per day, segment and category."""
    market = Market.open(spark, data_dir, settings)
    return DailySegmentUsage(
        market.sources, new_run_folder(spark, "daily-usage"), market.segments, settings
    ).catch_up()
