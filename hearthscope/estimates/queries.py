"""Fast approximate queries with bounded error over the raw sources in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.estimates import distributions, reach
from hearthscope.plans.market import Market
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.readers import open_sources
from hearthscope.sources.schemas import APPS
from hearthscope.sources.stored import StoredTable
from hearthscope.sources.workspace import new_run_folder


def approx_segment_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how many devices and households a campaign reaches per segment and app category."""
    market = Market.open(spark, data_dir, settings)
    return reach.estimate_segment_reach(market.segments, market.categories_used)


def approx_carrier_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each carrier's distinct devices over every range of months, using small stored monthly sketches."""
    sketches = StoredTable(
        spark, new_run_folder(spark, "carrier-sketches"), partition_by=["data_month"]
    )
    sketches.replace(
        reach.build_monthly_carrier_sketches(
            Market.open(spark, data_dir, settings).connection_history
        )
    )
    return reach.estimate_carrier_reach(sketches.read())


def approx_affluence_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate affluence score percentiles per segment and role."""
    return distributions.estimate_affluence_quantiles(
        Market.open(spark, data_dir, settings).keep("scored_members").roles
    )


def approx_top_apps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each month's most frequent apps without computing an exact count for every app."""
    return distributions.find_frequent_apps(
        open_sources(spark, data_dir).read(APPS, settings.country)
    )


def approx_heavy_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find roughly the top 1% of devices by monthly requests, which includes bot-like ids that skew usage reports."""
    return distributions.find_heavy_devices(
        open_sources(spark, data_dir).read(APPS, settings.country)
    )
