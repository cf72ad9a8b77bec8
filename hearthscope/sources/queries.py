"""Load raw sources from their delivery folders and normalize them for downstream jobs.

If `data_dir` contains flat tables, they are first partitioned into delivery folders in the workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.enrichment.apps import aggregate_app_usage
from hearthscope.enrichment.connections import BASE_RECORD_COLUMNS, flatten_connections
from hearthscope.plans.market import Market
from hearthscope.segments.members import aggregate_band_evidence
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.layout import prepare_delivery_folders
from hearthscope.sources.schemas import AFFLUENCE, AGES, APPS, HOUSEHOLDS, TELCO


def load_household_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the member devices of eligible households for the configured snapshot, or all snapshots if unset."""
    return Market(
        prepare_delivery_folders(spark, data_dir, settings, HOUSEHOLDS), settings
    ).members


def load_age_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load each device's age bands for the configured age period, with row counts and latest model run dates."""
    return aggregate_band_evidence(
        Market(
            prepare_delivery_folders(spark, data_dir, settings, AGES), settings
        ).bands
    )


def preview_age_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, n_rows: int = 5
) -> DataFrame:
    """Preview up to `n_rows` arbitrary raw age rows, including invalid ones; the scan stops at the limit."""
    return Market.open(spark, data_dir, settings).read(AGES).limit(n_rows)


def load_connections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load telco records flattened to one row per observed network, with handset columns and record counters."""
    sources = prepare_delivery_folders(
        spark, data_dir, settings, TELCO, also=["device_model"]
    )
    return flatten_connections(Market(sources, settings).telco)


def load_narrow_connections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load one row per observed network, pruning handset columns and counters from the scan."""
    return flatten_connections(
        Market.open(spark, data_dir, settings).telco, BASE_RECORD_COLUMNS
    )


def load_latest_affluence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the latest affluence estimate per device, deriving the month from the partition path."""
    return Market(
        prepare_delivery_folders(spark, data_dir, settings, AFFLUENCE), settings
    ).latest_affluence


def load_app_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load app usage aggregated by device and category."""
    return aggregate_app_usage(
        Market(prepare_delivery_folders(spark, data_dir, settings, APPS), settings).apps
    )
