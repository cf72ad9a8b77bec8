"""Data quality checks on the raw sources in `data_dir`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hearthscope.enrichment.connections import filter_connected_records
from hearthscope.plans.market import Market
from hearthscope.quality import profiling
from hearthscope.quality.reliability import estimate_segment_membership
from hearthscope.quality.validation import LISTING_KEY, run_validation
from hearthscope.segments.members import select_valid_bands
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.readers import open_sources
from hearthscope.sources.schemas import AFFLUENCE, AGES, APPS, TELCO
from hearthscope.sources.workspace import new_run_folder


def validate_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined household rows, each with the first validation check it failed."""
    rejected = run_validation(
        open_sources(spark, data_dir), new_run_folder(spark, "validation")
    )
    return rejected.select(*LISTING_KEY, "household_size", "home_state", "reason")


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, duplicates, late rows and invalid values in each delivery of the four device sources."""
    sources = open_sources(spark, data_dir)
    profiles = (
        profiling.profile_deliveries(sources.read(source), source)
        for source in profiling.DEVICE_SOURCES
    )
    return reduce(DataFrame.unionByName, profiles)


def source_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each segment's devices present in each source, to show the coverage gaps in the reports."""
    market = Market.open(spark, data_dir, settings)
    sources = {
        "age": market.bands,
        "connections": filter_connected_records(market.telco),
        "affluence": market.affluence,
        "apps": market.apps,
    }
    return profiling.source_coverage(market.segment_devices, sources)


def age_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and declared age bands for each model run, since all segments depend on the predictions."""
    return profiling.compute_age_confusion(open_sources(spark, data_dir).read(AGES))


def segment_reliability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each segment's true and correctly assigned household counts from the age model's error rates."""
    market = Market.open(spark, data_dir, settings)
    declared = select_valid_bands(market.sources.read(AGES, settings.country), "label")
    return estimate_segment_membership(
        market.members, market.segments, market.bands, declared, settings.rules
    )


def device_id_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure advertising ID retention. ID churn limits how far apart the periods of joined sources can be."""
    sources = open_sources(spark, data_dir)
    return profiling.compute_id_retention(
        [sources.read(source, settings.country) for source in (TELCO, AFFLUENCE, APPS)]
    )
