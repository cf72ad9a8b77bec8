"""Segment membership and rule diagnostic queries over the raw sources in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthscope.plans.market import Market
from hearthscope.reports.cohorts import select_cohort
from hearthscope.segments import analysis
from hearthscope.segments.assignment import (
    diff_assignments,
    segment_households,
    build_single_segment,
)
from hearthscope.segments.rules import WIDER_LIFE_STAGES, RuleSet
from hearthscope.settings import DEFAULTS, Settings


def extended_family(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all members of households of size 6-9 with a member aged 35+."""
    return _get_segment_members(
        "extended_family", Market.open(spark, data_dir, settings)
    )


def nuclear_family(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all members of households of size 3-9 with a member aged 35-49, excluding extended families."""
    return _get_segment_members(
        "nuclear_family", Market.open(spark, data_dir, settings)
    )


def starting_family(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all members of households of size 3-9 with a member aged 25-34, excluding extended/nuclear families."""
    return _get_segment_members(
        "starting_family", Market.open(spark, data_dir, settings)
    )


def empty_nesters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return members aged 50+ in households of size 1-2."""
    return _get_segment_members("empty_nesters", Market.open(spark, data_dir, settings))


def housemates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return members aged 18-24 in households of size 3-5, which may also be in a family segment."""
    return _get_segment_members("housemates", Market.open(spark, data_dir, settings))


def couples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return members aged 18-34 in two-person households."""
    return _get_segment_members("couples", Market.open(spark, data_dir, settings))


def singles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return members aged 18-24 in single-person households."""
    return _get_segment_members("singles", Market.open(spark, data_dir, settings))


def compare_segment_rules(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    candidate_rules: RuleSet = WIDER_LIFE_STAGES,
) -> DataFrame:
    """Return the assignments that would be added or removed if `candidate_rules` replaced the configured rules."""
    market = Market.open(spark, data_dir, settings)
    return diff_assignments(
        market.segments,
        segment_households(market.households, market.bands, candidate_rules),
    )


def segment_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the households and devices shared by each segment pair, which a joint campaign would double-count."""
    return analysis.segment_overlap(
        Market.open(spark, data_dir, settings).keep("segments").segments, settings.rules
    )


def unsegmented_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return eligible households that match no rule, with the reason."""
    market = Market.open(spark, data_dir, settings)
    return analysis.unsegmented_households(
        market.members, market.bands, market.segments
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count households per segment transition between consecutive snapshots."""
    market = Market.open(spark, data_dir, settings)
    return analysis.segment_migration(
        market.households, market.bands, market.snapshots, settings.rules
    )


def _get_segment_members(segment: str, market: Market) -> DataFrame:
    if market.settings.stored_segments:
        df = select_cohort(market.segments, segment)
    else:
        df = build_single_segment(
            market.households, market.bands, segment, market.settings.rules
        )
    return df.select("household_id", "ifa").distinct()
