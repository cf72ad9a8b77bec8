"""Identify prospects for broadband, handset upgrade, family plan and win-back offers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.carriers.switching import get_carrier_transitions
from hearthscope.enrichment.connections import CELLULAR, is_connection_type
from hearthscope.enrichment.wifi import filter_without_wifi
from hearthscope.functions.ordering import first_by, desc_sort_key
from hearthscope.functions.values import is_addressable, total
from hearthscope.operators.joins import skew_join
from hearthscope.operators.ranking import rank_descending
from hearthscope.reports.cohorts import (
    count_distinct_devices,
    count_distinct_households,
    select_cohort,
)
from hearthscope.sources.workspace import materialize


def broadband_prospects(
    segments: DataFrame,
    wifi: DataFrame,
    decision_makers: DataFrame,
    connections: DataFrame,
) -> DataFrame:
    """Rank households that have no Wi-Fi and an addressable decision maker by their total cellular traffic."""
    traffic = (
        connections.filter(is_connection_type(CELLULAR))
        .groupBy("ifa")
        .agg(F.sum("connection_brq").alias("volume"))
    )
    devices = (
        filter_without_wifi(segments, wifi).select("household_id", "ifa").distinct()
    )
    household_traffic = (
        skew_join(devices, traffic, "ifa", "left")
        .groupBy("household_id")
        .agg(F.count("*").alias("n_devices"), total("volume").alias("cellular_brq"))
    )
    prospects = materialize(
        decision_makers.filter(is_addressable()).join(household_traffic, "household_id")
    )
    return rank_descending(prospects, "cellular_brq", "place")


def build_upgrade_audience(
    roles: DataFrame,
    newest_handsets: DataFrame,
    current_carriers: DataFrame,
    min_age_months: int = 24,
) -> DataFrame:
    """Return each segment's addressable decision makers whose newest handset is at least `min_age_months` old."""
    decision_makers = select_cohort(roles, decision_maker=1).filter(is_addressable())
    return (
        decision_makers.groupBy("segment", "ifa", "final_affluence")
        .agg(count_distinct_households())
        .join(newest_handsets.filter(F.col("handset_age") >= min_age_months), "ifa")
        .join(current_carriers, "ifa", "left")
        .select(
            "segment",
            "ifa",
            "handset_age",
            "final_affluence",
            "carrier",
            "n_households",
        )
    )


def family_plan_prospects(
    segments: DataFrame,
    decision_makers: DataFrame,
    current_carriers: DataFrame,
    family_segments: Sequence[str],
) -> DataFrame:
    """Find families with members on a different carrier from the decision maker, and the top competitor by devices."""
    families = segments.filter(F.col("segment").isin(list(family_segments)))
    carrier_counts = (
        skew_join(families, current_carriers, "ifa")
        .groupBy("household_id", "segment", F.col("carrier").alias("member_carrier"))
        .agg(count_distinct_devices())
    )
    decision_maker_carriers = skew_join(
        decision_makers.select("household_id", "ifa"), current_carriers, "ifa"
    )
    is_same_carrier = F.col("member_carrier") == F.col("carrier")
    return (
        skew_join(carrier_counts, decision_maker_carriers, "household_id")
        .groupBy("household_id", "segment", "ifa", "carrier")
        .agg(
            (total(F.when(is_same_carrier, F.col("n_devices"))) - 1).alias("n_same"),
            total(F.when(~is_same_carrier, F.col("n_devices"))).alias("n_other"),
            first_by(
                "member_carrier",
                is_same_carrier,
                desc_sort_key("n_devices"),
                F.col("member_carrier"),
            ).alias("top_rival"),
        )
        .filter(F.col("n_other") > 0)
    )


def build_win_back_audience(segments: DataFrame, main_carriers: DataFrame) -> DataFrame:
    """Find members who switched carrier in their latest month while others in the household still use the old one.

    `n_still_there` is the number of members on the old carrier. `main_carriers` is read twice.
    """
    current_carriers = main_carriers.filter("is_current").select(
        "ifa", "data_month", "carrier"
    )
    latest_transitions = current_carriers.join(
        get_carrier_transitions(main_carriers), ["ifa", "data_month"], "left"
    )
    members = materialize(
        skew_join(
            segments.select("household_id", "ifa").distinct(), latest_transitions, "ifa"
        )
    )
    carrier_counts = members.groupBy(
        "household_id", F.col("carrier").alias("from_carrier")
    ).agg(F.count("*").alias("n_still_there"))
    churned_members = members.filter(F.col("from_carrier") != F.col("to_carrier"))
    return skew_join(
        churned_members, carrier_counts, ["household_id", "from_carrier"]
    ).select(
        "household_id",
        "ifa",
        "from_carrier",
        "to_carrier",
        F.col("data_month").alias("left_in"),
        "n_still_there",
    )
