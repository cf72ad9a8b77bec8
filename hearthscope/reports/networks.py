"""Network usage reports by cohort. `networks` is the output of `aggregate_device_networks`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import CELLULAR, WIFI, is_connection_type
from hearthscope.enrichment.sims import count_multi_sim_per_household
from hearthscope.enrichment.wifi import filter_without_wifi
from hearthscope.functions.values import round_to_whole_decimal
from hearthscope.operators.joins import skew_join
from hearthscope.operators.ranking import top_k
from hearthscope.reports.cohorts import (
    group_by_cohort,
    get_cohort_keys,
    count_distinct_devices,
    count_distinct_households,
    weighted_sum,
)


def mobile_carriers(
    cohorts: DataFrame, networks: DataFrame, k: int | None = 20
) -> DataFrame:
    """Return each cohort's top `k` mobile carriers by device count. A device counts toward each of its carriers."""
    return _top_carriers(cohorts, networks.filter(is_connection_type(CELLULAR)), k)


def home_isps(cohorts: DataFrame, networks: DataFrame, k: int | None = 20) -> DataFrame:
    """Return each cohort's top `k` Wi-Fi providers by device count. A device counts toward each of its providers."""
    return _top_carriers(cohorts, networks.filter(is_connection_type(WIFI)), k)


def _top_carriers(cohorts: DataFrame, networks: DataFrame, k: int | None) -> DataFrame:
    carrier_counts = group_by_cohort(cohorts, networks, "carrier").agg(
        count_distinct_devices()
    )
    return top_k(carrier_counts, get_cohort_keys(cohorts), "n_devices", "carrier", k)


def multi_sim_households(segments: DataFrame, networks: DataFrame) -> DataFrame:
    """Count each segment's households with at least one multi-SIM device, and those with at least two."""
    return (
        count_multi_sim_per_household(segments, networks)
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_households"),
            F.count_if(F.col("n_devices") >= 2).alias("n_households_two_plus"),
        )
    )


def connection_counts(cohorts: DataFrame, handsets: DataFrame) -> DataFrame:
    """Sum the Wi-Fi and cellular connection counters, at both connection grain and telco record grain."""
    return group_by_cohort(cohorts, handsets).agg(
        weighted_sum("wifi_by_connection").alias("wifi_connections_count"),
        weighted_sum("cel_by_connection").alias("cel_connections_count"),
        weighted_sum("wifi_by_record").alias("wifi_by_record"),
        weighted_sum("cel_by_record").alias("cel_by_record"),
    )


def requests_by_connection_type(cohorts: DataFrame, networks: DataFrame) -> DataFrame:
    """Sum request volume per connection type, then round each total to a whole number."""
    grouped = group_by_cohort(cohorts, networks, "carrier_con_type")
    return grouped.agg(
        round_to_whole_decimal(weighted_sum("connection_brq")).alias("sum_brq")
    )


def no_wifi_connection_types(
    segments: DataFrame, wifi: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return the distinct connection types of each segment's households without Wi-Fi. `WIFI` should never appear."""
    return (
        _get_no_wifi_networks(segments, wifi, networks)
        .select("segment", "carrier_con_type")
        .distinct()
    )


def no_wifi_reach(
    segments: DataFrame, wifi: DataFrame, networks: DataFrame
) -> DataFrame:
    """Count each segment's observed devices in households without Wi-Fi, and the households they belong to."""
    return (
        _get_no_wifi_networks(segments, wifi, networks)
        .groupBy("segment")
        .agg(count_distinct_devices(), count_distinct_households())
    )


def _get_no_wifi_networks(
    segments: DataFrame, wifi: DataFrame, networks: DataFrame
) -> DataFrame:
    return skew_join(
        filter_without_wifi(segments, wifi),
        networks.select("ifa", "carrier_con_type").distinct(),
        "ifa",
    )
