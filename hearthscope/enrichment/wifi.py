"""Infer whether a household has Wi-Fi at home from the connections of its segmented devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import WIFI, is_connection_type
from hearthscope.functions.values import indicator
from hearthscope.operators.joins import skew_join


def household_wifi(
    segments: DataFrame, connections: DataFrame, default_has_wifi: int | None = 1
) -> DataFrame:
    """Return `has_wifi` per segmented household, and whether any of its devices was `observed` on a network.

    An observed household has `has_wifi` 0 only if none of its connections was Wi-Fi. Households with no connections
    get `default_has_wifi`; the default of 1 excludes them from broadband campaigns.
    """
    devices = connections.groupBy("ifa").agg(
        F.max(indicator(is_connection_type(WIFI))).alias("on_wifi")
    )
    any_on_wifi = F.max("on_wifi")
    return (
        skew_join(segments.select("household_id", "ifa"), devices, "ifa", "left")
        .groupBy("household_id")
        .agg(
            F.coalesce(any_on_wifi, F.lit(default_has_wifi)).alias("has_wifi"),
            any_on_wifi.isNotNull().alias("observed"),
        )
    )


def with_wifi_flag(df: DataFrame, wifi: DataFrame) -> DataFrame:
    """Add the household's `has_wifi` to each row. There is one flag per household, so the join does not fan out."""
    return skew_join(
        df, wifi.select("household_id", "has_wifi"), "household_id", "left"
    )


def filter_without_wifi(df: DataFrame, wifi: DataFrame) -> DataFrame:
    """Return the rows of households that are known to lack Wi-Fi."""
    return skew_join(
        df, wifi.filter(F.col("has_wifi") == 0), "household_id", "left_semi"
    )
