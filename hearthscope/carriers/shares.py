"""Carrier market share, fixed-mobile bundle share and Wi-Fi offload metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import CELLULAR, WIFI, is_connection_type
from hearthscope.functions.periods import month_index
from hearthscope.functions.values import (
    is_addressable,
    is_known_state,
    share_within_group,
    total,
)
from hearthscope.operators.joins import skew_join


def compute_share_by_state(
    segments: DataFrame, current_carriers: DataFrame
) -> DataFrame:
    """Compute each carrier's device count, share and rank per segment and known home state. Ties share a rank."""
    group_keys = ["segment", "home_state"]
    devices = segments.filter(is_known_state()).select(*group_keys, "ifa").distinct()
    return (
        skew_join(devices, current_carriers, "ifa")
        .groupBy(*group_keys, "carrier")
        .agg(F.count("*").alias("n_devices"))
        .select(
            "*",
            share_within_group("n_devices", *group_keys).alias("share"),
            F.rank()
            .over(Window.partitionBy(*group_keys).orderBy(F.desc("n_devices")))
            .alias("place"),
        )
    )


def fixed_mobile_bundles(household_profiles: DataFrame) -> DataFrame:
    """Count households by decision maker's carrier and home ISP. `home_isp` is null if no ISP was observed."""
    return (
        household_profiles.filter(F.col("carrier").isNotNull())
        .groupBy("carrier", "home_isp")
        .agg(F.count("*").alias("n_households"), F.sum("n_devices").alias("n_devices"))
        .select(
            "*",
            share_within_group("n_households", "carrier").alias("share"),
            F.col("carrier").eqNullSafe(F.col("home_isp")).alias("same_provider"),
        )
    )


def compute_wifi_offload(
    segment_devices: DataFrame, connections: DataFrame
) -> DataFrame:
    """Sum Wi-Fi and cellular requests per segment and month, with the Wi-Fi share for that and the previous month."""
    device_months = (
        connections.filter(
            is_addressable() & (is_connection_type(WIFI) | is_connection_type(CELLULAR))
        )
        .groupBy("ifa", "data_month")
        .agg(
            total(F.when(is_connection_type(WIFI), F.col("connection_brq"))).alias(
                "wifi_brq"
            ),
            total(F.when(is_connection_type(CELLULAR), F.col("connection_brq"))).alias(
                "cellular_brq"
            ),
        )
    )
    previous_month_window = (
        Window.partitionBy("segment")
        .orderBy(month_index("data_month"))
        .rangeBetween(-1, -1)
    )
    return (
        segment_devices.join(device_months, "ifa")
        .groupBy("segment", "data_month")
        .agg(
            F.sum("wifi_brq").alias("wifi_brq"),
            F.sum("cellular_brq").alias("cellular_brq"),
        )
        .withColumn(
            "wifi_share",
            F.try_divide("wifi_brq", F.col("wifi_brq") + F.col("cellular_brq")),
        )
        .withColumn("previous_share", F.first("wifi_share").over(previous_month_window))
    )
