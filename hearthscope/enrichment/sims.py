"""Detect multi-SIM devices and find each device's main mobile carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import filter_cellular_with_carrier
from hearthscope.functions.ordering import first_by, desc_sort_key
from hearthscope.functions.values import is_addressable, total
from hearthscope.operators.joins import skew_join


def multi_sim_devices(connections: DataFrame) -> DataFrame:
    """Return devices seen on two or more mobile carriers, with the count as `sims`. Switching carriers counts too."""
    return (
        filter_cellular_with_carrier(connections)
        .filter(F.col("ifa").isNotNull())
        .groupBy("ifa")
        .agg(F.count_distinct("carrier").alias("sims"), F.lit(1).alias("dual_sim"))
        .filter(F.col("sims") >= 2)
    )


def count_multi_sim_per_household(
    segments: DataFrame, connections: DataFrame
) -> DataFrame:
    """Count multi-SIM segment rows and distinct devices per segment and household, omitting groups with none."""
    return (
        skew_join(segments, multi_sim_devices(connections), "ifa", "left_semi")
        .groupBy("segment", "household_id")
        .agg(
            F.count("*").alias("sum_dual_sim"),
            F.count_distinct("ifa").alias("n_devices"),
        )
    )


def aggregate_carrier_volumes(connections: DataFrame) -> DataFrame:
    """Sum request volume as `sum_brq` per addressable device, month and mobile carrier."""
    cellular = filter_cellular_with_carrier(connections).filter(is_addressable())
    return cellular.groupBy("ifa", "data_month", "carrier").agg(
        total("connection_brq").alias("sum_brq")
    )


def get_monthly_main_carriers(connections: DataFrame) -> DataFrame:
    """Return each device's top mobile carrier by request volume per month, breaking ties by name.

    `is_current` flags the device's latest month.
    """
    # Each device has few rows after aggregation, and one repartition by device serves both the groupBy and the window.
    volumes = aggregate_carrier_volumes(connections).repartition("ifa")
    main_carriers = volumes.groupBy("ifa", "data_month").agg(
        first_by("carrier", desc_sort_key("sum_brq"), F.col("carrier")).alias(
            "carrier"
        ),
        F.max("sum_brq").alias("sum_brq"),
        F.count("*").alias("n_carriers"),
    )
    return main_carriers.withColumn(
        "is_current",
        F.col("data_month") == F.max("data_month").over(Window.partitionBy("ifa")),
    )


def current_carriers(connections: DataFrame) -> DataFrame:
    """Return each device's current `carrier`: the one with the most requests in its latest month."""
    current_carrier = first_by(
        "carrier",
        desc_sort_key(F.col("data_month").cast("int")),
        desc_sort_key("sum_brq"),
        F.col("carrier"),
    )
    return (
        aggregate_carrier_volumes(connections)
        .groupBy("ifa")
        .agg(current_carrier.alias("carrier"))
    )
