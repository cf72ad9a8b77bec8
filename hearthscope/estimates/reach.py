"""Estimate distinct device and household counts with HyperLogLog sketches, which merge without shuffling any ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import CELLULAR, WIFI
from hearthscope.functions.values import is_addressable, string_array_literal
from hearthscope.operators.joins import skew_join

# 2^15 registers: at most 32 KB per sketch, for a standard error of about 0.6%.
SKETCH_LG_CONFIG_K = 15

NETWORK_KEY = ["carrier", "carrier_con_type"]


def sketch_agg(col_name: str) -> Column:
    """Aggregate a column into an HLL sketch. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(col_name), SKETCH_LG_CONFIG_K)


def estimate_segment_reach(
    segments: DataFrame, categories_used: DataFrame
) -> DataFrame:
    """Estimate the distinct devices and households reached per segment and app category."""
    return (
        skew_join(segments, categories_used, "ifa")
        .groupBy("segment", "app_l1_name")
        .agg(
            F.hll_sketch_estimate(sketch_agg("ifa")).alias("est_devices"),
            F.hll_sketch_estimate(sketch_agg("household_id")).alias("est_households"),
        )
    )


def build_monthly_carrier_sketches(connections: DataFrame) -> DataFrame:
    """Build one `devices` sketch per month, carrier and connection type, for cellular and Wi-Fi networks."""
    is_eligible = (
        is_addressable()
        & F.col("carrier").isNotNull()
        & F.col("carrier_con_type").isin(CELLULAR, WIFI)
    )
    return (
        connections.filter(is_eligible)
        .groupBy("data_month", *NETWORK_KEY)
        .agg(sketch_agg("ifa").alias("devices"))
    )


def estimate_carrier_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each network's distinct devices over every range of months by merging the monthly sketches."""
    months = [
        row.data_month for row in sketches.select("data_month").distinct().collect()
    ]
    exploded_months = F.explode(string_array_literal(months))
    return (
        sketches.withColumn("from_month", exploded_months)
        .filter(F.col("from_month") <= F.col("data_month"))
        .withColumn("to_month", exploded_months)
        .filter(F.col("data_month") <= F.col("to_month"))
        .groupBy("from_month", "to_month", *NETWORK_KEY)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("est_devices"))
    )
