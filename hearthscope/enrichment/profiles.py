"""Build denormalized targeting profiles, with one row per device or household."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import (
    WIFI,
    is_connection_type,
    get_newest_handsets,
)
from hearthscope.functions.ordering import first_by, desc_sort_key
from hearthscope.functions.values import is_addressable, known_state_or_null, total
from hearthscope.operators.joins import skew_join
from hearthscope.segments.assignment import concat_segments
from hearthscope.segments.members import aggregate_band_evidence


def resolve_age_bands(bands: DataFrame) -> DataFrame:
    """Select the most recent `age_band` per device, breaking ties by highest frequency, then youngest band."""
    recency = F.translate("last_run_date", "-", "").cast("int")
    best_band = first_by(
        "age_band", desc_sort_key(recency), desc_sort_key("n_rows"), F.col("age_band")
    )
    return (
        aggregate_band_evidence(bands).groupBy("ifa").agg(best_band.alias("age_band"))
    )


def get_top_app_categories(app_usage: DataFrame) -> DataFrame:
    """Return each device's app category with the most requests as `top_app_category`. Null categories rank last."""
    category = F.col("app_l1_name")
    top_category = first_by(
        category, category.isNull(), desc_sort_key("sum_brq"), category
    )
    return app_usage.groupBy("ifa").agg(top_category.alias("top_app_category"))


def build_device_profiles(
    bands: DataFrame,
    telco: DataFrame,
    latest_affluence: DataFrame,
    app_usage: DataFrame,
    carriers: DataFrame,
    multi_sim: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build one row per addressable device that has an age band, a connection, an affluence estimate or app usage."""
    # Union and aggregate in one shuffle; chained full outer joins would reshuffle the growing result each time.
    attribute_dfs = [
        resolve_age_bands(bands),
        get_newest_handsets(telco, as_of),
        latest_affluence,
        get_top_app_categories(app_usage),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), attribute_dfs
    ).filter(is_addressable())
    attribute_columns = (
        "age_band",
        "handset_age",
        "final_score",
        "final_affluence",
        "top_app_category",
    )
    devices = unioned.groupBy("ifa").agg(
        *(F.max(name).alias(name) for name in attribute_columns)
    )
    return (
        devices.join(carriers, "ifa", "left")
        .join(multi_sim, "ifa", "left")
        .select(
            "ifa",
            "age_band",
            "handset_age",
            "carrier",
            F.coalesce("dual_sim", F.lit(0)).alias("dual_sim"),
            "final_score",
            "final_affluence",
            "top_app_category",
        )
    )


def infer_home_isps(segments: DataFrame, networks: DataFrame) -> DataFrame:
    """Return each household's top Wi-Fi provider by request volume as `home_isp`, breaking ties by name."""
    providers = networks.filter(is_connection_type(WIFI) & F.col("carrier").isNotNull())
    return (
        skew_join(segments.select("household_id", "ifa").distinct(), providers, "ifa")
        .groupBy("household_id", "carrier")
        .agg(total("connection_brq").alias("volume"))
        .groupBy("household_id")
        .agg(
            first_by("carrier", desc_sort_key("volume"), F.col("carrier")).alias(
                "home_isp"
            )
        )
    )


def household_profiles(
    segments: DataFrame,
    wifi: DataFrame,
    decision_makers: DataFrame,
    carriers: DataFrame,
    networks: DataFrame,
) -> DataFrame:
    """Build one row per segmented household, with its decision maker, that device's carrier and the home ISP."""
    households = segments.groupBy("household_id").agg(
        concat_segments().alias("segments"),
        F.max("household_size").alias("household_size"),
        F.min(known_state_or_null()).alias("home_state"),
        F.count_distinct("ifa").alias("n_devices"),
    )
    decision_maker_carriers = skew_join(
        decision_makers, carriers, "ifa", "left"
    ).withColumnRenamed("ifa", "decision_maker_ifa")
    return (
        households.join(wifi.select("household_id", "has_wifi"), "household_id", "left")
        .join(decision_maker_carriers, "household_id", "left")
        .join(infer_home_isps(segments, networks), "household_id", "left")
    )
