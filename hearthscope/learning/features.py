"""Model features in long format: device or household key, `feature` and `value`. Missing features are treated as 0."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import with_device_age
from hearthscope.functions.periods import utc_hour
from hearthscope.functions.values import is_addressable, known_state_or_null
from hearthscope.operators.joins import skew_join
from hearthscope.segments.members import addressable_members

HOURS_PER_DAY_PART = 3


def numeric_feature(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("feature"), value.cast("double").alias("value"))


def categorical_feature(
    prefix: str, category: Column | str, value: Column | None = None
) -> Column:
    """Encode each category as its own feature, such as `vendor=Acme`. The value defaults to 1 (one-hot encoding)."""
    value = F.lit(1) if value is None else value
    return F.struct(
        F.concat(F.lit(f"{prefix}="), category).alias("feature"),
        value.cast("double").alias("value"),
    )


def explode_features(
    df: DataFrame, key_cols: Sequence[str], *features: Column
) -> DataFrame:
    """Explode each row's features into long format, dropping those with a null name or value."""
    return df.select(*key_cols, F.inline(F.array(*features))).dropna(
        subset=["feature", "value"]
    )


def union_features(*feature_tables: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, feature_tables)


def _aggregate_device_features(
    df: DataFrame, agg_expr: Column, *features: Column
) -> DataFrame:
    exploded = explode_features(df.filter(is_addressable()), ["ifa"], *features)
    return exploded.groupBy("ifa", "feature").agg(agg_expr.alias("value"))


def build_app_features(apps: DataFrame) -> DataFrame:
    """Count each device's usage by app category and by UTC daypart, log-scaled to limit the effect of bots."""
    day_part = F.floor(utc_hour("seen_at") / HOURS_PER_DAY_PART)
    return _aggregate_device_features(
        apps,
        F.log1p(F.count("*")),
        categorical_feature("app", "app_l1_name"),
        categorical_feature("day_part", day_part),
    )


def build_handset_features(telco: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build handset vendor, platform, category and age features for each device."""
    return _aggregate_device_features(
        with_device_age(telco, as_of),
        F.avg("value"),
        categorical_feature("vendor", "device_vendor"),
        categorical_feature("platform", "platform"),
        categorical_feature("handset", "device_category"),
        numeric_feature("handset_age", F.col("device_age")),
        numeric_feature("has_handset_age", F.when(F.col("device_age").isNotNull(), 1)),
    )


def build_network_features(connections: DataFrame) -> DataFrame:
    """Build log-scaled request volume features for each device, by connection type and by network."""
    volume = F.greatest("connection_brq", F.lit(0.0))
    return _aggregate_device_features(
        connections,
        F.log1p(F.max("value")),
        categorical_feature("connection", "carrier_con_type", volume),
        categorical_feature(
            "network", F.concat("carrier_con_type", F.lit("/"), "carrier"), volume
        ),
    )


def build_age_band_features(bands: DataFrame) -> DataFrame:
    return _aggregate_device_features(
        bands, F.max("value"), categorical_feature("age_band", "age_band")
    )


def build_affluence_features(latest_affluence: DataFrame) -> DataFrame:
    return explode_features(
        latest_affluence,
        ["ifa"],
        categorical_feature("affluence", "final_affluence"),
        numeric_feature("affluence_score", F.col("final_score")),
        numeric_feature(
            "has_affluence_score", F.when(F.col("final_score").isNotNull(), 1)
        ),
    )


def build_home_features(segments: DataFrame, key_col: str) -> DataFrame:
    """Build segment, household size and state indicator features for each device or household."""
    indicators = (
        categorical_feature("segment", "segment"),
        categorical_feature("size", "household_size"),
        categorical_feature("state", known_state_or_null()),
    )
    return explode_features(segments, [key_col], *indicators).distinct()


def build_household_features(
    segments: DataFrame, device_features: DataFrame
) -> DataFrame:
    """Combine each household's features with the feature means of its segmented devices, named `members:<feature>`."""
    members = addressable_members(segments)
    members_with_count = skew_join(
        members, members.groupBy("household_id").count(), "household_id"
    )
    member_means = (
        skew_join(members_with_count, device_features, "ifa")
        .groupBy(
            "household_id", F.concat(F.lit("members:"), "feature").alias("feature")
        )
        .agg(F.sum(F.col("value") / F.col("count")).alias("value"))
    )
    return union_features(build_home_features(segments, "household_id"), member_means)
