"""App category affinity, hourly activity and category association rules for ad targeting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.periods import utc_hour
from hearthscope.functions.values import is_addressable, share_within_group, total
from hearthscope.operators.itemsets import association_rules
from hearthscope.operators.joins import skew_join
from hearthscope.reports.cohorts import group_by_cohort, get_cohort_keys
from hearthscope.segments.members import addressable_members


def affinity_index(segments: DataFrame, categories_used: DataFrame) -> DataFrame:
    """Compute the share of each segment's devices that use each category, and its index (all segments = 100).

    Only segmented devices with usage in a non-null category are counted. Intermediate rows use a null segment or
    category to mean "all", so the subtotals are computed in the same pass.
    """
    device_segments = segments.groupBy("ifa").agg(
        F.collect_set("segment").alias("segments")
    )
    category_subtotal_rows = categories_used.select(
        "ifa", F.lit(None).cast("string")
    ).distinct()
    device_categories = categories_used.select("ifa", "app_l1_name").union(
        category_subtotal_rows
    )
    segments_with_subtotal = F.explode(
        F.array_append("segments", F.lit(None).cast("string"))
    )

    def get_subtotal(dimension: str, measure: str, within: str) -> Column:
        return F.max(F.when(F.col(dimension).isNull(), F.col(measure))).over(
            Window.partitionBy(within)
        )

    return (
        skew_join(device_categories, device_segments, "ifa")
        .select(segments_with_subtotal.alias("segment"), "app_l1_name")
        .groupBy("segment", "app_l1_name")
        .agg(F.count("*").alias("n_devices"))
        .withColumn(
            "reach",
            F.col("n_devices")
            / get_subtotal("app_l1_name", "n_devices", within="segment"),
        )
        .withColumn(
            "affinity_index",
            100
            * F.col("reach")
            / get_subtotal("segment", "reach", within="app_l1_name"),
        )
        .dropna(subset=["segment", "app_l1_name"])
    )


def compute_hourly_activity(cohorts: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute active addressable devices, requests and share of activity per cohort and UTC hour.

    For `activity_share`, each device has a total weight of 1, split across hours in proportion to its app rows, so a
    bot cannot dominate the distribution.
    """
    device_hours = (
        apps.filter(is_addressable() & F.col("seen_at").isNotNull())
        .groupBy("ifa", utc_hour("seen_at").alias("utc_hour"))
        .agg(F.count("*").alias("n_rows"), total("brq_count").alias("sum_brq"))
        .withColumn("vote", share_within_group("n_rows", "ifa"))
    )
    totals = group_by_cohort(cohorts, device_hours, "utc_hour").agg(
        F.count("*").alias("n_devices"),
        F.sum("sum_brq").alias("sum_brq"),
        F.sum("vote").alias("votes"),
    )
    return totals.withColumn(
        "activity_share", share_within_group("votes", *get_cohort_keys(cohorts))
    ).drop("votes")


def mine_association_rules(
    members: DataFrame,
    categories_used: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_confidence: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Mine app category association rules with one or two antecedents, treating each household as a basket."""
    usage = skew_join(addressable_members(members), categories_used, "ifa")
    basket_items = usage.select(
        F.col("household_id").alias("basket"), F.col("app_l1_name").alias("item")
    ).distinct()
    return association_rules(basket_items, min_support, min_confidence).select(
        F.get("conditions", 0).alias("if_first"),
        F.get("conditions", 1).alias("if_second"),
        F.col("consequence").alias("then_category"),
        F.col("n_baskets").alias("n_households"),
        "confidence",
        "lift",
    )
