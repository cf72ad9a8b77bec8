"""Cohort aggregation helpers. A cohort is the set of devices in a segment, or with one role in a segment.

A device can belong to many households and have many usage rows. To avoid a many-to-many join on those rows, reports
join a cohort's distinct devices, each with its row count as `weight`, to usage that is pre-aggregated per device. Both
sides then have only a few rows per device, regardless of how often it appears in the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

BY_SEGMENT = ("segment",)
BY_ROLE = ("segment", "decision_maker")


def select_cohort(
    df: DataFrame,
    segment: str | None = None,
    decision_maker: int | None = None,
    has_wifi: int | None = None,
) -> DataFrame:
    """Return the rows matching all given filters. Filters set to None are ignored."""
    for name, value in (
        ("segment", segment),
        ("decision_maker", decision_maker),
        ("has_wifi", has_wifi),
    ):
        if value is not None:
            df = df.filter(F.col(name) == value)
    return df


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of rows each row represents: the `weight` column if present, otherwise 1."""
    return F.col("weight") if "weight" in df.columns else F.lit(1)


def get_cohort_devices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per cohort and device, with the device's row count in that cohort as `weight`."""
    return df.groupBy(*keys, "ifa").agg(F.sum(get_row_weight(df)).alias("weight"))


def get_cohort_keys(cohorts: DataFrame) -> list[str]:
    return [name for name in cohorts.columns if name not in ("ifa", "weight")]


def group_by_cohort(
    cohorts: DataFrame, device_facts: DataFrame, *dimensions: str
) -> GroupedData:
    """Join cohorts to per-device facts and group by the cohort keys and the given dimensions."""
    return cohorts.join(device_facts, "ifa").groupBy(
        *get_cohort_keys(cohorts), *dimensions
    )


def weighted_sum(column: str) -> Column:
    """Sum a column weighted by each device's row count in the cohort. Use with `group_by_cohort`."""
    return F.sum(F.col(column) * F.col("weight"))


def count_distinct_devices() -> Column:
    return F.count_distinct("ifa").alias("n_devices")


def count_distinct_households() -> Column:
    return F.count_distinct("household_id").alias("n_households")
