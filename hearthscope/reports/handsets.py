"""Handset reports by cohort. `handsets` is the output of `aggregate_device_handsets`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.operators.ranking import top_k_by_key, top_k
from hearthscope.reports.cohorts import (
    BY_ROLE,
    group_by_cohort,
    get_cohort_keys,
    count_distinct_devices,
    weighted_sum,
)


def avg_device_age(cohorts: DataFrame, handsets: DataFrame) -> DataFrame:
    """Compute mean handset age in months, at both connection grain and telco record grain."""

    def mean_age(grain: str) -> Column:
        return F.try_divide(
            weighted_sum(f"age_by_{grain}"), weighted_sum(f"dated_by_{grain}")
        )

    return group_by_cohort(cohorts, handsets).agg(
        mean_age("connection").alias("avg_age_months"),
        mean_age("record").alias("avg_age_by_record"),
    )


def device_category_mix(
    cohorts: DataFrame, handsets: DataFrame, k: int | None = 20
) -> DataFrame:
    """Count devices and connection rows per device category, keeping each cohort's first `k` by name."""
    return top_k_by_key(
        _compute_handset_mix(cohorts, handsets, "device_category"),
        get_cohort_keys(cohorts),
        "device_category",
        k,
    )


def platform_mix(
    cohorts: DataFrame, handsets: DataFrame, k: int | None = 20
) -> DataFrame:
    """Count devices and connection rows per OS platform, keeping each cohort's first `k` by name."""
    return top_k_by_key(
        _compute_handset_mix(cohorts, handsets, "platform"),
        get_cohort_keys(cohorts),
        "platform",
        k,
    )


def device_vendor_mix(
    role_devices: DataFrame, handsets: DataFrame, k: int | None = 20
) -> DataFrame:
    """Return the top `k` vendors, by device count for decision makers and by connection rows for other members."""
    rank_metric = F.when(F.col("decision_maker") == 1, F.col("n_devices")).otherwise(
        F.col("n_rows")
    )
    return top_k(
        _compute_handset_mix(role_devices, handsets, "device_vendor"),
        BY_ROLE,
        rank_metric,
        "device_vendor",
        k,
    )


def _compute_handset_mix(
    cohorts: DataFrame, handsets: DataFrame, dimension: str
) -> DataFrame:
    grouped = group_by_cohort(cohorts, handsets, dimension)
    return grouped.agg(
        count_distinct_devices(), weighted_sum("n_connections").alias("n_rows")
    )
