"""Pre-aggregate app usage, the largest source, by device and category before it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import is_addressable


def aggregate_app_usage(apps: DataFrame) -> DataFrame:
    """Compute row count, distinct months and total requests per device and category, including the null category."""
    return (
        apps.filter(F.col("ifa").isNotNull())
        .groupBy("ifa", "app_l1_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("data_month").alias("n_months"),
            F.sum("brq_count").alias("sum_brq"),
        )
    )


def categories_used(apps: DataFrame) -> DataFrame:
    """Count app rows as `n_rows` per addressable device and non-null category."""
    categorized_apps = apps.filter(is_addressable() & F.col("app_l1_name").isNotNull())
    return aggregate_app_usage(categorized_apps).select("ifa", "app_l1_name", "n_rows")
