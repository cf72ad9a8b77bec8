"""App usage reports by cohort. `app_requests` contains `sum_brq` per device and category."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthscope.operators.ranking import top_k
from hearthscope.reports.cohorts import group_by_cohort, get_cohort_keys, weighted_sum


def top_app_categories(
    cohorts: DataFrame, app_requests: DataFrame, k: int | None = 20
) -> DataFrame:
    """Return each cohort's top `k` app categories by request count."""
    categories = group_by_cohort(cohorts, app_requests, "app_l1_name").agg(
        weighted_sum("sum_brq").alias("sum_brq")
    )
    return top_k(categories, get_cohort_keys(cohorts), "sum_brq", "app_l1_name", k)


def app_request_totals(cohorts: DataFrame, app_requests: DataFrame) -> DataFrame:
    """Sum each cohort's requests across all categories, as the denominator for category shares."""
    return group_by_cohort(cohorts, app_requests).agg(
        weighted_sum("sum_brq").alias("sum_brq")
    )
