"""Estimate quantiles and heavy hitters with bounded-size sketches instead of full sorts and counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import total
from hearthscope.reports.cohorts import BY_ROLE

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in an item's count is below 0.03% of the row count.
MAX_TRACKED_APPS = 10_000


def estimate_affluence_quantiles(
    roles: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate affluence score percentiles per segment and role, counting each device once."""
    scores = (
        roles.filter(F.col("final_score").isNotNull())
        .select(*BY_ROLE, "ifa", "final_score")
        .distinct()
    )
    quantiles = F.percentile_approx(
        "final_score",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        scores.groupBy(*BY_ROLE)
        .agg(F.count("*").alias("n_devices"), quantiles.alias("quantiles"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles")).alias(
                "pct", "est_score"
            ),
        )
        .select(*BY_ROLE, "pct", "n_devices", "est_score")
    )


def find_frequent_apps(apps: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the apps with at least `min_share` of each month's rows, using a frequent-items sketch.

    The threshold is set 10% below `min_share` so that sketch error can't cause false negatives.
    """
    threshold = 0.9 * min_share
    sketch = F.call_function(
        "approx_top_k",
        F.col("app_bundle"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(MAX_TRACKED_APPS),
    )
    return (
        apps.filter(F.col("app_bundle").isNotNull())
        .groupBy("data_month")
        .agg(F.count("*").alias("month_rows"), sketch.alias("leaders"))
        .select("*", F.inline("leaders").alias("app_bundle", "est_rows"))
        .filter(F.col("est_rows") >= threshold * F.col("month_rows"))
        .select("data_month", "app_bundle", "month_rows", "est_rows")
    )


def find_heavy_devices(apps: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Find the devices whose exact monthly request total is at or above that month's estimated `quantile`."""
    totals = (
        apps.filter(F.col("ifa").isNotNull())
        .groupBy("data_month", "ifa")
        .agg(total("brq_count").alias("sum_brq"))
    )
    thresholds = totals.groupBy("data_month").agg(
        F.percentile_approx("sum_brq", quantile, QUANTILE_ACCURACY).alias("threshold")
    )
    # There is only one threshold per month, so the table is small enough to broadcast.
    return totals.join(F.broadcast(thresholds), "data_month").filter(
        F.col("sum_brq") >= F.col("threshold")
    )
