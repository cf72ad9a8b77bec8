"""Select each device's latest affluence and each household's decision maker (its most affluent segmented device)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.ordering import first_by, desc_sort_key, smallest
from hearthscope.functions.values import finite_or_null, indicator
from hearthscope.operators.joins import skew_join
from hearthscope.operators.ranking import rank_items

ESTIMATE_COLUMNS = ("data_month", "final_score", "final_affluence", "state_only")


def latest_affluence(
    affluence: DataFrame, keys: Sequence[str] = ("ifa",), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the latest month's estimate for each device, even if an earlier score was higher.

    NaN and infinite scores become null. Ties within a month are broken by highest score, then by class and state in
    ascending order. `carry` lists additional columns to keep from the selected row.
    """
    estimates = affluence.filter(F.col("ifa").isNotNull()).withColumn(
        "final_score", finite_or_null("final_score")
    )
    latest_estimate = first_by(
        F.struct(*ESTIMATE_COLUMNS, *carry),
        desc_sort_key(F.col("data_month").cast("int")),
        desc_sort_key("final_score"),
        *map(smallest, ("final_affluence", "state_only", *carry)),
    )
    return (
        estimates.groupBy(*keys)
        .agg(latest_estimate.alias("latest"))
        .select(*keys, "latest.*")
    )


def join_affluence_scores(
    segments: DataFrame, latest_estimates: DataFrame
) -> DataFrame:
    """Inner join segment rows to their affluence estimates. Devices without an estimate get no role."""
    return skew_join(segments, latest_estimates, "ifa")


def decision_makers(scored_members: DataFrame) -> DataFrame:
    """Return the `ifa` and class of each household's top-scoring device across all segments, breaking ties by id."""
    top_device = first_by(
        F.struct("ifa", "final_affluence"), desc_sort_key("final_score"), F.col("ifa")
    )
    return (
        scored_members.groupBy("household_id")
        .agg(top_device.alias("leader"))
        .select("household_id", "leader.*")
    )


def assign_roles(scored_members: DataFrame) -> DataFrame:
    """Add a 0/1 `decision_maker` flag to each scored member. `scored_members` is read twice."""
    top_devices = decision_makers(scored_members).select(
        "household_id", F.col("ifa").alias("leader")
    )
    roles = skew_join(scored_members, top_devices, "household_id")
    return roles.withColumn(
        "decision_maker", indicator(F.col("ifa") == F.col("leader"))
    ).drop("leader")


def rank_in_household(scored_members: DataFrame) -> DataFrame:
    """Add `decision_maker` and `affluence_rank`, which ranks a household's distinct devices by descending score."""
    ranked = rank_items(
        scored_members, "household_id", "ifa", "final_score", "affluence_rank"
    )
    rank = F.col("affluence_rank")
    return ranked.withColumns(
        {"affluence_rank": rank.cast("int"), "decision_maker": indicator(rank == 1)}
    )
