"""Segment composition reports: sizes, roles, affluence and home states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import is_known_state
from hearthscope.operators.ranking import top_k
from hearthscope.reports.cohorts import (
    BY_ROLE,
    BY_SEGMENT,
    count_distinct_devices,
    count_distinct_households,
    get_row_weight,
)


def eligible_household_count(members: DataFrame) -> DataFrame:
    """Return a single-row count of households eligible for segmentation (eligible size and at least one member)."""
    return members.agg(count_distinct_households())


def segment_totals(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row with the eligible household count and the segment table's row, household and device counts."""
    counts = segments.agg(
        F.count("*").alias("n_rows"),
        count_distinct_households(),
        count_distinct_devices(),
    )
    totals = (
        eligible_household_count(members)
        .toDF("n_eligible_households")
        .unionByName(counts, allowMissingColumns=True)
    )
    return totals.agg(*(F.max(name).alias(name) for name in totals.columns))


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Count distinct households and devices per segment."""
    return segments.groupBy("segment").agg(
        count_distinct_households(), count_distinct_devices()
    )


def role_counts(roles: DataFrame) -> DataFrame:
    """Count distinct households and devices per segment and role."""
    return roles.groupBy(*BY_ROLE).agg(
        count_distinct_households(), count_distinct_devices()
    )


def avg_household_size(segments: DataFrame) -> DataFrame:
    """Compute mean `household_size` per segment, over all rows and over distinct (household, size) pairs."""
    sizes = segments.groupBy("segment", "household_id", "household_size").agg(
        F.sum(get_row_weight(segments)).alias("rows")
    )
    return sizes.groupBy("segment").agg(
        (F.sum(F.col("household_size") * F.col("rows")) / F.sum("rows")).alias(
            "avg_size"
        ),
        F.avg("household_size").alias("avg_size_by_household"),
    )


def affluence_mix(roles: DataFrame, k: int | None = 20) -> DataFrame:
    """Return each segment's top `k` affluence classes by distinct device count."""
    class_counts = roles.groupBy("segment", "final_affluence").agg(
        count_distinct_devices()
    )
    return top_k(class_counts, BY_SEGMENT, "n_devices", "final_affluence", k)


def top_states(roles: DataFrame, k: int | None = 20) -> DataFrame:
    """Return each segment's top `k` states by number of households with affluence data, including unknown states."""
    state_counts = roles.groupBy("segment", "home_state").agg(
        count_distinct_households()
    )
    return top_k(state_counts, BY_SEGMENT, "n_households", "home_state", k)


def known_state_households(segments: DataFrame) -> DataFrame:
    """Count each segment's households that have a known home state in at least one row."""
    return (
        segments.filter(is_known_state())
        .groupBy("segment")
        .agg(count_distinct_households())
    )
