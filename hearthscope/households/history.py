"""Track when devices joined and left their households."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import string_array_literal


def build_membership_history(members: DataFrame, snapshots: Sequence[str]) -> DataFrame:
    """Build one row per contiguous membership interval of a device in a household.

    `snapshots` must be in ascending order. `valid_to` is exclusive: it is the first snapshot after the interval, or
    null if the membership is still active.
    """
    snapshot_months = string_array_literal(snapshots)
    position = F.array_position(snapshot_months, F.col("snapshot_month")).cast("int")
    memberships = members.groupBy("household_id", "ifa").agg(
        F.sort_array(F.collect_set(position)).alias("seen")
    )
    starts = F.filter("seen", lambda pos: ~F.array_contains("seen", pos - 1))
    ends = F.filter("seen", lambda pos: ~F.array_contains("seen", pos + 1))
    return memberships.select(
        "household_id",
        "ifa",
        F.inline(F.arrays_zip(starts, ends)).alias("first", "last"),
    ).select(
        "household_id",
        "ifa",
        F.try_element_at(snapshot_months, "first").alias("valid_from"),
        F.try_element_at(snapshot_months, F.col("last") + 1).alias("valid_to"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("n_snapshots"),
    )
