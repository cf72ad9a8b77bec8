"""Find devices shared between households, likely duplicate households and clusters of linked households."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import is_addressable, known_state_or_null
from hearthscope.operators.components import connected_components
from hearthscope.operators.joins import skew_join
from hearthscope.operators.similarity import find_similar_sets
from hearthscope.reports.cohorts import count_distinct_households
from hearthscope.segments.members import addressable_members
from hearthscope.sources.workspace import materialize


def find_contested_members(members: DataFrame) -> DataFrame:
    """Return member rows of devices in multiple households, with the smallest household id as `first_household`."""
    household_id_ranges = members.groupBy("ifa").agg(
        F.min("household_id").alias("first_household"),
        F.max("household_id").alias("last_household"),
    )
    contested = household_id_ranges.filter(
        F.col("first_household") != F.col("last_household")
    ).drop("last_household")
    return skew_join(members, contested, "ifa")


def find_shared_devices(members: DataFrame) -> DataFrame:
    """Return each shared device's total household count, maximum households per snapshot and known state count."""
    claims = materialize(find_contested_members(members))
    overall = claims.groupBy("ifa").agg(
        count_distinct_households(),
        F.count_distinct(known_state_or_null()).alias("n_states"),
    )
    per_snapshot = claims.groupBy("ifa", "snapshot_month").agg(
        count_distinct_households()
    )
    max_concurrent = per_snapshot.groupBy("ifa").agg(
        F.max("n_households").alias("max_at_once")
    )
    return overall.join(max_concurrent, "ifa").select(
        "ifa", "n_households", "max_at_once", "n_states"
    )


def duplicate_households(
    members: DataFrame, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all household pairs whose addressable device sets have a Jaccard similarity of at least `min_jaccard`."""
    household_devices = materialize(addressable_members(members).toDF("set", "item"))
    return find_similar_sets(household_devices, min_jaccard).toDF(
        "household_a", "household_b", "n_shared", "jaccard"
    )


def find_linked_clusters(members: DataFrame) -> DataFrame:
    """Label each household with the smallest id and the size of its connected component in the shared-device graph.

    Each device links its households to `first_household` only, which connects them without generating all pairs.
    """
    edges = find_contested_members(members.filter(is_addressable())).select(
        "household_id", "first_household"
    )
    non_root_households = connected_components(edges).toDF("household_id", "cluster_id")
    cluster_sizes = non_root_households.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("n_households")
    )
    clustered = skew_join(non_root_households, cluster_sizes, "cluster_id").unionByName(
        cluster_sizes.withColumn("household_id", F.col("cluster_id"))
    )
    return (
        members.select("household_id")
        .distinct()
        .join(clustered, "household_id", "left")
        .select(
            "household_id",
            F.coalesce("cluster_id", "household_id").alias("cluster_id"),
            F.coalesce("n_households", F.lit(1)).alias("n_households"),
        )
    )
