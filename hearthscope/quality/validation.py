"""Validate raw household rows before use and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import (
    is_addressable,
    is_blank,
    is_empty_list,
    row_digest,
)
from hearthscope.operators.joins import skew_join
from hearthscope.segments.rules import MAX_SIZE, MIN_SIZE
from hearthscope.sources.readers import Sources
from hearthscope.sources.schemas import HOUSEHOLDS
from hearthscope.sources.stored import StoredTable

LISTING_KEY = ["country", "snapshot_month", "household_id"]


def with_rejection_reason(households: DataFrame) -> DataFrame:
    """Add a `reason` column with each row's first failed check, or null if valid. Exact duplicates are allowed."""
    conflicts = (
        households.select(
            *LISTING_KEY, row_digest(HOUSEHOLDS.file_schema.names).alias("digest")
        )
        .groupBy(*LISTING_KEY)
        .agg((F.min("digest") != F.max("digest")).alias("in_conflict"))
        .filter("in_conflict")
    )
    size = F.col("household_size")
    members = F.col("household_members")
    reason = (
        F.when(is_blank("household_id"), "missing_id")
        .when(size.isNull() | ~size.between(MIN_SIZE, MAX_SIZE), "size_out_of_range")
        .when(is_empty_list("household_members"), "no_members")
        .when(~F.forall(members, lambda member: is_addressable(member)), "bad_member")
        .when(
            F.array_size(F.array_distinct(members)) < F.array_size(members),
            "repeated_member",
        )
        .when(size != F.array_size(members), "size_mismatch")
        .when(F.col("in_conflict"), "conflicting_rows")
    )
    return skew_join(households, conflicts, LISTING_KEY, "left").select(
        *households.columns, reason.alias("reason")
    )


def run_validation(sources: Sources, path: str) -> DataFrame:
    """Write household rows to `accepted` and `quarantine` partitions at `path` and return the quarantined rows.

    Both partitions are written in one pass and published in one commit, so together they always match the input.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    table = StoredTable(
        sources.spark, path, partition_by=["verdict", "country", "snapshot_month"]
    )
    table.replace(
        with_rejection_reason(sources.read(HOUSEHOLDS)).withColumn("verdict", status)
    )
    return table.read().filter(F.col("verdict") == "quarantine").drop("verdict")
