"""Assign households and their devices to life-stage segments."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import row_digest
from hearthscope.operators.joins import skew_join
from hearthscope.segments.members import (
    build_device_band_masks,
    filter_eligible_households,
    explode_members,
    has_any_band,
)
from hearthscope.segments.rules import LIFE_STAGES, Rule, RuleSet
from hearthscope.sources.schemas import HOUSEHOLDS, SEGMENT_SCHEMA

ASSIGNMENT_KEY = ("household_id", "ifa", "segment")


def segment_households(
    households: DataFrame,
    bands: DataFrame,
    rules: RuleSet = LIFE_STAGES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the segment table, with one row per distinct household record, member device and segment.

    `bands` contains `ifa` and `age_band`, and a device may have several bands. Segments can overlap, some households
    match none, and a device in several households is labelled in each. Records with the same household id are
    evaluated together, unless `within` adds grouping columns such as the snapshot.

    Records are deduplicated before exploding members, which avoids deduplicating the much larger result. Member
    arrays are shuffled per record rather than per member, which would be quadratic in the array length.
    """
    records = (
        filter_eligible_households(households)
        .select(*within, *HOUSEHOLDS.file_schema.names)
        .distinct()
    )
    masks = build_device_band_masks(bands)
    labelled_dfs = []
    if rules.household_rules:
        labelled_dfs.append(
            _label_households(
                records, masks, rules.household_rules, [*within, "household_id"]
            )
        )
    if rules.member_rules:
        labelled_dfs.append(_label_members(records, masks, rules.member_rules))
    return reduce(
        DataFrame.unionByName,
        (df.select(*within, *SEGMENT_SCHEMA.names) for df in labelled_dfs),
    )


def build_single_segment(
    households: DataFrame, bands: DataFrame, name: str, rules: RuleSet = LIFE_STAGES
) -> DataFrame:
    """Build the segment table for one segment, evaluating only the rules that affect it."""
    return segment_households(households, bands, rules.deciding(name)).filter(
        F.col("segment") == name
    )


def _label_households(
    records: DataFrame, masks: DataFrame, rules: list[Rule], keys: list[str]
) -> DataFrame:
    first_match = F.coalesce(
        *(F.when(_matches_rule(rule), index) for index, rule in enumerate(rules))
    )
    labels = (
        _members_with_bands(records, masks, rules)
        .groupBy(*keys)
        .agg(
            F.get(F.lit([rule.name for rule in rules]), F.min(first_match)).alias(
                "segment"
            )
        )
        .filter(F.col("segment").isNotNull())
    )
    return explode_members(
        skew_join(records, labels, keys), F.array_distinct("household_members")
    )


def _label_members(
    records: DataFrame, masks: DataFrame, rules: list[Rule]
) -> DataFrame:
    labels = F.array(*(F.when(_matches_rule(rule), rule.name) for rule in rules))
    records = records.withColumn("listing", row_digest(records.columns))
    members = _members_with_bands(records, masks, rules).drop("household_members")
    labelled = members.select("*", F.explode(labels).alias("segment")).filter(
        F.col("segment").isNotNull()
    )
    # This is an outer join on a unique key, so the optimizer eliminates it when `household_members` isn't selected.
    member_arrays = records.groupBy("listing").agg(
        F.first(_members_if_size_in_range(rules)).alias("household_members")
    )
    return labelled.join(member_arrays, "listing", "left")


def _members_with_bands(
    records: DataFrame, masks: DataFrame, rules: list[Rule]
) -> DataFrame:
    return skew_join(
        explode_members(records, F.array_distinct(_members_if_size_in_range(rules))),
        masks,
        "ifa",
    )


def _members_if_size_in_range(rules: list[Rule]) -> Column:
    # A filter would be pushed down below distinct(), preventing shuffle reuse across branches that read the records.
    min_size = min(rule.min_size for rule in rules)
    max_size = max(rule.max_size for rule in rules)
    return F.when(
        F.col("household_size").between(min_size, max_size), F.col("household_members")
    )


def _matches_rule(rule: Rule) -> Column:
    return F.col("household_size").between(rule.min_size, rule.max_size) & has_any_band(
        rule.bands
    )


def concat_segments() -> Column:
    """Aggregate a group's distinct segments into a `+`-delimited string, in ascending order."""
    return F.array_join(F.sort_array(F.collect_set("segment")), "+")


def diff_assignments(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the (household, device, segment) keys found in only one table, marked as `added` or `removed`."""
    old_keys = old_df.select(*ASSIGNMENT_KEY, F.lit(False).alias("is_new"))
    new_keys = new_df.select(*ASSIGNMENT_KEY, F.lit(True).alias("is_new"))
    return (
        old_keys.unionByName(new_keys)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .filter(F.col("in_new") != F.col("in_old"))
        .select(
            *ASSIGNMENT_KEY,
            F.when(F.col("in_new"), "added").otherwise("removed").alias("change_type"),
        )
    )


def find_households_with_devices(
    households: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return the ids of eligible households containing any of `devices`, whose bands can affect their labels."""
    members = explode_members(filter_eligible_households(households)).select(
        "household_id", "ifa"
    )
    return (
        skew_join(members, devices.select("ifa").distinct(), "ifa", "left_semi")
        .select("household_id")
        .distinct()
    )
