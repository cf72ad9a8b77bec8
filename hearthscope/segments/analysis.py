"""Segmentation diagnostics: segment overlap, unsegmented households and migration between segments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import total
from hearthscope.operators.joins import skew_join
from hearthscope.operators.sets import count_identical_sets
from hearthscope.segments.assignment import segment_households, concat_segments
from hearthscope.segments.members import (
    build_device_band_masks,
    filter_eligible_households,
    has_any_band,
)
from hearthscope.segments.rules import AGE_BANDS, LIFE_STAGES, RuleSet


def segment_overlap(segments: DataFrame, rules: RuleSet = LIFE_STAGES) -> DataFrame:
    """Count the households and devices shared by each pair of non-empty segments.

    Counts are pre-aggregated by segment combination, so pairs are generated on a table bounded by the rule set.
    """
    households = count_identical_sets(segments, ["household_id"], "segment").select(
        "items", F.col("n_owners").alias("homes")
    )
    devices = count_identical_sets(segments, ["ifa"], "segment").select(
        "items", F.col("n_owners").alias("devices")
    )
    in_a, in_b = (
        F.array_contains("items", F.col(column))
        for column in ("segment_a", "segment_b")
    )
    shared_households = total(F.when(in_a & in_b, F.col("homes")))
    return (
        households.unionByName(devices, allowMissingColumns=True)
        .select(
            "*",
            _explode_pairs(
                list(combinations(rules.names, 2)), "segment_a", "segment_b"
            ),
        )
        .groupBy("segment_a", "segment_b")
        .agg(
            shared_households.alias("n_households"),
            total(F.when(in_a & in_b, F.col("devices"))).alias("n_devices"),
            (shared_households / F.sum(F.when(in_a | in_b, F.col("homes")))).alias(
                "household_jaccard"
            ),
            (F.bool_or(in_a) & F.bool_or(in_b)).alias("both_exist"),
        )
        .filter("both_exist")
        .drop("both_exist")
    )


def unsegmented_households(
    members: DataFrame, bands: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return eligible households left unsegmented by missing ages (`no_age`) or no matching rule (`no_rule`)."""
    unmatched = skew_join(
        members, segments.select("household_id").distinct(), "household_id", "left_anti"
    )
    devices = unmatched.groupBy("household_id", "ifa").agg(
        F.max("household_size").alias("household_size")
    )
    households = (
        skew_join(devices, build_device_band_masks(bands), "ifa", "left")
        .groupBy("household_id")
        .agg(
            F.max("household_size").alias("household_size"),
            F.count("*").alias("n_devices"),
            F.count("band_mask").alias("n_with_age"),
            F.bit_or("band_mask").alias("band_mask"),
        )
    )
    has_age = F.col("n_with_age") > 0
    band_names = F.concat_ws(
        ",", *(F.when(has_any_band([band]), band) for band in AGE_BANDS)
    )
    return households.withColumns(
        {
            "age_bands": F.when(has_age, band_names),
            "reason": F.when(has_age, "no_rule").otherwise("no_age"),
        }
    ).drop("band_mask")


def segment_migration(
    households: DataFrame,
    bands: DataFrame,
    snapshots: Sequence[str],
    rules: RuleSet = LIFE_STAGES,
) -> DataFrame:
    """Count households per state transition between consecutive `snapshots`, each segmented independently.

    The state (`standing`) is the household's segments, `unsegmented`, or `absent` if no eligible record has a member.
    """
    keys = ["household_id", "snapshot_month"]
    eligible = filter_eligible_households(households).filter(
        F.array_size(F.array_compact("household_members")) > 0
    )
    labelled = segment_households(
        households, bands, rules, within=["snapshot_month"]
    ).select(*keys, "segment")
    state = F.coalesce(F.nullif(concat_segments(), F.lit("")), F.lit("unsegmented"))
    state_history = (
        labelled.unionByName(eligible.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(state.alias("standing"))
        .groupBy("household_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("snapshot_month", "standing"))
            ).alias("standings")
        )
    )

    def get_state(side: str) -> Column:
        return F.coalesce(
            F.try_element_at("standings", f"{side}_snapshot"), F.lit("absent")
        ).alias(f"{side}_standing")

    return (
        state_history.select(
            "standings",
            _explode_pairs(list(pairwise(snapshots)), "from_snapshot", "to_snapshot"),
        )
        .select("from_snapshot", "to_snapshot", get_state("from"), get_state("to"))
        .filter(
            (F.col("from_standing") != "absent") | (F.col("to_standing") != "absent")
        )
        .groupBy("from_snapshot", "to_snapshot", "from_standing", "to_standing")
        .agg(F.count("*").alias("n_households"))
    )


def _explode_pairs(
    pairs: Sequence[tuple[str, str]], first_column: str, second_column: str
) -> Column:
    """Explode a small list of literal pairs into two string columns, one row per pair."""
    literals = F.array(*(F.struct(F.lit(a), F.lit(b)) for a, b in pairs))
    return F.inline(
        literals.cast(f"array<struct<{first_column}: string, {second_column}: string>>")
    )
