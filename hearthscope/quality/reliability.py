"""Estimate segment size and precision from the age model's error rates."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.values import total
from hearthscope.operators.joins import skew_join
from hearthscope.segments.members import band_mask, build_device_band_masks
from hearthscope.segments.rules import AGE_BANDS, Rule, RuleSet
from hearthscope.sources.workspace import materialize

N_BAND_SETS = 1 << len(AGE_BANDS)


def estimate_segment_membership(
    members: DataFrame,
    segments: DataFrame,
    predicted: DataFrame,
    declared: DataFrame,
    rules: RuleSet,
) -> DataFrame:
    """Return each segment's household counts: assigned, expected under true ages, and expected correctly assigned.

    A device with exactly one distinct declared band is labeled with that band. Other devices use the band distribution
    of labeled devices with the same predictions, falling back to all labeled devices if there are none. Devices are
    assumed independent, so household probabilities are computed as products without sampling. The result is empty if
    there are no labeled devices.
    """
    labeled = (
        build_device_band_masks(declared)
        .filter(F.bit_count("band_mask") == 1)
        .toDF("ifa", "declared")
    )
    devices = materialize(
        build_device_band_masks(predicted)
        .toDF("ifa", "predicted")
        .join(labeled, "ifa", "full")
    )
    predicted_mask = F.coalesce("predicted", F.lit(0))
    # Safe to collect: one row per combination of predicted band mask and declared band.
    confusion_counts = (
        devices.dropna(subset="declared")
        .groupBy(predicted_mask, "declared")
        .count()
        .collect()
    )
    miss_probs = F.lit(_compute_miss_probabilities(confusion_counts))

    def no_match_prob(rule_subset: Sequence[Rule]) -> Column:
        """Build an aggregate for the probability that no device in a household matches any of the rules."""
        qualifying_mask = reduce(
            Column.bitwiseOR, map(_get_qualifying_bands, rule_subset), F.lit(0)
        )
        labeled_miss_prob = (F.col("declared").bitwiseAND(qualifying_mask) == 0).cast(
            "double"
        )
        return F.product(
            F.coalesce(
                labeled_miss_prob,
                miss_probs[predicted_mask * N_BAND_SETS + qualifying_mask],
            )
        )

    ranked = rules.household_rules
    probs = {rule.name: 1 - no_match_prob([rule]) for rule in rules.member_rules}
    probs |= {
        rule.name: no_match_prob(ranked[:i]) - no_match_prob(ranked[: i + 1])
        for i, rule in enumerate(ranked)
    }
    size_masks = members.groupBy("household_id", "ifa").agg(
        F.bit_or(F.expr("shiftleft(1, household_size)")).alias("sizes")
    )
    assigned = segments.groupBy("household_id").agg(
        F.collect_set("segment").alias("segments")
    )
    households = skew_join(size_masks, devices, "ifa", "left").groupBy("household_id")
    households = households.agg(F.array(*probs.values()).alias("chances")).join(
        assigned, "household_id", "left"
    )

    def summarize_segment(index: int, segment: str) -> Column:
        prob = F.col("chances")[index]
        is_assigned = F.array_contains("segments", segment)
        return F.struct(
            F.lit(segment).alias("segment"),
            F.count_if(is_assigned).alias("n_households"),
            total(prob).alias("expected_households"),
            total(F.when(is_assigned, prob)).alias("expected_correct"),
        )

    summaries = households.agg(
        F.array(*(summarize_segment(*entry) for entry in enumerate(probs))).alias(
            "summaries"
        )
    )
    return summaries.select(F.inline("summaries")).filter(F.lit(bool(confusion_counts)))


def _get_qualifying_bands(rule: Rule) -> Column:
    """Return the rule's age band mask, or 0 if no household size in the `sizes` bitmask is in the rule's range."""
    size_mask = reduce(
        operator.or_, (1 << size for size in range(rule.min_size, rule.max_size + 1))
    )
    return F.when(
        F.col("sizes").bitwiseAND(size_mask) != 0, band_mask(rule.bands)
    ).otherwise(0)


def _compute_miss_probabilities(
    confusion_counts: Sequence[tuple[int, int, int]],
) -> list[float]:
    """Return the probability that the true band is not in `mask`, indexed by `predicted_mask * N_BAND_SETS + mask`."""
    probs = []
    for predicted_mask in range(N_BAND_SETS):
        cells = [
            cell for cell in confusion_counts if cell[0] == predicted_mask
        ] or confusion_counts
        n_devices = sum(count for _, _, count in cells) or 1
        probs += [
            sum(n for _, band, n in cells if not band & mask) / n_devices
            for mask in range(N_BAND_SETS)
        ]
    return probs
