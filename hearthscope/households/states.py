"""Impute missing household home states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.ordering import first_by, desc_sort_key
from hearthscope.functions.values import is_known_state
from hearthscope.operators.joins import skew_join
from hearthscope.segments.members import addressable_members


def infer_unknown_states(members: DataFrame, latest_affluence: DataFrame) -> DataFrame:
    """Return the most common device state for each household with no known state, breaking ties alphabetically."""
    missing_state = (
        members.groupBy("household_id")
        .agg(F.bool_or(is_known_state()).alias("known"))
        .filter(~F.col("known"))
    )
    candidate_devices = addressable_members(members.filter(~is_known_state()))
    inferred_states = (
        skew_join(
            candidate_devices,
            latest_affluence.filter(is_known_state("state_only")),
            "ifa",
        )
        .groupBy("household_id", "state_only")
        .count()
        .groupBy("household_id")
        .agg(
            first_by("state_only", desc_sort_key("count"), F.col("state_only")).alias(
                "inferred_state"
            ),
            F.max("count").alias("n_votes"),
            F.sum("count").alias("n_voters"),
        )
    )
    return (
        missing_state.select("household_id")
        .join(inferred_states, "household_id", "left")
        .fillna(0, ["n_votes", "n_voters"])
    )
