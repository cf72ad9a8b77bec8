"""Carrier switching, multi-SIM usage and market share projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import filter_cellular_with_carrier
from hearthscope.functions.periods import month_index
from hearthscope.functions.values import is_addressable, share_within_group
from hearthscope.operators.sets import count_shared_owners
from hearthscope.sources.workspace import materialize_as_table


def get_carrier_transitions(main_carriers: DataFrame) -> DataFrame:
    """Return each device's previous and current main carrier for consecutive months, including unchanged carriers."""
    device_window = Window.partitionBy("ifa").orderBy("data_month")
    transitions = main_carriers.select(
        "ifa",
        "data_month",
        F.lag("data_month").over(device_window).alias("month_before"),
        F.lag("carrier").over(device_window).alias("from_carrier"),
        F.col("carrier").alias("to_carrier"),
    )
    return transitions.filter(
        month_index("data_month") - month_index("month_before") == 1
    ).drop("month_before")


def build_switch_matrix(main_carriers: DataFrame) -> DataFrame:
    """Count devices per month and carrier transition, with their share of that month's `from_carrier` total."""
    grouped = get_carrier_transitions(main_carriers).groupBy(
        "data_month", "from_carrier", "to_carrier"
    )
    transition_counts = grouped.agg(F.count("*").alias("n_devices"))
    return transition_counts.withColumn(
        "share", share_within_group("n_devices", "data_month", "from_carrier")
    )


def project_shares(
    segment_devices: DataFrame, main_carriers: DataFrame, horizon: int = 12
) -> DataFrame:
    """Project each segment's carrier shares 0 to `horizon` months ahead with a Markov chain of observed transitions.

    A carrier with no observed outgoing transitions is an absorbing state. `main_carriers` is read twice.
    """
    transition_counts = (
        get_carrier_transitions(main_carriers)
        .groupBy(F.col("from_carrier").alias("carrier"), "to_carrier")
        .count()
    )
    transition_probs = materialize_as_table(
        transition_counts.withColumn(
            "chance", share_within_group("count", "carrier")
        ).drop("count")
    )
    device_counts = (
        segment_devices.join(main_carriers.filter("is_current"), "ifa")
        .groupBy("segment", "carrier")
        .count()
    )
    current_shares = materialize_as_table(
        device_counts.select(
            "segment",
            F.lit(0).alias("months_ahead"),
            "carrier",
            share_within_group("count", "segment").alias("share"),
        )
    )
    # Transition rows advance the latest month's shares by one month; identity rows retain that month in the output.
    carriers = (
        current_shares.select("carrier")
        .union(transition_probs.select("to_carrier"))
        .distinct()
    )
    transitions = carriers.join(transition_probs, "carrier", "left").withColumn(
        "advance", F.lit(1)
    )
    steps = materialize_as_table(
        transitions.unionByName(carriers, allowMissingColumns=True)
    )
    # Spark broadcasts the materialized steps table if it is small, so the whole chain runs without further shuffles.
    projection = current_shares.repartition("segment")
    for month in range(horizon):
        join_condition = (F.col("from_carrier") == F.col("carrier")) & (
            F.col("months_ahead") == month
        )
        projection = (
            projection.join(
                steps.withColumnRenamed("carrier", "from_carrier"),
                join_condition,
                "left",
            )
            .groupBy(
                "segment",
                (F.col("months_ahead") + F.coalesce("advance", F.lit(0))).alias(
                    "months_ahead"
                ),
                F.coalesce("to_carrier", "carrier").alias("carrier"),
            )
            .agg(
                F.sum(F.col("share") * F.coalesce("chance", F.lit(1.0))).alias("share")
            )
        )
    return projection.filter(F.col("share") > 0)


def classify_sim_patterns(
    connections: DataFrame, first_month: str, second_month: str
) -> DataFrame:
    """Classify devices with multiple carriers across two months by the carriers they retained, dropped and gained."""
    cellular = filter_cellular_with_carrier(connections).filter(
        is_addressable() & F.col("data_month").isin(first_month, second_month)
    )
    in_first_month = F.col("before")
    in_second_month = F.col("after")
    n_kept = F.col("n_kept")
    n_dropped = F.col("n_dropped")
    n_gained = F.col("n_gained")
    pattern = (
        F.when((n_kept + n_dropped == 0) | (n_kept + n_gained == 0), "one_month")
        .when(n_kept >= 2, "multi_sim")
        .when(n_kept == 0, "switcher")
        .otherwise("mixed")
    )
    return (
        cellular.groupBy("ifa", "carrier")
        .agg(
            F.bool_or(F.col("data_month") == first_month).alias("before"),
            F.bool_or(F.col("data_month") == second_month).alias("after"),
        )
        .groupBy("ifa")
        .agg(
            F.count_if(in_first_month & in_second_month).alias("n_kept"),
            F.count_if(~in_second_month).alias("n_dropped"),
            F.count_if(~in_first_month).alias("n_gained"),
        )
        .filter(n_kept + n_dropped + n_gained >= 2)
        .withColumn("sim_pattern", pattern)
    )


def carrier_pairs(segment_devices: DataFrame, networks: DataFrame) -> DataFrame:
    """Count the devices shared by each pair of mobile carriers per segment, with their share of each carrier's total.

    Devices are pre-aggregated by carrier set, so pairs are generated once per distinct set.
    """
    device_carriers = segment_devices.join(
        filter_cellular_with_carrier(networks).filter(is_addressable()), "ifa"
    )
    pair_counts = count_shared_owners(
        device_carriers, ["ifa"], "carrier", within=["segment"]
    )
    # A carrier's self-pair counts all its devices, so the maximum over its pairs is its total device count.
    share_columns = [
        (
            F.col("n_owners")
            / F.max("n_owners").over(Window.partitionBy("segment", f"item_{side}"))
        ).alias(f"share_of_{side}")
        for side in "ab"
    ]
    pairs = pair_counts.select("*", *share_columns).filter(
        F.col("item_a") != F.col("item_b")
    )
    return pairs.withColumnsRenamed(
        {"item_a": "carrier_a", "item_b": "carrier_b", "n_owners": "n_devices"}
    )
