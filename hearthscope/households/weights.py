"""Weight households with telco data to be representative of all eligible households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import CELLULAR, WIFI, filter_connected_records
from hearthscope.functions.values import is_addressable, known_state_or_null
from hearthscope.operators.joins import skew_join
from hearthscope.segments.members import addressable_members
from hearthscope.segments.rules import MAX_SIZE, MIN_SIZE
from hearthscope.sources.workspace import materialize, materialize_as_table

HOUSEHOLD_SIZES = range(MIN_SIZE, MAX_SIZE + 1)


def build_telco_panel(members: DataFrame, telco: DataFrame) -> DataFrame:
    """Return each household's size and state, with `in_panel` set if any addressable device has connection records."""
    connected_devices = (
        filter_connected_records(telco)
        .filter(is_addressable())
        .select("ifa", F.lit(True).alias("seen"))
        .distinct()
    )
    return (
        skew_join(members, connected_devices, "ifa", "left")
        .groupBy("household_id")
        .agg(
            F.max("household_size").alias("household_size"),
            F.min(known_state_or_null()).alias("home_state"),
            (F.count("seen") > 0).alias("in_panel"),
        )
    )


def rake_weights(population: DataFrame, passes: int = 25) -> DataFrame:
    """Weight the panel by iterative proportional fitting: each pass fits the size totals, then the state totals.

    Each weight is the product of a size factor and a state factor, and state factors are derived from size factors.
    Each pass is therefore one aggregation over a per-state table, and only the nine size factors are carried forward.
    """
    if passes < 1:
        raise ValueError(f"passes must be at least 1, not {passes}")
    # Wrap the state in a struct to make the join key null-safe.
    population = materialize(population.withColumn("state", F.struct("home_state")))

    def count_by_size(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("household_size") == size))
                for size in HOUSEHOLD_SIZES
            )
        )

    state_counts = materialize(
        population.groupBy("state").agg(
            F.count("*").alias("n_households"),
            count_by_size(F.lit(True)).alias("households"),
            count_by_size(F.col("in_panel")).alias("panel"),
        )
    )
    size_targets = _sum_by_size(
        state_counts.withColumn("factor", F.lit(1.0)), "households"
    )
    state_counts = state_counts.filter(F.array_max("panel") > 0)
    state_factors = state_counts.withColumn("factor", F.lit(1.0))
    for _ in range(passes):
        size_totals = zip(size_targets, _sum_by_size(state_factors, "panel"))
        size_factors = F.lit(
            [target / actual if actual else 0.0 for target, actual in size_totals]
        )
        size_weights = F.zip_with(
            "panel", size_factors, lambda count, factor: count * factor
        )
        state_weight = F.aggregate(
            size_weights, F.lit(0.0), lambda acc, weight: acc + weight
        )
        state_factors = state_counts.withColumn(
            "factor", F.col("n_households") / state_weight
        )
    weight = F.col("factor") * F.get(size_factors, F.col("household_size") - MIN_SIZE)
    panel = skew_join(
        population.filter("in_panel"),
        materialize_as_table(state_factors.select("state", "factor")),
        "state",
    )
    return panel.select(
        "household_id", "household_size", "home_state", weight.alias("weight")
    )


def estimate_network_penetration(
    weights: DataFrame, members: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return the panel household count, weighted count and penetration per mobile carrier and Wi-Fi provider."""
    weights = materialize(weights.select("household_id", "weight"))
    total_weight = weights.agg(F.sum("weight")).first()[0]
    known_networks = networks.filter(
        F.col("carrier").isNotNull() & F.col("carrier_con_type").isin(CELLULAR, WIFI)
    )
    household_networks = skew_join(
        addressable_members(members), known_networks, "ifa"
    ).select("household_id", "carrier_con_type", "carrier")
    return (
        household_networks.distinct()
        .join(weights, "household_id")
        .groupBy("carrier_con_type", "carrier")
        .agg(
            F.count("*").alias("n_panel_households"),
            F.sum("weight").alias("est_households"),
        )
        .withColumn("penetration", F.col("est_households") / total_weight)
    )


def _sum_by_size(states: DataFrame, counts_column: str) -> list[float | None]:
    return list(
        states.selectExpr(
            *(
                f"sum({counts_column}[{i}] * factor)"
                for i in range(len(HOUSEHOLD_SIZES))
            )
        ).first()
    )
