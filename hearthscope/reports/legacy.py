"""Reconcile legacy report figures with the current reports and explain the differences.

The legacy reports had four known issues:

* Join fan-out duplicated every row of a household without Wi-Fi once per (household row, connection row) pair.
* Rows were ranked instead of devices, so one row was the decision maker and its device's other rows counted as members.
* The state report joined on device ID alone, which included a shared device's households from other segments.
* NaN and infinite values were not filtered, so such a score could rank first and such a volume invalidated a sum.

Duplicates are modeled as row weights rather than materialized, because they grow quadratically with household traffic.
Where legacy tie-breaking was nondeterministic, the current tie-breakers apply, followed by segment name.
Handset ages use the current parsing logic and as-of date on both sides.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import (
    BASE_RECORD_COLUMNS,
    WIFI,
    aggregate_device_networks,
    explode_networks,
    is_connection_type,
)
from hearthscope.enrichment.roles import latest_affluence
from hearthscope.functions.ordering import first_by, desc_sort_key
from hearthscope.functions.values import indicator
from hearthscope.operators.joins import skew_join
from hearthscope.plans.market import Market
from hearthscope.plans.parallel import run_concurrently
from hearthscope.reports.households import top_states
from hearthscope.reports.pack import FIGURE_KEY, REPORTS, unpivot_reports, prepared
from hearthscope.sources.workspace import materialize

# Known issues that can affect each report. Unlisted reports are identical under the legacy and current logic.
_ROLE_KNOWN_ISSUES = "repeated_rows,ranked_rows,non_finite_numbers"
KNOWN_ISSUES = {
    "role_counts": _ROLE_KNOWN_ISSUES,
    "avg_household_size": "repeated_rows",
    "top_states": "shared_device_households",
    "mobile_carriers": _ROLE_KNOWN_ISSUES,
    "avg_device_age": _ROLE_KNOWN_ISSUES,
    "device_category_mix": _ROLE_KNOWN_ISSUES,
    "device_vendor_mix": _ROLE_KNOWN_ISSUES,
    "platform_mix": _ROLE_KNOWN_ISSUES,
    "top_app_categories": _ROLE_KNOWN_ISSUES,
    "app_request_totals": _ROLE_KNOWN_ISSUES,
    "connection_counts": "repeated_rows",
    "requests_by_connection_type": "repeated_rows,non_finite_numbers",
}

_NEW_MEASURES = "avg_size_by_household n_households_two_plus avg_age_by_record wifi_by_record cel_by_record".split()
_HANDSET_MIXES = ("device_category_mix", "device_vendor_mix", "platform_mix")
_RELATIVE_TOLERANCE = 1e-12


def weight_no_wifi_rows(segments: DataFrame, connections: DataFrame) -> DataFrame:
    """Add each segment row's legacy duplication factor as `weight`."""
    devices = connections.groupBy("ifa").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_connection_type(WIFI)).alias("n_wifi"),
    )
    household_weights = (
        skew_join(segments, devices, "ifa")
        .groupBy("household_id")
        .agg(F.when(F.sum("n_wifi") == 0, F.sum("n_rows")).alias("weight"))
    )
    return skew_join(segments, household_weights, "household_id", "left").fillna(
        {"weight": 1}
    )


def assign_legacy_roles(scored_members: DataFrame) -> DataFrame:
    """Assign weighted roles: one copy of each household's top-ranked row is the decision maker, the rest are members."""
    row_counts = scored_members.groupBy("household_id", "ifa", "segment").agg(
        F.sum("weight").alias("copies")
    )
    row_key = F.struct("ifa", "segment")
    top_rows = scored_members.groupBy("household_id").agg(
        first_by(
            row_key,
            ~F.isnan("delivered_score"),
            desc_sort_key("delivered_score"),
            row_key,
        ).alias("leader")
    )
    decision_maker_weight = indicator(row_key == F.col("leader")).cast("long")
    roles = F.array(
        F.struct(
            F.lit(1).alias("decision_maker"), decision_maker_weight.alias("weight")
        ),
        F.struct(
            F.lit(0).alias("decision_maker"),
            (F.col("copies") - decision_maker_weight).alias("weight"),
        ),
    )
    exploded = skew_join(row_counts, top_rows, "household_id").select(
        "household_id", "ifa", "segment", F.inline(roles)
    )
    return exploded.filter(F.col("weight") > 0)


def _build_legacy_market(rebuilt: Market) -> Market:
    legacy = Market(rebuilt.sources, rebuilt.settings)
    legacy.handsets, legacy.app_requests = rebuilt.handsets, rebuilt.app_requests
    legacy.segments = weight_no_wifi_rows(rebuilt.segments, rebuilt.connections)
    legacy.networks = aggregate_device_networks(
        explode_networks(rebuilt.telco, BASE_RECORD_COLUMNS)
    )
    raw_affluence = rebuilt.affluence.withColumn(
        "delivered_score", F.col("final_score")
    )
    legacy.latest_affluence = latest_affluence(raw_affluence, carry=["delivered_score"])
    legacy.keep("segments").keep("scored_members")
    legacy.roles = assign_legacy_roles(legacy.scored_members)
    return legacy.keep("roles")


def _legacy_top_states(legacy: Market) -> DataFrame:
    device_households = legacy.scored_members.select(
        "ifa", "household_id", "home_state"
    )
    return top_states(
        skew_join(device_households, legacy.segment_devices, "ifa"),
        legacy.settings.top_k,
    )


def reconcile(market: Market) -> DataFrame:
    """Return every figure in the legacy or current reports, with both values, their difference and possible causes.

    Both sides are ranked before the top-k filter, so an entry outside one side's top k keeps its value and rank there.
    """
    legacy_builders = {name: REPORTS[name] for name in KNOWN_ISSUES} | {
        "top_states": _legacy_top_states
    }
    with prepared(
        Market(
            market.sources, replace(market.settings, top_k=None), market.segment_table
        )
    ) as rebuilt:
        rebuilt_reports = _compute_reports(rebuilt, REPORTS)
        with _build_legacy_market(rebuilt).partitioned_by_device(
            "segment_devices", "role_devices"
        ) as legacy:
            legacy_reports = rebuilt_reports | _compute_reports(legacy, legacy_builders)
    unpivoted_dfs = [
        unpivot_reports(reports).select(
            *FIGURE_KEY, F.struct("amount", "place").alias(side)
        )
        for side, reports in (("legacy", legacy_reports), ("rebuilt", rebuilt_reports))
    ]
    paired_figures = (
        unpivoted_dfs[0]
        .unionByName(unpivoted_dfs[1], allowMissingColumns=True)
        .filter(_is_in_legacy_report())
        .groupBy(*FIGURE_KEY)
        .agg(F.max("legacy").alias("legacy"), F.max("rebuilt").alias("rebuilt"))
    )
    if market.settings.top_k is not None:
        paired_figures = paired_figures.filter(
            F.coalesce(F.least("legacy.place", "rebuilt.place"), F.lit(1))
            <= market.settings.top_k
        )
    return _compare_figures(paired_figures)


def _compute_reports(market: Market, builders: dict) -> dict[str, DataFrame]:
    def compute(name: str) -> DataFrame:
        return materialize(builders[name](market))

    return dict(
        zip(
            builders,
            run_concurrently(
                market.sources.spark, [partial(compute, name) for name in builders]
            ),
        )
    )


def _is_in_legacy_report() -> Column:
    """Match legacy measures. Handset mixes reported devices for decision makers and connection rows for the rest."""
    mix_measure = F.when(F.col("decision_maker") == 1, "n_devices").otherwise("n_rows")
    is_mix = F.col("report").isin(*_HANDSET_MIXES)
    return F.when(is_mix, F.col("measure") == mix_measure).otherwise(
        ~F.col("measure").isin(*_NEW_MEASURES)
    )


def _compare_figures(paired_figures: DataFrame) -> DataFrame:
    old = F.col("legacy.amount")
    new = F.col("rebuilt.amount")
    status = (
        F.when(F.col("rebuilt").isNull(), "legacy_only")
        .when(F.col("legacy").isNull(), "rebuilt_only")
        .when(
            old.eqNullSafe(new)
            | (F.abs(old - new) <= _RELATIVE_TOLERANCE * F.abs(new)),
            "same",
        )
        .otherwise("differs")
    )
    issues_by_report = F.map_from_arrays(
        F.lit(list(KNOWN_ISSUES)), F.lit(list(KNOWN_ISSUES.values()))
    )
    return paired_figures.select(
        *FIGURE_KEY,
        old.alias("legacy_amount"),
        new.alias("rebuilt_amount"),
        (old - new).alias("difference"),
        F.try_divide(old, new).alias("ratio"),
        F.col("legacy.place").alias("legacy_place"),
        F.col("rebuilt.place").alias("rebuilt_place"),
        status.alias("status"),
        F.when(status != "same", F.try_element_at(issues_by_report, "report")).alias(
            "possible_causes"
        ),
    )
