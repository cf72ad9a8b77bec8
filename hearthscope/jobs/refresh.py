"""Incrementally refresh a stored segment table from a newer age run, recomputing only affected households."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from hearthscope.jobs.segment_job import get_segment_parameters
from hearthscope.jobs.stages import normalize_parameters
from hearthscope.operators.joins import skew_join
from hearthscope.plans.market import Market
from hearthscope.segments.assignment import (
    diff_assignments,
    find_households_with_devices,
    segment_households,
)
from hearthscope.segments.members import supersede_bands
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.readers import Sources
from hearthscope.sources.schemas import AGES
from hearthscope.sources.stored import StoredTable
from hearthscope.sources.workspace import materialize, materialize_as_table


def refresh_segment_table(
    sources: Sources, output_dir: str, age_period: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply a later period's age runs to `<output_dir>/segments` and return the segment membership changes.

    `settings` must match those used to build the table. The refreshed table equals a full rebuild using each device's
    latest age bands. Changes are written to `<output_dir>/segment_changes/<age_period>`. Reapplying the same runs
    writes nothing and returns the stored changes.
    """
    market = Market(sources, settings)
    table = StoredTable(sources.spark, f"{output_dir}/segments")
    changes_table = StoredTable(
        sources.spark, f"{output_dir}/segment_changes/{age_period}"
    )
    table.publish()
    current_segments = table.read()
    stored_parameters = dict(table.note().get("parameters", {}))
    applied_updates = stored_parameters.pop("age_updates", {})
    if stored_parameters != normalize_parameters(get_segment_parameters(market)):
        raise ValueError(
            f"{table.path} was built from other deliveries or settings; run the segment job instead"
        )
    if age_period <= settings.age_period:
        raise ValueError(
            f"age period {age_period} is not later than the table's own, {settings.age_period}"
        )
    markets_by_period = {
        period: Market(sources, replace(settings, age_period=period))
        for period in sorted({*applied_updates, age_period})
    }
    updates = {
        period: normalize_parameters(period_market.provenance(AGES))
        for period, period_market in markets_by_period.items()
    }
    if updates == applied_updates:
        return changes_table.read()

    bands = reduce(
        supersede_bands,
        (period_market.bands for period_market in markets_by_period.values()),
        market.bands,
    )
    # Reprocess a previously applied period if it has since received late-arriving files.
    pending_bands = [
        period_market.bands
        for period, period_market in markets_by_period.items()
        if updates[period] != applied_updates.get(period)
    ]
    affected_ids = materialize_as_table(
        find_households_with_devices(
            market.households, reduce(DataFrame.union, pending_bands)
        )
    )
    affected_households = skew_join(
        market.households, affected_ids, "household_id", "left_semi"
    )
    recomputed_segments = materialize(
        segment_households(affected_households, bands, settings.rules)
    )
    # Write the diff first: it can't be computed once the segment table is overwritten.
    changes_table.replace(
        diff_assignments(
            skew_join(current_segments, affected_ids, "household_id", "left_semi"),
            recomputed_segments,
        )
    )
    merged_segments = recomputed_segments.unionByName(
        skew_join(current_segments, affected_ids, "household_id", "left_anti")
    )
    table.replace(
        merged_segments, {"parameters": {**stored_parameters, "age_updates": updates}}
    )
    return changes_table.read()
