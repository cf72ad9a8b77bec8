"""Build and write the segment table for one country or all countries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.jobs.stages import Stage, run_stages
from hearthscope.plans.market import Market
from hearthscope.reports.cohorts import (
    count_distinct_devices,
    count_distinct_households,
)
from hearthscope.reports.households import segment_sizes, segment_totals
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.readers import Sources
from hearthscope.sources.schemas import AGES, HOUSEHOLDS, SEGMENT_SCHEMA, empty_table
from hearthscope.sources.stored import StoredTable


def get_segment_parameters(market: Market) -> dict:
    """Return all parameters that determine the segment table, including the provenance of its input deliveries."""
    return {
        **market.provenance(HOUSEHOLDS, AGES),
        "band_column": market.settings.band_column,
        "rules": market.settings.rules.to_config(),
    }


def build_segment_stage(market: Market, path: str) -> Stage:
    return Stage(
        StoredTable(market.sources.spark, path),
        get_segment_parameters(market),
        lambda: market.segment_table,
    )


def run_segment_job(
    sources: Sources,
    output_dir: str,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> DataFrame:
    """Write the segment table to `<output_dir>/segments`, overwriting any existing one, and return the stored table.

    Totals and per-segment sizes are written to `<output_dir>/reports/segment_totals` and `segment_sizes`.
    With `resume`, skip stages already completed with the same parameters.
    """
    spark = sources.spark
    market = Market(sources, settings)
    stage = build_segment_stage(market, f"{output_dir}/segments")
    run_stages([stage], resume)
    segments = stage.table.read()
    summary_builders = {
        "segment_totals": partial(segment_totals, market.members, segments),
        "segment_sizes": partial(segment_sizes, segments),
    }
    input_versions = {"segments": stage.table.last_commit().write}
    run_stages(
        [
            Stage(
                StoredTable(spark, f"{output_dir}/reports/{name}"),
                input_versions,
                build,
            )
            for name, build in summary_builders.items()
        ],
        resume,
    )
    return segments


def segment_all_countries(
    sources: Sources,
    output_dir: str,
    settings: Settings = DEFAULTS,
    redo: Collection[str] = (),
) -> DataFrame:
    """Segment each country's latest snapshot into `<output_dir>/<country>/<snapshot>` and return the segment counts.

    Completed countries are skipped unless listed in `redo`.
    """
    latest_snapshots = dict(sources.deliveries(HOUSEHOLDS))
    stages = {
        country: build_segment_stage(
            Market(sources, replace(settings, country=country, snapshot=snapshot)),
            f"{output_dir}/{country}/{snapshot}",
        )
        for country, snapshot in latest_snapshots.items()
        if sources.deliveries(AGES, country, [settings.age_period])
    }
    run_stages(
        [
            stage
            for country, stage in stages.items()
            if country in redo or not stage.is_finished()
        ]
    )
    counts = [
        _count_segments(stage.table.read(), country, latest_snapshots[country])
        for country, stage in stages.items()
    ]
    if not counts:
        return _count_segments(empty_table(sources.spark, SEGMENT_SCHEMA), "", "")
    return reduce(DataFrame.unionByName, counts)


def _count_segments(segments: DataFrame, country: str, snapshot: str) -> DataFrame:
    grouped = segments.groupBy(
        F.lit(country).alias("country"),
        "segment",
        F.lit(snapshot).alias("snapshot_month"),
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        count_distinct_households(),
        count_distinct_devices(),
    )
