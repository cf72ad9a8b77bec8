"""Select the apps that maximize a campaign's distinct household reach, using greedy maximum coverage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthscope.functions.values import is_addressable, string_array_literal
from hearthscope.operators.joins import skew_join
from hearthscope.sources.workspace import materialize_as_table

_SELECTED_APPS_SCHEMA = pa.schema(
    {
        "segment": pa.string(),
        "place": pa.int32(),
        "app_bundle": pa.string(),
        "n_new": pa.int64(),
    }
)


def plan_reach(segments: DataFrame, apps: DataFrame, max_apps: int = 20) -> DataFrame:
    """Greedily select up to `max_apps` apps per segment by incremental household reach, breaking ties by ascending name.

    Usage is joined once and aggregated into an app set per household, bounded in size by the app catalogue. Each
    iteration scans those sets once for all segments and shuffles only per-app counts. `segments` is read twice.
    """
    device_apps = (
        apps.filter(is_addressable() & F.col("app_bundle").isNotNull())
        .select("ifa", "app_bundle")
        .distinct()
    )
    members = segments.select("segment", "household_id", "ifa").distinct()
    household_apps = skew_join(members, device_apps, "ifa").groupBy(
        "segment", "household_id"
    )
    household_apps = materialize_as_table(
        household_apps.agg(F.collect_set("app_bundle").alias("apps")).drop(
            "household_id"
        )
    )

    selected_apps, plan_rows = defaultdict(list), []
    for rank in range(1, max_apps + 1):
        unreached = household_apps.filter(
            ~F.arrays_overlap("apps", _selected_apps_for_segment(selected_apps))
        )
        top_app = F.min(F.struct(-F.col("n_households"), "app_bundle"))
        top_app_rows = (
            _count_households_per_app(unreached, F.col("apps"))
            .groupBy("segment")
            .agg(top_app)
            .collect()
        )
        if not top_app_rows:
            break
        for segment, (negated_count, app) in top_app_rows:
            selected_apps[segment].append(app)
            plan_rows.append(
                {
                    "segment": segment,
                    "place": rank,
                    "app_bundle": app,
                    "n_new": -negated_count,
                }
            )

    plan = segments.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, _SELECTED_APPS_SCHEMA)
    )
    standalone_reach = _count_households_per_app(
        household_apps,
        F.array_intersect("apps", _selected_apps_for_segment(selected_apps)),
    )
    segment_sizes = segments.groupBy("segment").agg(
        F.count_distinct("household_id").alias("size")
    )
    n_reached = F.sum("n_new").over(Window.partitionBy("segment").orderBy("place"))
    return (
        plan.join(standalone_reach, ["segment", "app_bundle"])
        .join(segment_sizes, "segment")
        .withColumns({"n_reached": n_reached, "reach_share": n_reached / F.col("size")})
        .select(
            "segment",
            "place",
            "app_bundle",
            "n_households",
            "n_new",
            "n_reached",
            "reach_share",
        )
    )


def _selected_apps_for_segment(selected_apps: Mapping[str, Sequence[str]]) -> Column:
    """Return an array column of the apps selected so far for each row's segment."""
    cases = (
        F.when(F.col("segment") == segment, string_array_literal(apps))
        for segment, apps in selected_apps.items()
    )
    return F.coalesce(*cases, string_array_literal([]))


def _count_households_per_app(household_apps: DataFrame, apps: Column) -> DataFrame:
    exploded = household_apps.select("segment", F.explode(apps).alias("app_bundle"))
    return exploded.groupBy("segment", "app_bundle").agg(
        F.count("*").alias("n_households")
    )
