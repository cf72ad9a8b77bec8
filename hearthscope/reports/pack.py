"""Registry of the eighteen per-segment telco reports, and their conversion to a common long format."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.plans.market import Market
from hearthscope.reports import apps, handsets, households, networks

REPORTS: dict[str, Callable[[Market], DataFrame]] = {
    "role_counts": lambda m: households.role_counts(m.roles),
    "avg_household_size": lambda m: households.avg_household_size(m.segments),
    "affluence_mix": lambda m: households.affluence_mix(
        m.scored_members, m.settings.top_k
    ),
    "top_states": lambda m: households.top_states(m.scored_members, m.settings.top_k),
    "known_state_households": lambda m: households.known_state_households(m.segments),
    "mobile_carriers": lambda m: networks.mobile_carriers(
        m.role_devices, m.networks, m.settings.top_k
    ),
    "multi_sim_households": lambda m: networks.multi_sim_households(
        m.segments, m.networks
    ),
    "avg_device_age": lambda m: handsets.avg_device_age(m.role_devices, m.handsets),
    "device_category_mix": lambda m: handsets.device_category_mix(
        m.role_devices, m.handsets, m.settings.top_k
    ),
    "device_vendor_mix": lambda m: handsets.device_vendor_mix(
        m.role_devices, m.handsets, m.settings.top_k
    ),
    "platform_mix": lambda m: handsets.platform_mix(
        m.role_devices, m.handsets, m.settings.top_k
    ),
    "top_app_categories": lambda m: apps.top_app_categories(
        m.role_devices, m.app_requests, m.settings.top_k
    ),
    "app_request_totals": lambda m: apps.app_request_totals(
        m.role_devices, m.app_requests
    ),
    "connection_counts": lambda m: networks.connection_counts(
        m.segment_devices, m.handsets
    ),
    "requests_by_connection_type": lambda m: networks.requests_by_connection_type(
        m.segment_devices, m.networks
    ),
    "home_isps": lambda m: networks.home_isps(
        m.segment_devices, m.networks, m.settings.top_k
    ),
    "no_wifi_connection_types": lambda m: networks.no_wifi_connection_types(
        m.segments, m.wifi, m.networks
    ),
    "no_wifi_reach": lambda m: networks.no_wifi_reach(m.segments, m.wifi, m.networks),
}

FIGURE_KEY = ("report", "segment", "decision_maker", "dimension", "measure")


@contextmanager
def prepared(market: Market) -> Iterator[Market]:
    """Materialize the intermediate tables shared by multiple reports.

    Within the context, no report reads a raw source, and device cohort reports shuffle only partial aggregates.
    """
    market.keep("segments").keep("scored_members", "wifi").keep("roles")
    with market.partitioned_by_device(
        "segment_devices", "role_devices", "networks", "handsets", "app_requests"
    ):
        yield market


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the named reports, producing one row per report row and measure."""
    return reduce(
        DataFrame.unionByName,
        (_unpivot_report(name, report) for name, report in reports.items()),
    )


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report. Apart from cohort keys and rank, it holds measures and at most one string dimension column."""
    dtypes = {
        column: dtype
        for column, dtype in report.dtypes
        if column not in ("segment", "decision_maker", "place")
    }
    dimension = next(
        (column for column, dtype in dtypes.items() if dtype == "string"), None
    )
    measure_columns = {
        column: F.col(column) for column in dtypes if column != dimension
    } or {"present": F.lit(1)}
    measures = [
        F.struct(F.lit(measure).alias("measure"), amount.cast("double").alias("amount"))
        for measure, amount in measure_columns.items()
    ]

    def column_or_null(column: str | None, dtype: str) -> Column:
        return F.col(column) if column in report.columns else F.lit(None).cast(dtype)

    return report.select(
        F.lit(name).alias("report"),
        "segment",
        column_or_null("decision_maker", "int").alias("decision_maker"),
        column_or_null(dimension, "string").alias("dimension"),
        column_or_null("place", "int").alias("place"),
        F.inline(F.array(*measures)),
    ).select(*FIGURE_KEY, "place", "amount")
