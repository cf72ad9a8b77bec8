"""Maintain monthly app usage per device and category, handling late-arriving and duplicate rows.

Rows that differ only in `loaded_at` are deduplicated into one observation, which is late if no copy arrived before the
monthly cutoff. Late subtotals are stored alongside each total, so a backfill overwrites them instead of incrementing
them and is idempotent.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.periods import day_of_next_month
from hearthscope.functions.values import total
from hearthscope.sources.fingerprints import compute_fingerprint
from hearthscope.sources.readers import Delivery, Sources
from hearthscope.sources.schemas import APPS
from hearthscope.sources.stored import StoredTable
from hearthscope.sources.workspace import materialize

# Rows are late if loaded at or after 00:00 UTC on this day of the following month.
LATE_CUTOFF_DAY = 8

PARTITION_COLUMNS = ["country", "data_month"]
MERGE_KEY = [*PARTITION_COLUMNS, "ifa", "app_l1_name"]


def is_late_arrival() -> Column:
    return F.col("loaded_at") >= day_of_next_month("data_month", LATE_CUTOFF_DAY)


def aggregate_device_totals(apps: DataFrame) -> DataFrame:
    """Aggregate deduplicated observation and request counts, with late subtotals, per month, device and category."""
    observations = apps.groupBy(*APPS.content_columns).agg(
        F.bool_and(is_late_arrival()).alias("is_late")
    )
    return observations.groupBy(*MERGE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_late").alias("n_late"),
        total("brq_count").alias("sum_brq"),
        total(F.when(F.col("is_late"), F.col("brq_count"))).alias("late_brq"),
    )


def get_on_time_totals(totals: DataFrame) -> DataFrame:
    on_time_columns = {
        "n_rows": F.col("n_rows") - F.col("n_late"),
        "sum_brq": F.col("sum_brq") - F.col("late_brq"),
    }
    zero = F.lit(0).cast("long")
    return totals.withColumns(
        {**on_time_columns, "n_late": zero, "late_brq": zero}
    ).filter(F.col("n_rows") > 0)


def get_late_totals(totals: DataFrame) -> DataFrame:
    return totals.filter(F.col("n_late") > 0).withColumns(
        {"n_rows": F.col("n_late"), "sum_brq": F.col("late_brq")}
    )


def run_backfill(sources: Sources, path: str) -> DataFrame:
    """Incrementally update and return the table at `path`, partitioned by country and month.

    A month with new on-time rows is first rewritten from on-time rows only, then late observations are merged in. Only
    months with changed files are read, and only those with changed rows are written, so a run with no changes costs a
    single file listing.
    """
    table = StoredTable(sources.spark, path, partition_by=PARTITION_COLUMNS)
    table.publish()
    previous_metadata = {
        "files": None,
        "months": {},
        "on_time": {},
        "late": {},
        **table.note(),
    }
    source_fingerprint = sources.file_fingerprint(APPS)
    if source_fingerprint == previous_metadata["files"]:
        return table.read()
    month_fingerprints = {
        "/".join(delivery): fingerprint
        for delivery, fingerprint in sources.fingerprints(APPS).items()
    }
    changed_months = [
        month
        for month, fingerprint in month_fingerprints.items()
        if fingerprint != previous_metadata["months"].get(month)
    ]
    apps = sources.read_deliveries(
        APPS, [Delivery(*month.split("/")) for month in changed_months]
    )
    on_time_fingerprints, late_fingerprints = _compute_month_fingerprints(
        apps, changed_months
    )
    months_to_load = {
        month
        for month in changed_months
        if on_time_fingerprints[month] != previous_metadata["on_time"].get(month)
    }
    merged_fingerprints = {
        month: fingerprint
        for month, fingerprint in previous_metadata["late"].items()
        if month not in months_to_load
    }
    months_to_merge = {
        month
        for month in changed_months
        if late_fingerprints[month] != merged_fingerprints.get(month)
    }
    totals = materialize(
        aggregate_device_totals(_filter_months(apps, months_to_load | months_to_merge))
    )

    # Mark changed months as processed only in the final commit, so they are reread after an interrupted run.
    unchanged_fingerprints = {
        month: fingerprint
        for month, fingerprint in month_fingerprints.items()
        if month not in changed_months
    }
    load_metadata = {
        "files": None,
        "months": unchanged_fingerprints,
        "on_time": previous_metadata["on_time"] | on_time_fingerprints,
        "late": merged_fingerprints,
    }
    if months_to_load:
        table.replace_partitions(
            get_on_time_totals(_filter_months(totals, months_to_load)),
            _parse_partitions(months_to_load),
            load_metadata,
        )
    stored_totals = table.read() if table.exists() else totals.limit(0)
    subtotals = _filter_months(
        get_on_time_totals(stored_totals).unionByName(get_late_totals(totals)),
        months_to_merge,
    )
    merged_totals = subtotals.groupBy(*MERGE_KEY).agg(
        *_sum_columns("n_rows", "n_late", "sum_brq", "late_brq")
    )
    final_metadata = {
        **load_metadata,
        "files": source_fingerprint,
        "months": month_fingerprints,
        "late": merged_fingerprints | late_fingerprints,
    }
    table.replace_partitions(
        merged_totals, _parse_partitions(months_to_merge), final_metadata
    )
    return table.read()


def aggregate_category_totals(usage: DataFrame) -> DataFrame:
    """Aggregate device-level usage by country, month and category."""
    grouped = usage.groupBy(*PARTITION_COLUMNS, "app_l1_name")
    return grouped.agg(
        *_sum_columns("n_rows", "n_late"),
        F.count("ifa").alias("n_devices"),
        *_sum_columns("sum_brq", "late_brq"),
    )


def _compute_month_fingerprints(
    apps: DataFrame, months: Collection[str]
) -> tuple[dict, dict]:
    """Return on-time and late row fingerprints keyed by `country/month`, with None where there are no such rows."""
    on_time_fingerprints = dict.fromkeys(months)
    late_fingerprints = dict.fromkeys(months)
    fingerprints = apps.groupBy(*PARTITION_COLUMNS, is_late_arrival()).agg(
        compute_fingerprint(APPS.content_columns)
    )
    for country, month, is_late, fingerprint in fingerprints.collect():
        (late_fingerprints if is_late else on_time_fingerprints)[
            f"{country}/{month}"
        ] = fingerprint
    return on_time_fingerprints, late_fingerprints


def _parse_partitions(months: Collection[str]) -> list[list[str]]:
    return [month.split("/") for month in months]


def _filter_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter to the given `country/month` keys. The separate month predicate is the one pushed down to the scan."""
    periods = sorted({month.partition("/")[2] for month in months})
    return df.filter(
        F.col("data_month").isin(periods)
        & F.concat_ws("/", *PARTITION_COLUMNS).isin(sorted(months))
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
