"""Streaming jobs that maintain segment labels, Wi-Fi flags and usage totals against static household tables.

Joins to those tables run per micro-batch rather than in the streaming query. This lets each batch be pre-aggregated by
device, and lets adaptive query execution split skewed keys, which it doesn't do in a stateful stream.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import (
    BASE_RECORD_COLUMNS,
    WIFI,
    flatten_connections,
    is_connection_type,
)
from hearthscope.functions.periods import utc_date
from hearthscope.functions.values import indicator, is_addressable, total
from hearthscope.operators.joins import skew_join
from hearthscope.plans.market import Market
from hearthscope.segments.assignment import (
    ASSIGNMENT_KEY,
    diff_assignments,
    segment_households,
)
from hearthscope.segments.members import (
    filter_eligible_households,
    explode_members,
    select_valid_bands,
)
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.fingerprints import compute_fingerprint
from hearthscope.sources.readers import Sources
from hearthscope.sources.schemas import AGES, APPS, HOUSEHOLDS, TELCO
from hearthscope.sources.stored import MergedTable
from hearthscope.sources.workspace import materialize_as_table
from hearthscope.streaming.runner import (
    INITIAL_BATCH_ID,
    StreamJob,
    distinct_rows,
    make_last_write_wins_merge,
    upsert_once,
)


class SegmentAssignments(StreamJob):
    """Maintains `<output>/assignments` as the result of applying the segment rules to all age rows received so far.

    Each batch relabels only the households that contain one of its devices, and stores the added and removed labels.
    Households are stored once, keyed by device and by household ID, for per-batch lookups. They must not change.
    """

    @cached_property
    def memberships(self) -> MergedTable:
        return self.merged_table("memberships", ["ifa"], distinct_rows)

    @cached_property
    def listings(self) -> MergedTable:
        return self.merged_table("listings", ["household_id"], distinct_rows)

    @cached_property
    def bands(self) -> MergedTable:
        return self.merged_table("bands", ["ifa"], distinct_rows)

    @cached_property
    def assignments(self) -> MergedTable:
        def get_active_assignments(changes_df: DataFrame) -> DataFrame:
            return make_last_write_wins_merge(ASSIGNMENT_KEY)(changes_df).filter(
                F.col("change_type") == "added"
            )

        return self.merged_table(
            "assignments", ["household_id"], get_active_assignments
        )

    def fixed_inputs(self) -> dict:
        return Market(self.sources, self.settings).provenance(HOUSEHOLDS)

    def prepare(self) -> None:
        households_df = Market(self.sources, self.settings).households
        listings_df = filter_eligible_households(households_df).select(
            *HOUSEHOLDS.file_schema.names
        )
        memberships_df = explode_members(listings_df).select("ifa", "household_id")
        for table, df in (
            (self.listings, listings_df),
            (self.memberships, memberships_df),
        ):
            upsert_once(table, df.distinct(), INITIAL_BATCH_ID)

    def updates(self) -> DataFrame:
        df = self.arrivals(AGES, self.settings.country).filter(
            F.col("run_date").startswith(self.settings.age_period)
        )
        return select_valid_bands(df, self.settings.band_column).drop("run_date")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bands_df = materialize_as_table(batch_df.distinct())
        upsert_once(self.bands, bands_df, batch_id)
        affected_ids_df = materialize_as_table(
            self.memberships.read_for(bands_df).select("household_id").distinct()
        )
        listings_df = materialize_as_table(self.listings.read_for(affected_ids_df))
        new_df = segment_households(
            listings_df,
            self.bands.read_for(explode_members(listings_df)),
            self.settings.rules,
        )
        old_df = (
            self.assignments.read_for(affected_ids_df)
            if self.assignments.exists()
            else new_df.limit(0)
        )
        upsert_once(self.assignments, diff_assignments(old_df, new_df), batch_id)

    def result(self) -> DataFrame:
        return self.assignments.read().select(*ASSIGNMENT_KEY)


class SegmentedStreamJob(StreamJob):
    """Base class for jobs that join incoming rows to a static segment table and fail if resumed with a different one.

    The distinct pairs of `ifa` and the subclass's `MATCHED_TO` column are stored once, for per-batch lookups.
    """

    MATCHED_TO: str

    def __init__(
        self,
        sources: Sources,
        output: str,
        segments: DataFrame,
        settings: Settings = DEFAULTS,
        **options,
    ):
        super().__init__(sources, output, settings, **options)
        self.segments = segments

    @cached_property
    def pairs(self) -> DataFrame:
        return materialize_as_table(
            self.segments.select("ifa", self.MATCHED_TO).distinct()
        )

    @cached_property
    def devices(self) -> MergedTable:
        return self.merged_table("devices", ["ifa"], distinct_rows)

    def fixed_inputs(self) -> dict:
        return {
            "segments": self.pairs.agg(compute_fingerprint(self.pairs.columns)).first()[
                0
            ]
        }

    def prepare(self) -> None:
        upsert_once(self.devices, self.pairs, INITIAL_BATCH_ID)

    def matched(self, device_agg_df: DataFrame) -> DataFrame:
        """Join a batch pre-aggregated by device to the device lookup table on `ifa`, returning one row per match."""
        device_agg_df = materialize_as_table(device_agg_df)
        return skew_join(self.devices.read_for(device_agg_df), device_agg_df, "ifa")


class HouseholdWifi(SegmentedStreamJob):
    """Maintains each segmented household's Wi-Fi flag, first Wi-Fi month and last month seen in `<output>/wifi`."""

    MATCHED_TO = "household_id"

    @cached_property
    def table(self) -> MergedTable:
        return self.merged_table("wifi", ["household_id"], _compute_wifi_flags)

    def prepare(self) -> None:
        super().prepare()
        if not self.table.exists():
            null_month = F.lit(None).cast("string")
            initial_df = self.pairs.withColumns(
                {"first_wifi_month": null_month, "last_seen_month": null_month}
            )
            self.table.upsert(_compute_wifi_flags(initial_df))

    def updates(self) -> DataFrame:
        return flatten_connections(
            self.arrivals(TELCO, self.settings.country), BASE_RECORD_COLUMNS
        ).select(
            "ifa",
            F.when(is_connection_type(WIFI), F.col("data_month")).alias(
                "first_wifi_month"
            ),
            F.col("data_month").alias("last_seen_month"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_once(
            self.table,
            _compute_wifi_flags(self.matched(_aggregate_months_seen(batch_df, "ifa"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _aggregate_months_seen(observations: DataFrame, key: str) -> DataFrame:
    return observations.groupBy(key).agg(
        F.min("first_wifi_month").alias("first_wifi_month"),
        F.max("last_seen_month").alias("last_seen_month"),
    )


def _compute_wifi_flags(observations: DataFrame) -> DataFrame:
    has_wifi = indicator(
        F.col("first_wifi_month").isNotNull() | F.col("last_seen_month").isNull()
    )
    households_df = _aggregate_months_seen(observations, "household_id")
    return households_df.select(
        "household_id",
        has_wifi.alias("has_wifi"),
        "first_wifi_month",
        "last_seen_month",
    )


class DailySegmentUsage(SegmentedStreamJob):
    """Maintains app row and request counts per UTC day, segment and category in `<output>/daily_usage`."""

    MATCHED_TO = "segment"

    @cached_property
    def table(self) -> MergedTable:
        return self.merged_table(
            "daily_usage",
            ["usage_date"],
            partial(_aggregate_daily_totals, per="segment"),
        )

    def updates(self) -> DataFrame:
        apps_df = self.arrivals(APPS, self.settings.country).filter(
            is_addressable() & F.col("seen_at").isNotNull()
        )
        return apps_df.select(
            utc_date("seen_at").alias("usage_date"),
            "ifa",
            "app_l1_name",
            F.lit(1).alias("n_rows"),
            F.col("brq_count").alias("sum_brq"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        usage = self.matched(_aggregate_daily_totals(batch_df, per="ifa"))
        upsert_once(self.table, _aggregate_daily_totals(usage, per="segment"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _aggregate_daily_totals(usage: DataFrame, per: str) -> DataFrame:
    grouped_usage = usage.groupBy("usage_date", per, "app_l1_name")
    return grouped_usage.agg(
        F.sum("n_rows").alias("n_rows"), total("sum_brq").alias("sum_brq")
    )
