"""Tables derived from the raw sources and shared by jobs and analyses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from hearthscope.enrichment.apps import aggregate_app_usage, categories_used
from hearthscope.enrichment.connections import (
    BASE_RECORD_COLUMNS,
    aggregate_device_handsets,
    aggregate_device_networks,
    flatten_connections,
)
from hearthscope.enrichment.profiles import household_profiles
from hearthscope.enrichment.roles import (
    assign_roles,
    decision_makers,
    latest_affluence,
    join_affluence_scores,
)
from hearthscope.enrichment.sims import current_carriers, get_monthly_main_carriers
from hearthscope.enrichment.wifi import household_wifi
from hearthscope.plans.parallel import run_concurrently
from hearthscope.reports.cohorts import BY_ROLE, BY_SEGMENT, get_cohort_devices
from hearthscope.segments.assignment import ASSIGNMENT_KEY, segment_households
from hearthscope.segments.members import (
    filter_eligible_households,
    explode_members,
    select_valid_bands,
)
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.readers import Sources, open_sources
from hearthscope.sources.schemas import AFFLUENCE, AGES, APPS, HOUSEHOLDS, TELCO, Source
from hearthscope.sources.stored import read_segments
from hearthscope.sources.workspace import materialize


class Market:
    """Source and derived tables for one country over the configured periods.

    Every table is a lazy DataFrame, planned on first access, so unused sources are never opened. Pass
    `segment_table` to use a stored segment table instead of applying the segmentation rules.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings = DEFAULTS,
        segment_table: DataFrame | None = None,
    ) -> None:
        self.sources = sources
        self.settings = settings
        if segment_table is not None:
            self.segment_table = segment_table

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Market:
        stored_segments = (
            read_segments(spark, settings.stored_segments)
            if settings.stored_segments
            else None
        )
        return cls(open_sources(spark, data_dir), settings, stored_segments)

    def keep(self, *tables: str) -> Market:
        """Materialize the named tables concurrently, so that repeated reads don't recompute them.

        Materialize a table's upstream dependencies in an earlier call than the table itself.
        """
        materialized = run_concurrently(
            self.sources.spark,
            [partial(materialize, getattr(self, name)) for name in tables],
        )
        vars(self).update(zip(tables, materialized))
        return self

    def keep_role_inputs(self) -> Market:
        """Materialize only the `scored_members` columns needed for roles, as a checkpoint blocks column pruning."""
        self.scored_members = self.scored_members.select(
            *ASSIGNMENT_KEY, "final_score", "final_affluence"
        )
        return self.keep("scored_members")

    @contextmanager
    def partitioned_by_device(self, *tables: str) -> Iterator[Market]:
        """Cache the named tables co-partitioned by `ifa` within the context, so that they join without a shuffle.

        The tables must have only a few rows per device. Caching is used because a checkpoint doesn't preserve
        partitioning. Cached partitions are recomputed if their executor is lost.
        """
        originals = {name: getattr(self, name) for name in tables}
        n_partitions = int(self.sources.spark.conf.get("spark.sql.shuffle.partitions"))
        cached = {
            name: df.repartition(n_partitions, "ifa")
            .sortWithinPartitions("ifa")
            .persist()
            for name, df in originals.items()
        }
        try:
            run_concurrently(self.sources.spark, [df.count for df in cached.values()])
            vars(self).update(cached)
            yield self
        finally:
            vars(self).update(originals)
            for df in cached.values():
                df.unpersist()

    def check_inputs(self, *tables: str) -> None:
        """Open the named tables' sources, so that a missing folder or schema mismatch fails before any write."""
        run_concurrently(
            self.sources.spark, [partial(getattr, self, name) for name in tables]
        )

    def read(self, source: Source) -> DataFrame:
        return self.sources.read(
            source, self.settings.country, self.settings.periods_of(source)
        )

    def provenance(self, *sources: Source) -> dict:
        """Return each source's location, country, periods and fingerprints, for a stage to record as lineage."""
        country = self.settings.country

        def describe_source(source: Source) -> tuple[str, dict]:
            periods = self.settings.periods_of(source)
            fingerprints = self.sources.fingerprints(source, country, periods)
            return source.name, {
                "location": self.sources.location(source),
                "country": country,
                "periods": periods,
                "fingerprints": {
                    delivery.period: fingerprint
                    for delivery, fingerprint in fingerprints.items()
                },
            }

        return dict(
            run_concurrently(
                self.sources.spark,
                [partial(describe_source, source) for source in sources],
            )
        )

    @cached_property
    def snapshots(self) -> list[str]:
        """The months of the selected household snapshots, in order."""
        deliveries = self.sources.deliveries(
            HOUSEHOLDS, self.settings.country, self.settings.periods_of(HOUSEHOLDS)
        )
        return [delivery.period for delivery in deliveries]

    @cached_property
    def households(self) -> DataFrame:
        return self.read(HOUSEHOLDS)

    @cached_property
    def telco(self) -> DataFrame:
        return self.read(TELCO)

    @cached_property
    def affluence(self) -> DataFrame:
        return self.read(AFFLUENCE)

    @cached_property
    def apps(self) -> DataFrame:
        return self.read(APPS)

    @cached_property
    def members(self) -> DataFrame:
        """One row per listed member of an eligible household row, including duplicates."""
        members = explode_members(filter_eligible_households(self.households))
        return members.select(
            "household_id", "snapshot_month", "household_size", "home_state", "ifa"
        )

    @cached_property
    def bands(self) -> DataFrame:
        """Rows with a valid age band in the configured age period."""
        return select_valid_bands(self.read(AGES), self.settings.band_column)

    @cached_property
    def segment_table(self) -> DataFrame:
        """One row per household listing, member device and segment."""
        return segment_households(self.households, self.bands, self.settings.rules)

    @cached_property
    def segments(self) -> DataFrame:
        """The segment table without the member list, which no analysis needs."""
        return self.segment_table.select(
            "household_id", "ifa", "segment", "household_size", "home_state"
        )

    @cached_property
    def connections(self) -> DataFrame:
        """Flattened connection records (base columns only) for the configured telco months."""
        return flatten_connections(self.telco, BASE_RECORD_COLUMNS)

    @cached_property
    def connection_history(self) -> DataFrame:
        """Flattened connection records (base columns only) for all delivered months, for trend analysis."""
        return flatten_connections(
            self.sources.read(TELCO, self.settings.country), BASE_RECORD_COLUMNS
        )

    @cached_property
    def networks(self) -> DataFrame:
        """Request volume per device, carrier and connection type."""
        return aggregate_device_networks(self.connections)

    @cached_property
    def handsets(self) -> DataFrame:
        """Ages and connection counters per device and handset type."""
        return aggregate_device_handsets(self.telco, self.settings.as_of)

    @cached_property
    def main_carriers(self) -> DataFrame:
        """Each device's most-used mobile carrier per month."""
        return get_monthly_main_carriers(self.connection_history)

    @cached_property
    def current_carriers(self) -> DataFrame:
        """Each device's main carrier in its latest month."""
        return current_carriers(self.connection_history)

    @cached_property
    def wifi(self) -> DataFrame:
        """Each segmented household's Wi-Fi flag."""
        return household_wifi(self.segments, self.connections)

    @cached_property
    def latest_affluence(self) -> DataFrame:
        """Each device's latest affluence estimate."""
        return latest_affluence(self.affluence)

    @cached_property
    def scored_members(self) -> DataFrame:
        """Segment rows joined to their affluence estimate, excluding rows without one."""
        return join_affluence_scores(self.segments, self.latest_affluence)

    @cached_property
    def decision_makers(self) -> DataFrame:
        """The device with the highest affluence in each household."""
        return decision_makers(self.scored_members)

    @cached_property
    def roles(self) -> DataFrame:
        """Scored members with their role. Reads `scored_members` twice, so materialize it first with `keep`."""
        return assign_roles(self.scored_members)

    @cached_property
    def household_profiles(self) -> DataFrame:
        """One targeting record per household. Reads `segments` four times, so materialize it first with `keep`."""
        return household_profiles(
            self.segments,
            self.wifi,
            self.decision_makers,
            self.current_carriers,
            self.networks,
        )

    @cached_property
    def app_requests(self) -> DataFrame:
        """Requests per device and app category."""
        return aggregate_app_usage(self.apps).select("ifa", "app_l1_name", "sum_brq")

    @cached_property
    def categories_used(self) -> DataFrame:
        """App rows per addressable device and named category."""
        return categories_used(self.apps)

    @cached_property
    def segment_devices(self) -> DataFrame:
        """Devices per segment, weighted by row count."""
        return get_cohort_devices(self.segments, BY_SEGMENT)

    @cached_property
    def role_devices(self) -> DataFrame:
        """Devices per segment and role, weighted by row count."""
        return get_cohort_devices(self.roles, BY_ROLE)
