"""Erase opted-out devices from the stored source tables and the derived segment table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.functions.values import is_addressable, row_digest
from hearthscope.jobs.stages import Stage, run_stages
from hearthscope.operators.joins import skew_join
from hearthscope.plans.market import Market
from hearthscope.plans.parallel import run_concurrently
from hearthscope.settings import DEFAULTS, Settings
from hearthscope.sources.readers import Delivery, Sources, TableSources
from hearthscope.sources.schemas import AGES, ALL_SOURCES, HOUSEHOLDS, Source
from hearthscope.sources.stored import StoredTable
from hearthscope.sources.workspace import materialize_as_table

AUDIT_KEY = ["table_name", "country", "portion"]


class DeviceStore(TableSources):
    """Storage under `root` for the five source tables, partitioned by country and period, and the segment table.

    Any job or query can read it like any other `TableSources`.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, root)
        self.settings = settings
        self.segments = StoredTable(spark, f"{self.root}/segments")

    def stored(self, source: Source) -> StoredTable:
        return StoredTable(
            self.spark, self.location(source), ["country", source.period]
        )

    def load(self, sources: Sources) -> None:
        """Load all deliveries into the store and build the segment table."""
        run_concurrently(
            self.spark,
            [
                partial(self.stored(source).replace, sources.read(source))
                for source in ALL_SOURCES
            ],
        )
        self.update_segments()

    def update_segments(self) -> None:
        """Rebuild the segment table unless it is up to date with the household and age tables."""
        input_versions = {
            source.name: self.stored(source).last_commit().write
            for source in (HOUSEHOLDS, AGES)
        }
        run_stages(
            [
                Stage(
                    self.segments,
                    input_versions,
                    lambda: Market(self, self.settings).segment_table,
                )
            ],
            resume=True,
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of old table versions. They are invisible to readers but retain erased IDs until deleted."""
        tables = (*map(self.stored, ALL_SOURCES), self.segments)
        return [folder for table in tables for folder in table.unused_folders()]

    def _table(self, source: Source) -> DataFrame:
        return self.stored(source).read()


def erase_devices(store: DeviceStore, opted_out: DataFrame) -> DataFrame:
    """Delete the devices in the `ifa` column of `opted_out` from every table and return before and after counts.

    Deletes their rows, removes them from member lists and recomputes household segments. Only partitions containing
    these devices are rewritten. The operation is idempotent, and a rerun completes an interrupted erasure.

    Replaced files are retained: the erasure is complete only once the store's owner has deleted its
    `superseded_folders` and this application's checkpoint folder has expired.
    """
    device_ids = materialize_as_table(
        opted_out.filter(is_addressable()).select("ifa").distinct()
    )
    counts_before = materialize_as_table(_count_rows_and_devices(store, "before"))
    run_concurrently(
        store.spark,
        [
            partial(_erase_from_source, store, source, device_ids)
            for source in ALL_SOURCES
        ],
    )
    store.update_segments()
    audit = counts_before.join(
        _count_rows_and_devices(store, "after"), AUDIT_KEY, "full"
    ).fillna(0)
    return audit.select(
        *AUDIT_KEY, "rows_before", "rows_after", "devices_before", "devices_after"
    )


def _erase_from_source(store: DeviceStore, source: Source, listed: DataFrame) -> None:
    table = store.stored(source)
    table.publish()
    matched = skew_join(
        _explode_devices(table.read(), source), listed, "ifa", "left_semi"
    )
    if affected_partitions := [
        Delivery(*row)
        for row in matched.select("country", source.period).distinct().collect()
    ]:
        df = store.read_deliveries(source, affected_partitions)
        retained = (
            _remove_members(df, listed)
            if source is HOUSEHOLDS
            else skew_join(df, listed, "ifa", "left_anti")
        )
        table.replace_partitions(retained.select(*df.columns), affected_partitions)


def _remove_members(households: DataFrame, listed: DataFrame) -> DataFrame:
    """Remove `listed` devices from member arrays, keying each array by its hash to avoid shuffling it per member."""
    keyed_households = households.withColumn(
        "list_id", row_digest(["household_members"])
    )
    members = keyed_households.select(
        "list_id", F.explode("household_members").alias("ifa")
    )
    members_to_remove = (
        skew_join(members, listed, "ifa", "left_semi")
        .groupBy("list_id")
        .agg(F.collect_set("ifa").alias("leaving"))
    )
    retained_members = F.filter(
        "household_members",
        lambda ifa: ~F.array_contains("leaving", ifa).eqNullSafe(True),
    )
    return skew_join(keyed_households, members_to_remove, "list_id", "left").withColumn(
        "household_members", retained_members
    )


def _explode_devices(df: DataFrame, source: Source | None) -> DataFrame:
    """Return one row per input row and device (`ifa`). `position` is positive for all but a row's first device."""
    if source is HOUSEHOLDS:
        return df.select(
            "*", F.posexplode_outer("household_members").alias("position", "ifa")
        )
    return df.withColumn("position", F.lit(0))


def _count_rows_and_devices(store: DeviceStore, suffix: str) -> DataFrame:
    def aggregate_counts(
        table_name: str, df: DataFrame, country: Column, group_column: str
    ) -> DataFrame:
        grouped = df.groupBy(F.lit(table_name), country, group_column)
        return grouped.agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0), F.count_distinct("ifa")
        )

    source_counts = [
        aggregate_counts(
            source.name,
            _explode_devices(store.read(source), source),
            F.col("country"),
            source.period,
        )
        for source in ALL_SOURCES
    ]
    segment_counts = aggregate_counts(
        "segments",
        _explode_devices(store.segments.read(), None),
        F.lit(store.settings.country),
        "segment",
    )
    return reduce(DataFrame.union, source_counts, segment_counts).toDF(
        *AUDIT_KEY, f"rows_{suffix}", f"devices_{suffix}"
    )
