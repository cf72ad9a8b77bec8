"""Streaming jobs that maintain device attributes from telco and affluence deliveries arriving in any order."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import (
    BASE_RECORD_COLUMNS,
    flatten_connections,
    filter_cellular_with_carrier,
)
from hearthscope.enrichment.roles import latest_affluence
from hearthscope.functions.values import is_addressable
from hearthscope.sources.schemas import AFFLUENCE, TELCO
from hearthscope.sources.stored import MergedTable
from hearthscope.sources.workspace import materialize_as_table
from hearthscope.streaming.runner import (
    StreamJob,
    distinct_rows,
    make_last_write_wins_merge,
    upsert_once,
)

_latest_per_country = partial(latest_affluence, keys=["country", "ifa"])


class LatestAffluence(StreamJob):
    """Maintains the latest affluence estimate per device and country in `<output>/latest_affluence`.

    Taking the latest of the per-batch latest rows gives the latest overall, so no state is needed beyond the table.
    """

    @cached_property
    def table(self) -> MergedTable:
        return self.merged_table("latest_affluence", ["ifa"], _latest_per_country)

    def updates(self) -> DataFrame:
        return self.arrivals(AFFLUENCE).drop("loaded_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_once(self.table, _latest_per_country(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MultiSimDevices(StreamJob):
    """Upserts a device into `<output>/multi_sim_devices` once it has two mobile carriers, and when its row changes.

    Streaming state holds each device's distinct (month, carrier) pairs, so it is bounded by the number of carriers and
    months, regardless of how many records the device sends.
    """

    @cached_property
    def table(self) -> MergedTable:
        return self.merged_table(
            "multi_sim_devices", ["ifa"], make_last_write_wins_merge(["ifa"])
        )

    def updates(self) -> DataFrame:
        telco_df = self.arrivals(TELCO, self.settings.country).filter(is_addressable())
        month_carriers = F.sort_array(F.collect_set(F.struct("data_month", "carrier")))
        devices_df = (
            filter_cellular_with_carrier(
                flatten_connections(telco_df, BASE_RECORD_COLUMNS)
            )
            .groupBy("ifa")
            .agg(month_carriers.alias("seen"))
        )
        other_carrier_entries = F.filter(
            "seen", lambda entry: entry["carrier"] != F.get("seen", 0)["carrier"]
        )
        return devices_df.select(
            "ifa",
            F.array_size(F.array_distinct("seen.carrier")).cast("long").alias("sims"),
            F.get(other_carrier_entries, 0)["data_month"].alias("since_month"),
        ).filter(F.col("sims") >= 2)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful micro-batch must be consumed even on replay; the anti join drops the rows already published.
        if self.table.exists():
            batch_df = materialize_as_table(batch_df)
            batch_df = batch_df.join(
                self.table.read_for(batch_df), batch_df.columns, "left_anti"
            )
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class CarrierAffluence(StreamJob):
    """Writes a device's (carrier, affluence class) pairs to `<output>/matches` once both have arrived for a month.

    A stream-stream join would keep every raw row in state, and pair all of a high-volume device's records with all its
    estimates. Instead, the streams are unioned and aggregated to keep only the distinct carriers and classes. The job
    covers all countries.
    """

    DEVICE_MONTH = ("country", "data_month", "ifa")

    @cached_property
    def matches(self) -> MergedTable:
        return self.merged_table("matches", ["ifa"], distinct_rows)

    def updates(self) -> DataFrame:
        connections_df = flatten_connections(self.arrivals(TELCO), self.DEVICE_MONTH)
        carriers_df = filter_cellular_with_carrier(connections_df).select(
            *self.DEVICE_MONTH, "carrier"
        )
        # Wrap the class in a struct so that `collect_set` doesn't drop nulls.
        affluence_df = self.arrivals(AFFLUENCE).select(
            *self.DEVICE_MONTH, F.struct("final_affluence").alias("class")
        )
        return (
            carriers_df.unionByName(affluence_df, allowMissingColumns=True)
            .filter(is_addressable())
            .groupBy(*self.DEVICE_MONTH)
            .agg(
                F.collect_set("carrier").alias("carriers"),
                F.collect_set("class").alias("classes"),
            )
            .select(
                *self.DEVICE_MONTH, F.explode("carriers").alias("carrier"), "classes"
            )
            .select(*self.DEVICE_MONTH, "carrier", F.inline("classes"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.matches.upsert(batch_df)

    def result(self) -> DataFrame:
        grouped_matches = self.matches.read().groupBy(
            "country", "data_month", "carrier", "final_affluence"
        )
        return grouped_matches.agg(F.count("*").alias("n_devices"))
