"""Ingest telco deliveries into a flat connection table, excluding duplicate and invalid records."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.enrichment.connections import FULL_RECORD_COLUMNS, flatten_connections
from hearthscope.functions.values import (
    is_addressable,
    is_empty_list,
    row_digest,
    total,
)
from hearthscope.plans.parallel import run_concurrently
from hearthscope.reports.cohorts import count_distinct_devices
from hearthscope.sources.schemas import TELCO
from hearthscope.sources.stored import MergedTable, StoredTable
from hearthscope.sources.workspace import materialize_as_table
from hearthscope.streaming.runner import StreamJob, distinct_rows, upsert_once

MONTH_KEY = ["country", "data_month"]
RECORD_KEY = [*MONTH_KEY, "record_id"]


class ConnectionIngest(StreamJob):
    """Appends to `<output>/connections`, and routes records with an unusable id or no networks to `quarantine`.

    A record may be resent at any later time, so deduplicating in streaming state would need unbounded state. Instead,
    each batch is anti-joined against a table of record digests, partitioned by country, month and bucket.
    """

    @cached_property
    def digests(self) -> MergedTable:
        return self.merged_table("digests", RECORD_KEY, distinct_rows, within=MONTH_KEY)

    @cached_property
    def connections(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output}/connections", partition_by=MONTH_KEY
        )

    @cached_property
    def quarantine(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output}/quarantine", partition_by=MONTH_KEY
        )

    def updates(self) -> DataFrame:
        return self.arrivals(TELCO)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.groupBy(*TELCO.content_columns).agg(
            F.min("loaded_at").alias("loaded_at")
        )
        reason = F.when(~is_addressable(), "unusable_id").when(
            is_empty_list("status_quintuples"), "no_networks"
        )
        records = records.withColumns(
            {"record_id": row_digest(TELCO.content_columns), "reason": reason}
        )
        records = materialize_as_table(records)
        if self.digests.exists():
            new_records = records.join(
                self.digests.read_for(records), RECORD_KEY, "left_anti"
            )
            records = materialize_as_table(new_records.select(*records.columns))
        valid_df = records.filter(F.col("reason").isNull())
        invalid_df = records.filter(F.col("reason").isNotNull())
        connections = flatten_connections(
            valid_df, ["record_id", "country", *FULL_RECORD_COLUMNS, "loaded_at"]
        )
        appends = [(self.connections, connections), (self.quarantine, invalid_df)]
        run_concurrently(
            self.spark,
            [partial(_append_once, table, rows, batch_id) for table, rows in appends],
        )
        # Write the digests last: until they are committed, a replayed batch treats the same records as new.
        upsert_once(self.digests, records.select(*RECORD_KEY), batch_id)

    def result(self) -> DataFrame:
        return (
            self.connections.read()
            .groupBy(*MONTH_KEY, "carrier_con_type")
            .agg(
                F.count("*").alias("n_rows"),
                count_distinct_devices(),
                total("connection_brq").alias("sum_brq"),
            )
        )


def _append_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    table.publish()
    if table.note().get("batch_id") != batch_id:
        table.append(rows, {"batch_id": batch_id})
