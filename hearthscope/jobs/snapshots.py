"""Upsert household snapshots into a current-state table, retaining removed households as inactive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.ordering import first_by, desc_sort_key, smallest
from hearthscope.operators.joins import skew_join
from hearthscope.sources.readers import Delivery, Sources
from hearthscope.sources.schemas import HOUSEHOLDS, empty_table
from hearthscope.sources.stored import StoredTable
from hearthscope.sources.workspace import materialize_as_table

MERGE_KEY = ["country", "household_id"]
LISTING_COLUMNS = ["household_size", "home_state", "n_members", "household_members"]


def deduplicate_households(snapshot: DataFrame) -> DataFrame:
    """Keep one row per household and snapshot, preferring largest size, then most members, then first state by name."""
    households = snapshot.withColumn("n_members", F.array_size("household_members"))
    preferred_record = first_by(
        F.struct(*LISTING_COLUMNS),
        desc_sort_key(F.col("household_size").cast("long")),
        desc_sort_key("n_members"),
        smallest("home_state"),
        smallest("household_members"),
    )
    return (
        households.groupBy(*MERGE_KEY, "snapshot_month")
        .agg(preferred_record.alias("listing"))
        .select(*MERGE_KEY, "listing.*", F.array("snapshot_month").alias("snapshots"))
    )


def apply_snapshot(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot. A late one extends the history and overwrites same-month values, but never newer ones."""
    snapshot = snapshot.filter(F.col("household_id").isNotNull())
    merged = deduplicate_households(snapshot)
    months = snapshot.select("country", "snapshot_month")
    if current is not None:
        recency_key = F.struct(F.array_max("snapshots"), "is_new")
        merged = (
            merged.withColumn("is_new", F.lit(True))
            .unionByName(current.select(*merged.columns, F.lit(False).alias("is_new")))
            .groupBy(*MERGE_KEY)
            .agg(
                F.max_by(F.struct(*LISTING_COLUMNS), recency_key).alias("listing"),
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_list("snapshots")))
                ).alias("snapshots"),
            )
            .select(*MERGE_KEY, "listing.*", "snapshots")
        )
        months = months.union(current.select("country", F.array_max("snapshots")))
    # Small enough to broadcast: one row per two-letter country code.
    latest_months = F.broadcast(
        months.groupBy("country").agg(F.max("snapshot_month").alias("newest"))
    )
    return merged.join(latest_months, "country").select(
        *merged.columns,
        F.array_min("snapshots").alias("first_snapshot"),
        F.array_max("snapshots").alias("last_snapshot"),
        F.array_size("snapshots").cast("long").alias("n_snapshots"),
        (F.array_max("snapshots") == F.col("newest")).alias("is_active"),
    )


def merge_snapshots(
    sources: Sources, path: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Upsert new or changed snapshots into the table at `path`, one month per commit, and return the table.

    `months` restricts the run to the given snapshots. A country's late delivery is picked up by a later run, and a
    snapshot is reapplied if it receives a late or corrected file.
    """
    table = StoredTable(sources.spark, path, partition_by=["country"])
    table.publish()
    applied_fingerprints = {
        Delivery(country, month): fingerprint
        for country, month, fingerprint in table.note().get("applied", [])
    }
    source_fingerprints = sources.fingerprints(HOUSEHOLDS, periods=months)
    pending_deliveries = [
        delivery
        for delivery, fingerprint in source_fingerprints.items()
        if fingerprint != applied_fingerprints.get(delivery)
    ]
    for month in sorted({delivery.period for delivery in pending_deliveries}):
        batch = [
            delivery for delivery in pending_deliveries if delivery.period == month
        ]
        current = table.read() if table.exists() else None
        snapshot = sources.read_deliveries(HOUSEHOLDS, batch)
        if countries_to_reapply := [
            delivery.country for delivery in batch if delivery in applied_fingerprints
        ]:
            current, snapshot = _roll_back_snapshot(
                sources, current, snapshot, countries_to_reapply, month
            )
        applied_fingerprints |= {
            delivery: source_fingerprints[delivery] for delivery in batch
        }
        metadata = {
            "applied": [
                [*delivery, fingerprint]
                for delivery, fingerprint in sorted(applied_fingerprints.items())
            ]
        }
        table.replace(apply_snapshot(current, snapshot), metadata)
    return (
        table.read()
        if table.exists()
        else apply_snapshot(None, empty_table(sources.spark, HOUSEHOLDS.schema))
    )


def _roll_back_snapshot(
    sources: Sources,
    current: DataFrame,
    snapshot: DataFrame,
    countries: Sequence[str],
    month: str,
) -> tuple[DataFrame, DataFrame]:
    """Roll back a previously applied month and return the resulting table and the replacement rows to apply.

    Households whose values came from that month revert to their previous snapshot if the corrected one omits them.
    """
    is_affected = F.col("country").isin(list(countries))
    remaining_snapshots = F.when(
        is_affected, F.array_remove("snapshots", month)
    ).otherwise(F.col("snapshots"))
    current = current.withColumn("snapshots", remaining_snapshots).filter(
        F.array_size("snapshots") > 0
    )
    keys_to_restore = current.filter(
        is_affected & (F.col("last_snapshot") == month)
    ).select(*MERGE_KEY, F.array_max("snapshots").alias("snapshot_month"))
    keys_to_restore = materialize_as_table(
        keys_to_restore.join(
            snapshot.select(MERGE_KEY).distinct(), MERGE_KEY, "left_anti"
        )
    )
    previous_deliveries = [
        Delivery(*row)
        for row in keys_to_restore.select("country", "snapshot_month")
        .distinct()
        .collect()
    ]
    previous_records = skew_join(
        sources.read_deliveries(HOUSEHOLDS, previous_deliveries),
        keys_to_restore,
        keys_to_restore.columns,
        "left_semi",
    )
    return current, snapshot.select(HOUSEHOLDS.schema.names).unionByName(
        previous_records.select(HOUSEHOLDS.schema.names)
    )
