"""Flatten telco records into connection rows, and build the per-device aggregates that reports join instead."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthscope.functions.handsets import months_since, release_date
from hearthscope.functions.values import finite_or_null

# The two connection types used in reports. Matching is exact, so other spellings count as different types.
WIFI, CELLULAR = "WIFI", "CELLULAR"

HANDSET_COLUMNS = (
    "device_year_released",
    "platform",
    "device_vendor",
    "device_category",
    "device_model",
)
COUNTER_COLUMNS = ("cel_connections_count", "wifi_connections_count")
NETWORK_COLUMNS = ("carrier", "carrier_con_type", "connection_brq")

BASE_RECORD_COLUMNS = ("ifa", "data_month")
FULL_RECORD_COLUMNS = (*BASE_RECORD_COLUMNS, *HANDSET_COLUMNS, *COUNTER_COLUMNS)


def is_connection_type(connection_type: str) -> Column:
    return F.col("carrier_con_type") == connection_type


def explode_networks(telco: DataFrame, record_columns: Sequence[str]) -> DataFrame:
    """Explode each record into one row per network, keeping raw values. A null element yields null network columns."""
    # Spark can't prune multiple nested fields through an explode, so project them first.
    networks = F.arrays_zip(*(f"status_quintuples.{name}" for name in NETWORK_COLUMNS))
    return telco.select(*record_columns, F.inline(networks).alias(*NETWORK_COLUMNS))


def flatten_connections(
    telco: DataFrame, record_columns: Sequence[str] = FULL_RECORD_COLUMNS
) -> DataFrame:
    """Flatten telco records to one connection row per network, replacing NaN and infinite volumes with null.

    Pass `BASE_RECORD_COLUMNS` to omit the handset and counter columns.
    """
    return explode_networks(telco, record_columns).withColumn(
        "connection_brq", finite_or_null("connection_brq")
    )


def filter_cellular_with_carrier(connections: DataFrame) -> DataFrame:
    """Return the cellular connection rows with a non-null carrier."""
    return connections.filter(
        is_connection_type(CELLULAR) & F.col("carrier").isNotNull()
    )


def network_count() -> Column:
    """Return the size of a record's network array. Reading one nested field lets the scan prune the others."""
    return F.array_size("status_quintuples.carrier_con_type")


def filter_connected_records(telco: DataFrame) -> DataFrame:
    """Return the records with a non-empty network array."""
    return telco.filter(network_count() > 0)


def with_device_age(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add the handset's `release_date` and its `device_age` in months; both are null for an invalid release string."""
    with_release_date = df.withColumn("release_date", release_date())
    return with_release_date.withColumn(
        "device_age", months_since(F.col("release_date"), as_of)
    )


def compute_device_ages(telco: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each connected device's distinct release strings, with the parsed date and age."""
    return with_device_age(
        filter_connected_records(telco)
        .select("ifa", "device_year_released")
        .distinct(),
        as_of,
    )


def get_newest_handsets(telco: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per connected device, with the age of its newest handset as `handset_age`."""
    records_with_age = with_device_age(filter_connected_records(telco), as_of)
    return records_with_age.groupBy("ifa").agg(F.min("device_age").alias("handset_age"))


def aggregate_device_networks(connections: DataFrame) -> DataFrame:
    """Sum `connection_brq` per device, carrier and connection type."""
    valid_connections = connections.filter(F.col("ifa").isNotNull())
    return valid_connections.groupBy("ifa", "carrier", "carrier_con_type").agg(
        F.sum("connection_brq").alias("connection_brq")
    )


def aggregate_device_handsets(telco: DataFrame, as_of: date | None = None) -> DataFrame:
    """Sum each measure per device and handset type, at both record and connection grain.

    `<measure>_by_record` counts each record once. `<measure>_by_connection` weights it by its network count, which
    equals summing over connection rows but avoids the explode. `dated` counts the non-null ages.
    """
    records = with_device_age(
        filter_connected_records(telco).filter(F.col("ifa").isNotNull()), as_of
    )
    records = records.withColumn("n_networks", network_count())
    measures = {
        "age": F.col("device_age"),
        "dated": F.col("device_age").isNotNull().cast("double"),
        "wifi": F.col("wifi_connections_count"),
        "cel": F.col("cel_connections_count"),
    }
    return records.groupBy("ifa", "platform", "device_vendor", "device_category").agg(
        F.sum("n_networks").alias("n_connections"),
        *(
            F.sum(measure).alias(f"{name}_by_record")
            for name, measure in measures.items()
        ),
        *(
            F.sum(measure * F.col("n_networks")).alias(f"{name}_by_connection")
            for name, measure in measures.items()
        ),
    )
