"""The five raw sources and their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()


class SchemaError(ValueError):
    """Raised when input columns or types don't match the declared schema."""


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Source:
    """A raw source, delivered by country and period.

    Attributes:
        name: The source's folder or table name.
        period: The column that holds the delivery period.
        period_format: The date format of period values.
        file_schema: The schema of a delivery's files.
        optional: Columns and nested fields that only some jobs or settings need.
        folder_suffix: The suffix after the period in folder names that this library creates.
    """

    name: str
    period: str
    period_format: str
    file_schema: StructType
    optional: tuple[str, ...] = ()
    folder_suffix: str = ""

    @property
    def schema(self) -> StructType:
        """The file schema with the country and period columns appended."""
        return StructType(
            [
                *self.file_schema,
                StructField("country", TEXT),
                StructField(self.period, TEXT),
            ]
        )

    @property
    def period_pattern(self) -> str:
        """A pattern that matches period values, valid both as a glob and as a regular expression."""
        return re.sub("[yMd]", "[0-9]", self.period_format)

    @property
    def content_columns(self) -> list[str]:
        """The columns that identify a redelivered row as a duplicate: all except `loaded_at`."""
        return [name for name in self.schema.names if name != "loaded_at"]


HOUSEHOLDS = Source(
    "households",
    "snapshot_month",
    "yyyyMM",
    _build_struct(
        household_id=TEXT,
        household_size=IntegerType(),
        home_state=TEXT,
        household_members=ArrayType(TEXT),
    ),
)

AGES = Source(
    "ages",
    "run_date",
    "yyyy-MM-dd",
    _build_struct(ifa=TEXT, prediction=TEXT, label=TEXT, loaded_at=TimestampType()),
    optional=("prediction", "label", "loaded_at"),
)

TELCO = Source(
    "telco",
    "data_month",
    "yyyyMM",
    _build_struct(
        ifa=TEXT,
        device_year_released=TEXT,
        platform=TEXT,
        device_vendor=TEXT,
        device_category=TEXT,
        device_model=TEXT,
        cel_connections_count=LongType(),
        wifi_connections_count=LongType(),
        status_quintuples=ArrayType(
            _build_struct(
                carrier=TEXT,
                carrier_con_type=TEXT,
                connection_brq=DoubleType(),
                mcc=TEXT,
                days_seen=IntegerType(),
            )
        ),
        loaded_at=TimestampType(),
    ),
    optional=(
        "device_model",
        "status_quintuples.mcc",
        "status_quintuples.days_seen",
        "loaded_at",
    ),
    folder_suffix="_networks",
)

AFFLUENCE = Source(
    "affluence",
    "data_month",
    "yyyyMM",
    _build_struct(
        ifa=TEXT,
        final_score=DoubleType(),
        final_affluence=TEXT,
        state_only=TEXT,
        loaded_at=TimestampType(),
    ),
    optional=("loaded_at",),
)

APPS = Source(
    "apps",
    "data_month",
    "yyyyMM",
    _build_struct(
        ifa=TEXT,
        app_l1_name=TEXT,
        app_bundle=TEXT,
        brq_count=LongType(),
        seen_at=TimestampType(),
        loaded_at=TimestampType(),
    ),
    optional=("app_bundle", "seen_at", "loaded_at"),
)

ALL_SOURCES = (HOUSEHOLDS, AGES, TELCO, AFFLUENCE, APPS)

SEGMENT_SCHEMA = _build_struct(
    home_state=TEXT,
    household_id=TEXT,
    household_members=ArrayType(TEXT),
    household_size=IntegerType(),
    ifa=TEXT,
    segment=TEXT,
)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with `schema` that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def check_schema(
    actual: StructType,
    expected: StructType,
    location: str,
    optional: Collection[str] = (),
) -> None:
    """Raise a `SchemaError` listing any missing columns and type mismatches. Extra columns and fields are allowed."""
    errors = list(_mismatches(actual, expected, "", optional))
    if errors:
        raise SchemaError(
            f"{location} does not match its declared schema: {'; '.join(errors)}"
        )


def _mismatches(
    actual: DataType, expected: DataType, field_path: str, optional: Collection[str]
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            child_path = f"{field_path}.{field.name}" if field_path else field.name
            if field.name in actual.names:
                yield from _mismatches(
                    actual[field.name].dataType, field.dataType, child_path, optional
                )
            elif child_path not in optional:
                yield f"{child_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _mismatches(
            actual.elementType, expected.elementType, field_path, optional
        )
    elif actual != expected:
        yield f"{field_path} is {actual.simpleString()}, not {expected.simpleString()}"
