"""Column expressions for handling sentinel values in the sources, plus general-purpose helpers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# The advertising id sent by every device whose owner has opted out of tracking.
OPT_OUT_ID = "00000000-0000-0000-0000-000000000000"
# Sentinel value for an unknown state.
UNKNOWN_STATE = "None"

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def is_addressable(ifa: Column | str = "ifa") -> Column:
    """Return true if the id identifies a single targetable device: not null, empty or the opt-out id."""
    ifa = F.col(ifa) if isinstance(ifa, str) else ifa
    return ifa.isNotNull() & ~ifa.isin("", OPT_OUT_ID)


def is_blank(col_name: str) -> Column:
    """Return true for a null or empty string."""
    return F.col(col_name).isNull() | (F.col(col_name) == "")


def is_empty_list(col_name: str) -> Column:
    """Return true for a null or empty array."""
    return F.coalesce(F.array_size(col_name), F.lit(0)) == 0


def is_known_state(col_name: str = "home_state") -> Column:
    """Return true for a state that is neither null nor `UNKNOWN_STATE`."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != UNKNOWN_STATE)


def known_state_or_null(col_name: str = "home_state") -> Column:
    """Return the state, or null if it is unknown."""
    return F.when(is_known_state(col_name), F.col(col_name))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_to_whole_decimal(value: Column) -> Column:
    """Round to the nearest whole number, half away from zero; return null if the result overflows 20 digits."""
    return value.try_cast("decimal(20,0)")


def share_within_group(measure: str, *keys: str) -> Column:
    """Return each row's share of its group total. Intended for aggregated rows, as each group runs in one task."""
    return F.col(measure) / F.sum(measure).over(Window.partitionBy(*keys))


def serialize_row(columns: Sequence[str]) -> Column:
    """Serialize columns to JSON, preserving differences in nulls, array order, nested values and microseconds."""
    return F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS)


def row_digest(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 digest of the columns that matches `groupBy` equality, so -0.0 is normalized to 0.0."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(
                serialize_row(columns), r'":-0\.0(?<=\w":-0\.0)(?=[,}])', '":0.0'
            ),
            256,
        )
    )


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a possibly empty string array literal. Passing it as JSON takes one JVM call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
