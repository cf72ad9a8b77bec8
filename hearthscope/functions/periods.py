"""Calendar arithmetic on `yyyyMM` months and UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_index(month_col: str) -> Column:
    """Convert a `yyyyMM` column to an index in which consecutive months differ by 1."""
    return (
        F.substring(month_col, 1, 4).cast("int") * 12
        + F.substring(month_col, 5, 2).cast("int")
        - 1
    )


def shift_month(month: str, n_months: int) -> str:
    """Add `n_months` to a `yyyyMM` month."""
    year, offset = divmod(int(month[:4]) * 12 + int(month[4:]) - 1 + n_months, 12)
    return f"{year:04d}{offset + 1:02d}"


def day_of_next_month(month_col: str, day: int) -> Column:
    """Return midnight UTC on the given day of the month following a `yyyyMM` column."""
    base_date = F.make_date(
        F.substring(month_col, 1, 4).cast("int"),
        F.substring(month_col, 5, 2).cast("int"),
        F.lit(day),
    )
    return F.timestamp_seconds(
        F.unix_date(F.add_months(base_date, 1)).cast("long") * SECONDS_PER_DAY
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour of a timestamp column, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp_col), SECONDS_PER_DAY) / 3600).cast(
        "int"
    )


def extract_period_from_path(
    file_path: Column, parent_dir: str, width: int, prefix: str = ""
) -> Column:
    """Extract the period that follows `prefix` in the name of the directory under `parent_dir`, at any path depth."""
    return F.substring(
        F.substring_index(file_path, f"/{parent_dir}/{prefix}", -1), 1, width
    )
