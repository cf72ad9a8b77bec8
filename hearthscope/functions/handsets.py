"""Handset release dates and ages from free text such as `2019_september`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names as they appear in release strings.
MONTH_NAMES = "january february march april may june july august september october november december".split()


def parse_month_number(month_text: Column) -> Column:
    """Parse a lower-case English month name or `01` to `12` into a month number; return null for anything else."""
    month_tokens = [*MONTH_NAMES, *(f"{number:02d}" for number in range(1, 13))]
    position = F.find_in_set(month_text, F.lit(",".join(month_tokens)))
    return F.when(position > 0, (position - 1) % 12 + 1)


def release_date(col_name: str = "device_year_released") -> Column:
    """Return the first day of the release month, or null if the release string is invalid.

    The expected format is a four-digit year, any single separator, and a month in the next nine characters.
    """
    year = F.substring(col_name, 1, 4)
    valid_year = F.when(year.rlike("^[1-9][0-9]{3}$"), year.try_cast("int"))
    return F.make_date(
        valid_year, parse_month_number(F.substring(col_name, 6, 9)), F.lit(1)
    )


def months_since(start_date: Column, as_of: date | None = None) -> Column:
    """Return the months from `start_date` to `as_of` (default: today); negative if `start_date` is later."""
    return F.months_between(
        F.current_date() if as_of is None else F.lit(as_of), start_date, roundOff=False
    )
