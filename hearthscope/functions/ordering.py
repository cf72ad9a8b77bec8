"""Select the first row of each group with an aggregate.

Unlike a ranking window, this allows partial aggregation before the shuffle, so it scales to groups of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def smallest(value: Column | str) -> Column:
    """Build an ascending, nulls-last sort key for `first_by`. Strings sort by code point."""
    value = F.col(value) if isinstance(value, str) else value
    return F.struct(value.isNull(), value)


def desc_sort_key(numeric_col: Column | str) -> Column:
    """Build a descending, nulls-last sort key for `first_by`."""
    return smallest(F.negative(numeric_col))


def first_by(value: Column | str, *sort_keys: Column) -> Column:
    """Build an aggregate that returns `value` from the first row when ordered by `sort_keys`."""
    return F.min_by(value, F.struct(*sort_keys))
